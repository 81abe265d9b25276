"""Jobs from landed quote lines and vendor bars to daily series.

Each job takes the Spark session and the folder holding the tables
(`quote_lines.parquet`, `daily_bars.parquet`, ...) and returns a DataFrame.
Jobs whose output is a stored table also write it below the session's shared
checkpoint folder (or `out_dir`) and return the written table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import quotes as Q
from tickframe.operators import series as S
from tickframe.session import kept_dir, materialize, run_dir
from tickframe.sources.csv_files import parse_files
from tickframe.sources.tables import (
    QUOTE_FIELDS,
    read_daily_bars,
    read_quote_lines,
    table_path,
)


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_quote_lines(spark, table_path(data_dir, "quote_lines"))


def load_current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.bars_current(read_daily_bars(spark, table_path(data_dir, "daily_bars")))


def quote_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed quote lines as the seven CSV text fields, unchanged."""
    return read_quote_lines(spark, table_path(data_dir, "quote_lines"), with_landing=False).select(
        *QUOTE_FIELDS
    )


def typed_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line as symbol, date and four double prices."""
    return Q.typed_quotes(load_lines(spark, data_dir))


def price_text_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Invalid price cells of the landed lines, written to a quarantine table."""
    bad = Q.price_quarantine(load_lines(spark, data_dir))
    return materialize(bad, os.path.join(run_dir(spark, "price_quarantine", out_dir), "quarantine"))


def quote_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct date text with its validity and calendar day."""
    return Q.quote_date_map(load_lines(spark, data_dir))


def daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean prices per date over all symbols, incomplete dates included."""
    m = Q.daily_means(load_lines(spark, data_dir))
    return m.select("date", *Q.PRICES, "lines")


def daily_means_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean prices per symbol and date, incomplete dates included."""
    m = Q.daily_means(load_lines(spark, data_dir), by_symbol=True)
    return m.select("symbol", "date", *Q.PRICES, "lines")


def incomplete_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates dropped from the daily series, with the means that are missing."""
    return Q.incomplete_dates(Q.daily_means(load_lines(spark, data_dir)))


def incomplete_dates_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol-dates dropped from the per-symbol series, with the missing means."""
    return Q.incomplete_dates(Q.daily_means(load_lines(spark, data_dir), by_symbol=True), ["symbol"])


def series_of_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one daily series of all symbols, with exact decimal columns."""
    return Q.daily_series(load_lines(spark, data_dir))


def series_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every symbol's daily series, with exact decimal columns."""
    return Q.daily_series(load_lines(spark, data_dir), by_symbol=True)


def daily_series(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed lines to the clean daily series of all symbols.

    Writes the quarantine of invalid price cells and the series table keyed
    by date, and returns the written series.
    """
    lines = load_lines(spark, data_dir)
    base = run_dir(spark, "daily_series", out_dir)
    materialize(Q.price_quarantine(lines), os.path.join(base, "quarantine"))
    series = Q.published(Q.daily_series(lines)).sortWithinPartitions("date")
    return materialize(series, os.path.join(base, "series"))


def daily_series_from_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed vendor CSV files to the clean daily series of all symbols.

    Writes the parsed records, the ids of rejected files, the quarantine of
    invalid price cells and the series, and returns the written series.
    """
    base = run_dir(spark, "daily_series_from_csv", out_dir)
    files = spark.read.parquet(table_path(data_dir, "quote_files"))
    parsed = materialize(parse_files(files), os.path.join(base, "records"))
    materialize(parsed.where("not accepted").select("file_id"), os.path.join(base, "rejected"))
    lines = parsed.where("accepted")
    materialize(Q.price_quarantine(lines), os.path.join(base, "quarantine"))
    return materialize(Q.published(Q.daily_series(lines)).sortWithinPartitions("date"), os.path.join(base, "series"))


def daily_series_by_symbol(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed lines to one clean daily series per symbol.

    Writes the quarantine and the series partitioned by symbol, and returns
    the written series.
    """
    lines = load_lines(spark, data_dir)
    base = run_dir(spark, "daily_series_by_symbol", out_dir)
    materialize(Q.price_quarantine(lines), os.path.join(base, "quarantine"))
    series = Q.published(Q.daily_series(lines, by_symbol=True), ["symbol"]).repartition("symbol")
    out = materialize(series, os.path.join(base, "series"), partition_by=["symbol"])
    return out.select("symbol", *Q.SERIES_COLUMNS)


def bars_current(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The highest revision of every vendor bar, merged into a current-bars table."""
    from tickframe.streaming.bars import merge_current_bars

    bars = read_daily_bars(spark, table_path(data_dir, "daily_bars"))
    target = os.path.join(kept_dir(spark, "bars_current", out_dir), "current")
    return merge_current_bars(spark, bars, target)


def daily_series_from_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one daily series built from the current vendor bars of all symbols."""
    return Q.published(Q.series_from_bars(load_current_bars(spark, data_dir)))


def daily_series_by_symbol_from_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every symbol's daily series from its current vendor bars."""
    return Q.published(Q.series_from_bars(load_current_bars(spark, data_dir), by_symbol=True), ["symbol"])


def direction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up (1) or down (0) label of each date of the daily series."""
    return S.direction_labels(series_of_all(spark, data_dir)).select("date", "close_open", "label")


def direction_labels_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up or down label of each date of every symbol's series."""
    return S.direction_labels(series_by_symbol(spark, data_dir), ["symbol"]).select(
        "symbol", "date", "close_open", "label"
    )


def series_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates of the daily series numbered 0 to n-1 in date order."""
    return S.series_positions(series_of_all(spark, data_dir)).select("date", "pos", "close")


def series_positions_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates of every symbol's series numbered 0 to n-1 in date order."""
    return S.series_positions(series_by_symbol(spark, data_dir), ["symbol"]).select(
        "symbol", "date", "pos", "close"
    )


def positioned(spark: SparkSession, data_dir: str, by_symbol: bool) -> DataFrame:
    keys = ["symbol"] if by_symbol else []
    base = series_by_symbol(spark, data_dir) if by_symbol else series_of_all(spark, data_dir)
    return S.series_positions(base.select(*keys, "date", "close"), keys)


def scaled_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close of the daily series min-max scaled over the whole series."""
    return S.scaled_close(positioned(spark, data_dir, False)).select("date", "pos", "close", "value")


def scaled_close_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's close min-max scaled over its whole series."""
    return S.scaled_close(positioned(spark, data_dir, True), ["symbol"]).select(
        "symbol", "date", "pos", "close", "value"
    )


def chrono_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily series split in time: the last fifth of positions is test."""
    return S.chrono_split(positioned(spark, data_dir, False)).select("date", "pos", "split")


def chrono_split_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's series split in time: its last fifth is test."""
    return S.chrono_split(positioned(spark, data_dir, True), ["symbol"]).select(
        "symbol", "date", "pos", "split"
    )


def scaled_close_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's close scaled with statistics of its train part only."""
    split = S.chrono_split(positioned(spark, data_dir, True), ["symbol"])
    scaled = S.scaled_close(split, ["symbol"], fit_on=F.col("split") == "train")
    return scaled.select("symbol", "date", "pos", "split", "value")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates of the daily series split 80/20 by the seeded hash order."""
    return S.random_split(series_of_all(spark, data_dir).select("date")).select("date", "split")


def random_split_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's dates split 80/20 by the same seeded hash order."""
    return S.random_split(series_by_symbol(spark, data_dir).select("symbol", "date"), ["symbol"]).select(
        "symbol", "date", "split"
    )


def scaled_split(spark: SparkSession, data_dir: str, by_symbol: bool, test_size=0.2) -> DataFrame:
    """Positions, scaled close and chronological split of the series."""
    keys = ["symbol"] if by_symbol else []
    p = positioned(spark, data_dir, by_symbol)
    return S.chrono_split(S.scaled_close(p, keys), keys, test_size)


def close_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows of 10 scaled closes and the next one, within each split."""
    return S.sliding_windows(scaled_split(spark, data_dir, False), [], 10, 1)


def close_windows_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows of 10 scaled closes and the next one per symbol and split."""
    return S.sliding_windows(scaled_split(spark, data_dir, True), ["symbol"], 10, 1)


# DuckDB SQL stating the results of the queries above that SQL can state
# without decimal means; tables are views named like the tables.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
_PRICE_RE = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _sql_date(col: str) -> str:
    t = f"trim({col}, {_WS})"
    y, m, d = (f"split_part({t}, '-', {i})" for i in (1, 2, 3))
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN TRY_CAST({y} || '-' || lpad({m}, 2, '0') || '-' || lpad({d}, 2, '0') AS DATE) END"
    )


def _sql_price_valid(col: str) -> str:
    return f"regexp_full_match(trim({col}, {_WS}), {_PRICE_RE})"


def _sql_price_invalid(col: str) -> str:
    t = f"trim({col}, {_WS})"
    return f"({t} IS NOT NULL AND {t} <> '' AND lower({t}) <> 'nan' AND NOT {_sql_price_valid(col)})"


QUOTE_SCAN_SQL = "SELECT date, open, high, low, close, volume, name FROM quote_lines"

TYPED_QUOTES_SQL = (
    f"SELECT CASE WHEN upper(trim(name, {_WS})) <> '' THEN upper(trim(name, {_WS})) END AS symbol, "
    f"{_sql_date('date')} AS date, "
    + ", ".join(
        f"CASE WHEN {_sql_price_valid(p)} THEN TRY_CAST(trim({p}, {_WS}) AS DOUBLE) END AS {p}"
        for p in ("open", "high", "low", "close")
    )
    + " FROM quote_lines"
)

PRICE_TEXT_QUARANTINE_SQL = " UNION ALL ".join(
    f"SELECT '{p}' AS \"column\", {p} AS text, date, name, source, timezone('UTC', received_at) AS received_at "
    f"FROM quote_lines WHERE {_sql_price_invalid(p)}"
    for p in ("open", "high", "low", "close")
)

QUOTE_DATE_PARSE_SQL = (
    f"SELECT date_text, parsed IS NOT NULL AS valid, parsed AS date FROM "
    f"(SELECT DISTINCT date AS date_text, {_sql_date('date')} AS parsed FROM quote_lines WHERE date IS NOT NULL)"
)

# Dates of the daily series: a valid date whose four prices each have a valid value.
_SERIES_DATES_SQL = (
    f"SELECT d FROM (SELECT {_sql_date('date')} AS d, "
    + ", ".join(f"CASE WHEN {_sql_price_valid(p)} THEN 1 END AS v_{p}" for p in ("open", "high", "low", "close"))
    + " FROM quote_lines) WHERE d IS NOT NULL GROUP BY d "
    "HAVING count(v_open) > 0 AND count(v_high) > 0 AND count(v_low) > 0 AND count(v_close) > 0"
)

RANDOM_SPLIT_SQL = (
    "SELECT d AS date, CASE WHEN rn <= ceil(CAST(0.2 AS DOUBLE) * n) THEN 'test' ELSE 'train' END AS split FROM "
    "(SELECT d, row_number() OVER (ORDER BY md5('23:' || strftime(d, '%Y-%m-%d')), d) AS rn, count(*) OVER () AS n "
    f"FROM ({_SERIES_DATES_SQL}))"
)

CHRONO_SPLIT_SQL = (
    "SELECT d AS date, pos, CASE WHEN pos >= n - ceil(CAST(0.2 AS DOUBLE) * n) THEN 'test' ELSE 'train' END AS split "
    "FROM (SELECT d, row_number() OVER (ORDER BY d) - 1 AS pos, count(*) OVER () AS n "
    f"FROM ({_SERIES_DATES_SQL}))"
)

BARS_CURRENT_SQL = (
    "SELECT symbol, date, "
    + ", ".join(f"CASE WHEN isnan({p}) THEN NULL ELSE {p} END AS {p}" for p in ("open", "high", "low", "close"))
    + ", volume, revision, timezone('UTC', published_at) AS published_at FROM daily_bars "
    "QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY revision DESC) = 1"
)
