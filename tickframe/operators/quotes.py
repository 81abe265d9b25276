"""From landed quote lines and vendor bars to clean daily price series.

Lines are summed by date alone in a partial and a final aggregate. By symbol and
date they hardly combine before the shuffle, so each line goes to the task of
its symbol and date, and there are as many tasks as the lines need: memory
stays the same as tables grow, and a symbol with many lines (an index tracker
sending snapshot bars from every feed) is spread by its dates. Lines of a stream
go the same way, to the tasks that keep its totals.
Prices are summed as exact decimals, large ones apart; the daily means are rounded half-even to
10 places and the spreads are taken on those rounded decimals, so labels and
distances downstream compare exact values rather than doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.parsing import (
    HUGE,
    MEAN_DECIMAL,
    PRICE_DECIMAL,
    exact_parts,
    nan_to_null,
    normalise_symbol,
    parse_price_double,
    parse_quote_date,
    price_status,
    rounded_mean,
    valid_price_text,
)
from tickframe.sources.tables import REQUIRED_QUOTE_FIELDS, require_columns

PRICES = ("open", "high", "low", "close")

SERIES_COLUMNS = ("date", "open", "high", "low", "close", "close_open", "high_low")

# Lines summed by one task per symbol and date: totals take up to 1.2 KB for each of those.
LINES_PER_TASK = 250_000

# Exact decimal twins of the series prices carried for exact comparisons.
EXACT = {p: f"{p}_exact" for p in (*PRICES, "close_open", "high_low")}


def largest_mean():
    """What any larger mean counts as wherever means are compared exactly."""
    return F.lit(str(HUGE - 1)).cast(MEAN_DECIMAL)


def typed_quotes(lines: DataFrame, strict: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """One typed quote per landed line: symbol, date, four double prices and the columns `keep`.

    Invalid or missing texts become null; no line is dropped. With `strict`,
    an invalid price text or a non-null date text that is not a real day
    fails the job instead.
    """
    require_columns(lines, REQUIRED_QUOTE_FIELDS, "quote lines")
    name = F.col("name") if "name" in lines.columns else F.lit(None).cast("string")
    date = parse_quote_date("date")
    prices = [parse_price_double(p) for p in PRICES]
    if strict:
        date = F.when(F.col("date").isNotNull() & date.isNull(),
                      F.raise_error(F.concat(F.lit("invalid date text: "), F.col("date")))).otherwise(date)
        prices = [
            F.when(price_status(p) == "invalid",
                   F.raise_error(F.concat(F.lit(f"invalid {p} text: "), F.col(p)))).otherwise(v)
            for p, v in zip(PRICES, prices)
        ]
    return lines.select(
        normalise_symbol(name).alias("symbol"),
        date.cast("date").alias("date"),
        *[v.cast("double").alias(p) for p, v in zip(PRICES, prices)],
        *keep,
    )


def price_quarantine(lines: DataFrame) -> DataFrame:
    """Every price cell whose text is neither a valid number nor missing.

    One row per line and offending column; repeated lines give repeated rows.
    The text and the landing fields are copied unchanged.
    """
    require_columns(lines, REQUIRED_QUOTE_FIELDS, "quote lines")
    cells = F.array(*[F.struct(F.lit(p).alias("column"), F.col(p).alias("text")) for p in PRICES])
    keep = [c for c in ("date", "name", "source", "received_at") if c in lines.columns]
    return (
        lines.select(F.inline(cells), *keep)
        .where(price_status("text") == "invalid")
        .select("column", "text", *keep)
    )


def quote_date_map(lines: DataFrame) -> DataFrame:
    """Each distinct non-null date text with its validity and calendar day."""
    return (
        lines.where(F.col("date").isNotNull())
        .groupBy(F.col("date").alias("date_text"))
        .agg(F.first(parse_quote_date("date")).alias("date"))
        .select("date_text", F.col("date").isNotNull().alias("valid"), "date")
    )


def _exact_lines(lines: DataFrame, by_symbol: bool, extra: Sequence[str] = ()) -> DataFrame:
    """Lines with a valid date (and symbol), prices as exact summands, and the columns `extra`."""
    require_columns(lines, REQUIRED_QUOTE_FIELDS, "quote lines")
    cols = [parse_quote_date("date").alias("date")]
    if by_symbol:
        name = F.col("name") if "name" in lines.columns else F.lit(None).cast("string")
        cols.insert(0, normalise_symbol(name).alias("symbol"))
    cols += [valid_price_text(p).alias(p) for p in PRICES]
    out = lines.select(*cols, *extra).where(F.col("date").isNotNull())
    if by_symbol:
        out = out.where(F.col("symbol").isNotNull())
        if lines.isStreaming:  # a stream can't be counted, and its state fixes the number of tasks
            out = out.repartition("symbol", "date")
        else:
            tasks = max(lines.sparkSession.sparkContext.defaultParallelism, -(-lines.count() // LINES_PER_TASK))
            out = out.repartition(tasks, "symbol", "date")
    out = out.withColumns({f"{p}_price": F.col(p).try_cast(PRICE_DECIMAL) for p in PRICES})
    return _with_parts(out)


def _with_parts(priced: DataFrame) -> DataFrame:
    """Add the summands of each price, given as `<price>` (text or double) and `<price>_price` (decimal)."""
    parts = {}
    for p in PRICES:
        found = exact_parts(F.col(f"{p}_price"), F.col(p).try_cast("decimal(38,10)"), F.col(p).try_cast("double"))
        parts |= {f"{p}_{name}": value for name, value in found.items()}
    return priced.withColumns(parts)


def daily_means(lines: DataFrame, by_symbol: bool = False) -> DataFrame:
    """Mean of each price per date (and symbol) before incomplete days go.

    Each mean skips its own missing values; repeated lines count every time.
    Carries exact decimal means, the double means and the line count.
    """
    keys = ["symbol", "date"] if by_symbol else ["date"]
    return means_from_sums(line_sums(lines, by_symbol), keys)


def line_sums(lines: DataFrame, by_symbol: bool = False, extra: Sequence[str] = ()) -> DataFrame:
    """Exact per-date (and symbol, and `extra`) price sums, value counts and line counts.

    Sums and counts add up across any split of the lines, which is what lets
    streaming and incremental runs fold new lines into stored totals.
    """
    keys = ["symbol", "date"] if by_symbol else ["date"]
    exact = _exact_lines(lines, by_symbol, extra)
    return exact.groupBy(*keys, *extra).agg(*sum_aggregates())


def sum_aggregates():
    """Aggregates that build the per-key totals from the summands of the prices."""
    aggs = [F.count(F.lit(1)).alias("lines")]
    for p in PRICES:
        aggs += [F.sum(f"{p}_{part}").alias(f"{p}_{part}") for part in ("part", "whole", "huge")]
        aggs.append(F.count(p).alias(f"{p}_n"))
    return aggs


def means_from_sums(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rounded exact means and their doubles from per-key sums and counts."""
    means, doubles = [], []
    for p in PRICES:
        huge, n = F.col(f"{p}_huge"), F.col(f"{p}_n")
        most = F.when(huge < 0, -largest_mean()).otherwise(largest_mean())
        means.append(F.when(huge.isNull(), rounded_mean(F.col(f"{p}_part"), F.col(f"{p}_whole"), n)).otherwise(most).alias(EXACT[p]))
        everything = huge + F.coalesce(F.col(f"{p}_whole").cast("double"), F.lit(0.0))
        doubles.append(F.coalesce(everything / n, F.col(EXACT[p]).cast("double")).alias(p))
    out = sums.select("*", *means)
    return out.select(*keys, *doubles, "lines", *[EXACT[p] for p in PRICES])


def incomplete_dates(means: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Dates with at least one null mean, naming the null means in price order."""
    names = F.concat_ws(",", *[F.when(F.col(p).isNull(), F.lit(p)) for p in PRICES])
    return means.where(
        F.col("open").isNull() | F.col("high").isNull() | F.col("low").isNull() | F.col("close").isNull()
    ).select(*keys, "date", names.alias("missing"), "lines")


def series_from_means(means: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Drop incomplete dates and add the spreads, exact on the rounded means."""
    complete = means.where(
        F.col(EXACT["open"]).isNotNull() & F.col(EXACT["high"]).isNotNull()
        & F.col(EXACT["low"]).isNotNull() & F.col(EXACT["close"]).isNotNull()
    )
    return with_spreads(complete, keys)


def with_spreads(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add close - open and high - low from the exact price columns."""
    def spread(a: str, b: str):
        exact = F.col(EXACT[a]) - F.col(EXACT[b])
        held = (F.abs(F.col(EXACT[a])) < largest_mean()) & (F.abs(F.col(EXACT[b])) < largest_mean())
        name = f"{a}_{b}"
        return exact.alias(EXACT[name]), F.when(held, exact.cast("double")).otherwise(F.col(a) - F.col(b)).alias(name)

    (co_exact, co), (hl_exact, hl) = spread("close", "open"), spread("high", "low")
    return df.select(*keys, "date", *PRICES, co, hl, *[EXACT[p] for p in PRICES], co_exact, hl_exact)


def daily_series(lines: DataFrame, by_symbol: bool = False) -> DataFrame:
    """Clean daily series with spreads from landed quote lines.

    Carries the exact decimal columns `<price>_exact` next to the doubles;
    select `SERIES_COLUMNS` (plus `symbol`) for the published form.
    """
    keys = ["symbol"] if by_symbol else []
    return series_from_means(daily_means(lines, by_symbol), keys)


def published(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The public columns of a daily series."""
    return series.select(*keys, *SERIES_COLUMNS)


def bars_current(bars: DataFrame) -> DataFrame:
    """The highest revision of every (symbol, date) bar, NaN prices as null.

    Each map task keeps only its best revision per key before the shuffle, in a
    hash aggregate, since every column has a fixed width. Repeats of a revision
    are equal in every column, so which copy survives does not matter.
    """
    cols = ["symbol", "date", *PRICES, "volume", "revision", "published_at"]
    present = [c for c in cols if c in bars.columns]
    best = bars.groupBy("symbol", "date").agg(
        *[F.max_by(c, "revision").alias(c) for c in present if c not in ("symbol", "date")])
    out = []
    for c in cols:
        if c in ("symbol", "date"):
            out.append(F.col(c))
        elif c in PRICES:
            out.append(nan_to_null(F.col(c)).cast("double").alias(c))
        elif c in present:
            out.append(F.col(c).alias(c))
        else:
            out.append(F.lit(None).cast("bigint").alias(c))
    return best.select(*out)


def series_from_bars(current: DataFrame, by_symbol: bool = False) -> DataFrame:
    """Daily series from current bars: per date (and symbol) exact means.

    With `by_symbol`, each symbol-date has one current bar, so its means are
    that bar's prices, rounded half-even to 4 places.
    """
    keys = ["symbol", "date"] if by_symbol else ["date"]
    priced = current.select(*keys, *[nan_to_null(F.col(p)).alias(p) for p in PRICES]).withColumns(
        {f"{p}_price": F.bround(F.col(p).try_cast(PRICE_DECIMAL), 4).cast(PRICE_DECIMAL) for p in PRICES})
    priced = _with_parts(priced)
    return series_from_means(means_from_sums(priced.groupBy(*keys).agg(*sum_aggregates()), keys), keys[:-1])


__all__ = [
    "EXACT",
    "MEAN_DECIMAL",
    "PRICES",
    "SERIES_COLUMNS",
    "bars_current",
    "daily_means",
    "daily_series",
    "incomplete_dates",
    "line_sums",
    "means_from_sums",
    "sum_aggregates",
    "price_quarantine",
    "published",
    "quote_date_map",
    "series_from_bars",
    "series_from_means",
    "typed_quotes",
    "with_spreads",
]
