"""Jobs that hold the prices of several vendors, feeds and landing days against each other."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.operators import asof, feeds
from tickframe.operators import quotes as Q
from tickframe.plans.daily import load_current_bars, load_lines
from tickframe.session import materialize, reuse, run_dir
from tickframe.sources.csv_files import parse_files
from tickframe.sources.tables import read_daily_bars, table_path
from tickframe.streaming.quotes import landed_day, running_totals


def quotes_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each quote line with the vendor bar that was known for its symbol and day when it landed."""
    lines = Q.typed_quotes(load_lines(spark, data_dir), keep=["source", "received_at"]).drop("open", "high", "low")
    bars = read_daily_bars(spark, table_path(data_dir, "daily_bars"))
    bars = bars.select("symbol", "date", "revision", "published_at", Q.nan_to_null(F.col("close")).alias("bar_close"))
    return asof.latest_known(lines, bars, ["symbol", "date"], "received_at", "published_at", "revision", ["bar_close"])


def feed_reliability(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every feed's daily close per symbol beside the agreed one; writes the weight of each feed."""
    closes = reuse(feeds.feed_closes(Q.typed_quotes(load_lines(spark, data_dir), keep=["source"])))
    weights = materialize(feeds.feed_weights(closes), os.path.join(run_dir(spark, "feed_reliability", out_dir), "weights"))
    return feeds.agreed_closes(closes, weights)


def vendor_reconciliation_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which vendors lack a symbol's day, and how far apart the prices of the others are."""
    files = parse_files(spark.read.parquet(table_path(data_dir, "quote_files"))).where("accepted")
    series = {"lines": Q.daily_series(load_lines(spark, data_dir), by_symbol=True),
              "bars": Q.series_from_bars(load_current_bars(spark, data_dir), by_symbol=True),
              "files": Q.daily_series(files, by_symbol=True)}
    prices = [Q.EXACT[p] for p in Q.PRICES]
    every = None
    for name, s in series.items():
        s = s.select("symbol", "date", *prices, F.lit(name).alias("vendor"))
        every = s if every is None else every.unionByName(s)
    missing = F.concat_ws(",", *[F.when(F.count_if(F.col("vendor") == v) == 0, F.lit(v)) for v in series])
    gaps = [(F.max(c) - F.min(c)).cast("double").alias(f"{p}_gap") for p, c in zip(Q.PRICES, prices)]
    return every.groupBy("symbol", "date").agg(missing.alias("missing"), *gaps)


def daily_series_history_by_symbol(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each symbol's daily prices, from the landing day that brought it to the one that changed it."""
    keys = ["symbol", "date"]
    lines = load_lines(spark, data_dir).withColumn("landed", landed_day())
    known = Q.means_from_sums(running_totals(Q.line_sums(lines, True, ["landed"]), keys), [*keys, "landed"])
    prices = [Q.EXACT[p] for p in Q.PRICES]
    known = known.where(" and ".join(f"{c} is not null" for c in prices))
    order = Window.partitionBy(*keys).orderBy("landed")
    changed = ~F.struct(*prices).eqNullSafe(F.lag(F.struct(*prices)).over(order))
    versions = known.withColumn("_new", changed).where("_new").select(
        *keys, F.col("landed").alias("known_from"), F.lead("landed").over(order).alias("known_to"), *Q.PRICES)
    return materialize(versions, os.path.join(run_dir(spark, "daily_series_history", out_dir), "versions"))
