"""Daily price quantiles kept current by stored sketches.

A KLL sketch (Karnin, Lang and Liberty, 2016) sums up the closes of a date in
limited space, and two sketches merge into one. So each landing day adds to
the dates it touches without reading earlier lines again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.session import reuse
from tickframe.streaming.quotes import landed_day
from tickframe.streaming.store import VersionedTable

#: Size of a sketch. Ranks are off by about 0.4% at most; fewer closes than this are kept exactly.
SKETCH = 800


def _latest(rows: DataFrame) -> DataFrame:
    """The last state of each date."""
    return rows.groupBy("date").agg(F.max_by("sketch", "through").alias("sketch"), F.max_by("closes", "through").alias("closes"))


def _added(before: DataFrame | None, new: DataFrame) -> DataFrame:
    """The dates of `new`, on top of what was known of them."""
    if before is not None:
        new = new.unionByName(before.join(new.select("date").distinct(), "date", "left_semi"))
    return new.groupBy("date").agg(F.kll_merge_agg_double("sketch", SKETCH).alias("sketch"), F.sum("closes").alias("closes"))


def fold_closes(spark: SparkSession, quotes: DataFrame, target: str) -> DataFrame | None:
    """Fold typed quotes (date, close, received_at) of unfinished landing days into the sketches at `target`.

    Returns (date, sketch, closes) after the last landing day, None if nothing
    ever landed. A landing day is finished once a later one has begun. Until
    then each call reads its lines again and stores its sketches apart, so
    neither a second call nor late lines of that day can count wrongly.
    """
    finished, newest = VersionedTable(spark, f"{target}/finished"), VersionedTable(spark, f"{target}/newest")
    done = finished.versions()
    if done:
        quotes = quotes.where(F.col("received_at") >= F.timestamp_micros(F.lit((done[-1] + 1) * 86_400_000_000)))
    quotes = quotes.withColumn("landed", F.unix_date(landed_day()))
    last = quotes.agg(F.max("landed")).first()[0]
    if last is not None:
        new = reuse(quotes.where("date is not null and close is not null").groupBy("date", (F.col("landed") == last).alias("open")).agg(
            F.kll_sketch_agg_double("close", SKETCH).alias("sketch"), F.count("*").alias("closes")))
        if not done or last - 1 > done[-1]:
            stored = finished.read_all()
            closed = _added(stored if stored is None else _latest(stored), new.where("not open").drop("open"))
            finished.commit(closed.withColumn("through", F.lit(last - 1)), version=last - 1)
        closed = _latest(finished.read_all())
        newest.commit(_added(closed, new.where("open").drop("open")).withColumn("through", F.lit(last)))
    rows, late = finished.read_all(), newest.read()
    return None if rows is None else _latest(rows.unionByName(late))


def quantiles(sketches: DataFrame, shares: dict[str, float]) -> DataFrame:
    """One column for each named share: a close that about this share of the date's closes does not exceed."""
    return sketches.select("date", "closes", *[F.kll_sketch_get_quantile_double("sketch", F.lit(s)).alias(n) for n, s in shares.items()])
