"""Dense ordering within keys without moving a whole table to one task.

With no key, a `row_number()` window would send every row through one task.
There each row first gets an order-preserving bucket (a month, a hash prefix,
a coarse value band); rows are numbered inside their bucket, the small table
of bucket sizes is prefix-summed, and the two are added. Only the count table,
one row per bucket, is ever ordered as a whole.

With keys, the rows of one key are a daily series: one row per trading day at
most, whatever the volume of landed lines behind it. Windows partitioned by
the keys are then bounded by the calendar, and every step (positions, running
counts, per-key statistics) reuses the one hash partitioning by key instead of
adding a shuffle and a join of its own. Pass `bucketed=True` to force the
bucketed path for keyed rows that are not bounded that way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _key_window(keys: Sequence[str]):
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def attach(df: DataFrame, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join per-key statistics onto rows; a keyless global aggregate is one row."""
    if keys:
        return df.join(stats, list(keys), "left")
    return df.crossJoin(F.broadcast(stats))


def per_key(agg, keys: Sequence[str]):
    """`agg` over all rows of the key, as a window (keys) for keyed series."""
    return agg.over(Window.partitionBy(*keys))


def ordered_index(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    out: str = "pos",
    total: str | None = None,
    bucketed: bool = False,
) -> DataFrame:
    """Add `out`, the 0-based rank of each row within `keys` by `order`.

    Without keys (or with `bucketed`), `bucket` must be non-decreasing in
    `order` (equal order values share a bucket), and ranks are bucket offsets
    plus ranks within the bucket. With `total`, the per-key row count is
    added under that name.
    """
    if keys and not bucketed:
        d = df.withColumn(out, (F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1).cast("long"))
        if total:
            d = d.withColumn(total, F.count(F.lit(1)).over(Window.partitionBy(*keys)))
        return d
    b, n, off, rn = "_ord_bucket", "_ord_n", "_ord_off", "_ord_rn"
    d = df.withColumn(b, bucket)
    counts = d.groupBy(*keys, b).agg(F.count(F.lit(1)).alias(n))
    prior = _key_window(keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn(off, F.coalesce(F.sum(n).over(prior), F.lit(0)))
    if total:
        counts = counts.withColumn(total, F.sum(n).over(_key_window(keys)))
    inner = Window.partitionBy(*keys, b).orderBy(*order)
    d = d.withColumn(rn, F.row_number().over(inner))
    return (
        d.join(counts, [*keys, b])
        .withColumn(out, (F.col(off) + F.col(rn) - 1).cast("long"))
        .drop(b, n, off, rn)
    )


def running_count(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    flag: str,
    out: str,
    bucketed: bool = False,
) -> DataFrame:
    """Add `out`, the number of rows with `flag` = 1 strictly before each row.

    Rows are ordered within `keys` by `order`; `bucket` must be
    non-decreasing in that order.
    """
    if keys and not bucketed:
        before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(out, F.coalesce(F.sum(F.col(flag)).over(before), F.lit(0)).cast("long"))
    b, n, off, rc = "_rc_bucket", "_rc_n", "_rc_off", "_rc_run"
    d = df.withColumn(b, bucket)
    counts = d.groupBy(*keys, b).agg(F.sum(F.col(flag)).alias(n))
    prior = _key_window(keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn(off, F.coalesce(F.sum(n).over(prior), F.lit(0)))
    inner = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn(rc, F.coalesce(F.sum(F.col(flag)).over(inner), F.lit(0)))
    return (
        d.join(counts.drop(n), [*keys, b])
        .withColumn(out, (F.col(off) + F.col(rc)).cast("long"))
        .drop(b, off, rc)
    )


def month_bucket(date_col: str = "date") -> Column:
    """Order-preserving bucket of a date: months since year 0."""
    return F.year(date_col) * 12 + F.month(date_col)


def value_bucket(value: Column) -> Column:
    """Order-preserving coarse band of a numeric value (any sign or size)."""
    return F.floor(F.asinh(value.cast("double")) * 256).cast("long")
