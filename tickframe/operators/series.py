"""Positions, scaling, splits, labels and supervised windows of a series.

Every operator takes `keys`: empty for the one series of all symbols, or for
example `["symbol"]` to run the same computation for every series at once.
Order always comes from an explicit column, never from row order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators.ordering import attach, month_bucket, ordered_index, per_key
from tickframe.operators.quotes import EXACT


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def direction_labels(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Label 1 when close >= open on the same day (a flat day is up), else 0."""
    label = (F.col(EXACT["close_open"]) >= 0).cast("int")
    return series.withColumn("label", label)


def series_positions(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add `pos`, the number of earlier dates of the same series (0 to n-1)."""
    return ordered_index(series, keys, month_bucket("date"), [F.col("date")], out="pos")


def scaled_close(
    positioned: DataFrame,
    keys: Sequence[str] = (),
    fit_on: Column | None = None,
    col: str = "close",
) -> DataFrame:
    """Add `value` = (col - min) / (max - min) per series.

    Min and max come from every row of the series, or only from rows where
    `fit_on` holds. A flat series, or one with no fitting rows, gets null.
    """
    src = F.col(col) if fit_on is None else F.when(fit_on, F.col(col))
    if keys:
        lo, hi = per_key(F.min(src), keys), per_key(F.max(src), keys)
        return positioned.withColumn("value", F.try_divide(F.col(col) - lo, hi - lo))
    stats = positioned.groupBy(*keys).agg(F.min(src).alias("_lo"), F.max(src).alias("_hi"))
    value = F.try_divide(F.col(col) - F.col("_lo"), F.col("_hi") - F.col("_lo"))
    return attach(positioned, stats, keys).withColumn("value", value).drop("_lo", "_hi")


def chrono_split(positioned: DataFrame, keys: Sequence[str] = (), test_size=0.2) -> DataFrame:
    """Add `split`: the last ceil(test_size * n) positions are 'test'."""
    if keys:
        with_n = positioned.withColumn("_n", per_key(F.count(F.lit(1)), keys))
    else:
        with_n = attach(positioned, positioned.agg(F.count(F.lit(1)).alias("_n")), keys)
    t = F.ceil(_lit(test_size).cast("double") * F.col("_n"))
    split = F.when(F.col("pos") >= F.col("_n") - t, F.lit("test")).otherwise(F.lit("train"))
    return with_n.withColumn("split", split).drop("_n")


def random_split(series: DataFrame, keys: Sequence[str] = (), test_size=0.2, seed=23) -> DataFrame:
    """Add `split` by a seeded, repeatable shuffle of the dates of each series.

    Dates are ordered by the hex MD5 of '<seed>:<ISO date>', then by date; the
    first ceil(test_size * n) are 'test'. The order does not depend on how the
    input is partitioned. `test_size` and `seed` may be columns, for sweeps.
    """
    text = F.concat(_lit(seed).cast("string"), F.lit(":"), F.col("date").cast("string"))
    d = series.withColumn("_h", F.md5(text))
    ranked = ordered_index(
        d, keys, F.substring("_h", 1, 2), [F.col("_h"), F.col("date")], out="_r", total="_n"
    )
    t = F.ceil(_lit(test_size).cast("double") * F.col("_n"))
    split = F.when(F.col("_r") < t, F.lit("test")).otherwise(F.lit("train"))
    return ranked.withColumn("split", split).drop("_h", "_r", "_n")


def sliding_windows(
    df: DataFrame,
    keys: Sequence[str] = (),
    length: int = 10,
    horizon: int = 1,
    value: str = "value",
    bucket_rows: int = 4096,
    targets: Mapping[str, str] | None = None,
) -> DataFrame:
    """Supervised windows within each (keys, split): x = L values, y = value h later.

    One row per start position p whose positions p .. p+L-1+h all lie in the
    same split; a null value anywhere in that range drops the window, so a
    split of m complete rows gives max(0, m - L - h + 1) windows. `targets` maps
    further columns to the column whose value they take from the row of y.

    Positions are cut into blocks of `bucket_rows`; the first L + h - 1 rows of
    each block are copied into the previous one, so every window is complete
    inside one block and no series is ever held by a single task.
    """
    if length < 1 or horizon < 1 or length + horizon - 1 >= bucket_rows:
        raise ValueError("need length >= 1, horizon >= 1 and length + horizon - 1 < bucket_rows")
    reach, targets = length + horizon - 1, targets or {}
    part = [*keys, "split"]
    base = df.select(*dict.fromkeys([*part, "pos", value, *targets.values()]))
    blk = F.floor(F.col("pos") / bucket_rows).cast("long")
    copies = F.when((F.col("pos") % bucket_rows < reach) & (blk > 0), F.array(blk, blk - 1)).otherwise(
        F.array(blk)
    )
    spread = base.withColumn("_blk", F.explode(copies)).withColumn("_own", F.col("_blk") == blk)
    w = Window.partitionBy(*part, "_blk").orderBy("pos")
    out = spread.select(
        *part,
        "pos",
        "_own",
        F.collect_list(value).over(w.rowsBetween(0, length - 1)).alias("x"),
        F.lead(value, reach).over(w).alias("y"),
        F.lead("pos", reach).over(w).alias("_tpos"),
        *[F.lead(c, reach).over(w).alias(name) for name, c in targets.items()],
    )
    ok = (
        F.col("_own")
        & (F.size("x") == length)
        & F.col("y").isNotNull()
        & (F.col("_tpos") == F.col("pos") + reach)
    )
    return out.where(ok).select(*keys, "split", "pos", "x", "y", *targets)
