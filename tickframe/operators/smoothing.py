"""Level and trend of series of any length, by double exponential smoothing.

Each step maps the state before it to the next one by the same matrix and adds
a share of the new value. Steps therefore compose: the positions of a series
are cut into blocks, every block is folded on its own into what it adds to the
state, and these few results give the state at the start of each block, from
which all blocks are smoothed at the same time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.session import reuse


def smooth(series: DataFrame, keys: Sequence[str] = (), col: str = "close", alpha: float = 0.2, beta: float = 0.1,
           block_rows: int = 4096) -> DataFrame:
    """Add `level` and `trend` to a series numbered 0, 1, ... by `pos`.

    At position 0 the level is the value and the trend 0. Later the level is
    alpha * value + (1 - alpha) * (level + trend before), the trend
    beta * (change of level) + (1 - beta) * (trend before).
    """
    rest = [c for c in series.columns if c not in keys]
    blocks = series.groupBy(*keys, F.floor(F.col("pos") / block_rows).alias("_block")).agg(
        F.array_sort(F.collect_list(F.struct("pos", *[c for c in rest if c != "pos"]))).alias("_rows"))
    blocks = reuse(blocks.withColumn("_values", F.col(f"_rows.{col}")))

    def state(level: Column, trend: Column) -> Column:
        return F.struct(level.alias("level"), trend.alias("trend"))

    def step(s: Column, value: Column) -> Column:
        level = alpha * value + (1 - alpha) * (s["level"] + s["trend"])
        return state(level, beta * (level - s["level"]) + (1 - beta) * s["trend"])

    matrix = np.array([[1 - alpha, 1 - alpha], [-alpha * beta, 1 - alpha * beta]])
    (a, b), (c, d) = np.linalg.matrix_power(matrix, block_rows).tolist()  # all blocks before another one are full
    zero = state(F.lit(0.0), F.lit(0.0))
    ends = blocks.select(*keys, "_block", F.col("_values")[0].alias("_first"), F.aggregate("_values", zero, step).alias("_adds"))
    before = Window.partitionBy(*keys).orderBy("_block")
    start = F.aggregate(
        F.collect_list("_adds").over(before.rowsBetween(Window.unboundedPreceding, -1)), state(F.first("_first").over(before), F.lit(0.0)),
        lambda s, r: state(a * s["level"] + b * s["trend"] + r["level"], c * s["level"] + d * s["trend"] + r["trend"]))
    starts = ends.select(*keys, "_block", start.alias("_start"))

    @F.pandas_udf("level array<double>, trend array<double>")
    def smoothed(values: pd.Series, level: pd.Series, trend: pd.Series) -> pd.DataFrame:
        sizes = [len(v) for v in values]
        x = np.zeros((max(sizes), len(sizes)))
        for i, v in enumerate(values):
            x[: len(v), i] = v
        levels, trends = np.empty_like(x), np.empty_like(x)
        at, slope = level.to_numpy(), trend.to_numpy()
        for t in range(len(x)):
            now = alpha * x[t] + (1 - alpha) * (at + slope)
            slope = beta * (now - at) + (1 - beta) * slope
            levels[t], trends[t], at = now, slope, now
        return pd.DataFrame({"level": [levels[:n, i] for i, n in enumerate(sizes)], "trend": [trends[:n, i] for i, n in enumerate(sizes)]})

    joined = blocks.join(starts, [*keys, "_block"]).withColumn("_s", smoothed("_values", "_start.level", "_start.trend"))
    rows = joined.select(*keys, F.explode(F.arrays_zip("_rows", F.col("_s.level").alias("level"), F.col("_s.trend").alias("trend"))).alias("_r"))
    return rows.select(*keys, *[F.col(f"_r._rows.{c}").alias(c) for c in rest], "_r.level", "_r.trend")
