"""Linear forecasts of the next value of a window, one ridge regression per series.

The normal equations need only sums over windows, which add up in any order
and combine before the shuffle. One small system per series is then solved in
Arrow batches of many series at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit(windows: DataFrame, keys: Sequence[str], length: int = 10, penalty: float = 0.01) -> DataFrame:
    """Bias and weights per series that minimise squared errors plus `penalty` times the squared weights.

    `windows` holds `keys`, x (`length` values) and y. The bias is not penalised.
    """
    x = [F.col("x")[i] for i in range(length)]
    total = lambda terms: F.array(*[F.sum(t) for t in terms])
    sums = windows.groupBy(*keys).agg(
        F.count("*").alias("n"), F.sum("y").alias("y"), total(x).alias("x"), total([v * F.col("y") for v in x]).alias("xy"),
        total([x[i] * x[j] for i in range(length) for j in range(i, length)]).alias("xx"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        upper = np.triu_indices(length)
        for b in batches:
            n, y = b["n"].to_numpy(float), b["y"].to_numpy()
            x, xy = np.stack(b["x"]), np.stack(b["xy"])
            xx = np.zeros((len(b), length, length))
            xx[:, upper[0], upper[1]] = xx[:, upper[1], upper[0]] = np.stack(b["xx"])
            mean = x / n[:, None]
            left = xx - n[:, None, None] * mean[:, :, None] * mean[:, None, :] + penalty * np.eye(length)
            w = np.linalg.solve(left, (xy - mean * y[:, None])[:, :, None])[:, :, 0]
            yield b[list(keys)].assign(bias=y / n - (mean * w).sum(axis=1), weights=list(w))

    kinds = ", ".join(f"`{k}` {dict(windows.dtypes)[k]}" for k in keys)
    return sums.mapInPandas(solve, f"{kinds}, bias double, weights array<double>")


def forecast(windows: DataFrame, models: DataFrame, keys: Sequence[str], length: int = 10) -> DataFrame:
    """Add `prediction` to the windows of every series that has a model."""
    value = F.col("bias")
    for i in range(length):
        value = value + F.col("x")[i] * F.col("weights")[i]
    return windows.join(models, list(keys)).withColumn("prediction", value).drop("bias", "weights")
