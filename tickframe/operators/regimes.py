"""Periods of steady level in a series, by optimal change points."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_cuts(values: np.ndarray, penalty: float = 1.0) -> list[int]:
    """Starts of the runs that minimise their squared deviations from their means plus `penalty` for each run.

    Dynamic programming over the ends of runs. A start that costs more than
    the best cut so far, even without a further penalty, can never win later
    and is dropped for good (Killick, Fearnhead and Eckley, 2012).
    """
    n = len(values)
    values = values - values.mean()
    one, two = np.append(0, np.cumsum(values)), np.append(0, np.cumsum(values * values))
    best, last = np.zeros(n + 1), np.zeros(n + 1, np.int64)
    starts = np.zeros(0, np.int64)
    for end in range(1, n + 1):
        starts = np.append(starts, end - 1)
        cost = best[starts] + two[end] - two[starts] - (one[end] - one[starts]) ** 2 / (end - starts)
        at = int(np.argmin(cost))
        best[end], last[end] = cost[at] + penalty, starts[at]
        starts = starts[cost <= best[end] + 1e-9]
    cuts, end = [], n
    while end:
        end = int(last[end])
        cuts.append(end)
    return cuts[::-1]


def regimes(scaled: DataFrame, key: str, penalty: float = 1.0) -> DataFrame:
    """The periods of every series of `scaled` (key, date, pos, close, value), numbered from 1 in time.

    Breaks are placed on `value`; a series without values, as when its close
    never changes, is one period. A series has one row per trading day, so it
    fits a task.
    """
    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("pos")
        starts = best_cuts(np.nan_to_num(rows["value"].to_numpy(float)), penalty)
        ends = [*starts[1:], len(rows)]
        close, date = rows["close"].to_numpy(), rows["date"].to_numpy()
        return pd.DataFrame([(rows[key].iloc[0], i + 1, date[a], date[b - 1], b - a, close[a:b].mean()) for i, (a, b) in enumerate(zip(starts, ends))],
                            columns=[key, "regime", "start_date", "end_date", "days", "mean_close"])

    return scaled.select(key, "date", "pos", "close", F.col("value").cast("double")).groupBy(key).applyInPandas(
        cut, f"`{key}` {dict(scaled.dtypes)[key]}, regime int, start_date date, end_date date, days long, mean_close double")
