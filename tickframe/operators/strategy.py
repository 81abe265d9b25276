"""What trading on direction predictions would have earned."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.operators.knn import earlier_votes


def capital_path(open_: np.ndarray, close: np.ndarray, traded: np.ndarray) -> np.ndarray:
    """Capital after each day, from 1, when it is held from open to close on traded days; days without positive prices rest."""
    usable = traded & (open_ > 0) & (close > 0)
    return np.cumprod(np.append(1.0, np.where(usable, close / np.where(usable, open_, 1.0), 1.0)))


def strategy_returns(labelled: DataFrame, key: str, k: int = 7) -> DataFrame:
    """Returns of every series when only days predicted up are traded, and when all are.

    A day is predicted from its earlier days alone, so later dates never change
    earlier trades. Series with a single date are left out. A series has one
    row per trading day, so it fits a task.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        columns = [key, "days", "trades", "total_return", "hold_return", "max_drawdown"]
        if len(rows) < 2:
            return pd.DataFrame([], columns=columns)
        rows = rows.sort_values("date")
        up = earlier_votes(rows["value"], rows["label"].to_numpy(), k) == 1
        open_, close = rows["open"].to_numpy(float)[1:], rows["close"].to_numpy(float)[1:]
        capital, held = capital_path(open_, close, up), capital_path(open_, close, np.ones(len(up), bool))
        fall = (1 - capital / np.maximum.accumulate(capital)).max()
        trades = int((up & (open_ > 0) & (close > 0)).sum())
        return pd.DataFrame([(rows[key].iloc[0], len(up), trades, capital[-1] - 1, held[-1] - 1, fall)], columns=columns)

    return labelled.select(key, "date", F.col("open_exact").cast("decimal(38,10)").alias("value"), "label", "open", "close").groupBy(key).applyInPandas(
        run, f"`{key}` {dict(labelled.dtypes)[key]}, days long, trades long, total_return double, hold_return double, max_drawdown double")
