"""Jobs that describe how each symbol's close moves over its whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import regimes, smoothing
from tickframe.plans.daily import scaled_close_by_symbol, series_positions_by_symbol


def smoothed_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level and trend of every symbol's close on each of its dates."""
    series = series_positions_by_symbol(spark, data_dir)
    return smoothing.smooth(series, ["symbol"]).select("symbol", "date", "pos", "close", "level", "trend")


def price_regimes_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of steady price level of every symbol, with the dates where the level breaks."""
    return regimes.regimes(scaled_close_by_symbol(spark, data_dir), "symbol")
