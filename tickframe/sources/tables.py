"""Scans of the landed tables.

Quote lines arrive as vendor CSV text. Whether they are read from the CSV
files themselves or from a Parquet copy of the landing zone, every field stays
a string: types are decided later by the parsing functions, never inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The seven fields of a vendor quote CSV line, in file order.
QUOTE_FIELDS = ("date", "open", "high", "low", "close", "volume", "name")

# Fields the daily-series jobs cannot run without.
REQUIRED_QUOTE_FIELDS = ("date", "open", "high", "low", "close")

# Landing metadata carried next to the CSV fields.
LANDING_FIELDS = ("source", "received_at", "remarks")


def table_path(data_dir: str, name: str) -> str:
    """Path of table `name` stored as Parquet under `data_dir`."""
    return os.path.join(data_dir, f"{name}.parquet")


def require_columns(df: DataFrame, columns, what: str = "input") -> None:
    """Raise a ValueError naming every column of `columns` absent from `df`."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")


def _as_text(df: DataFrame, fields) -> DataFrame:
    """Select `fields`, casting any non-string field to its text form."""
    out = []
    for f in fields:
        if f in df.columns:
            dtype = df.schema[f].dataType
            c = F.col(f) if isinstance(dtype, T.StringType) else F.col(f).cast("string")
            out.append(c.alias(f))
        else:
            out.append(F.lit(None).cast("string").alias(f))
    return df.select(*out)


def read_quote_lines(spark: SparkSession, path: str, with_landing: bool = True) -> DataFrame:
    """Quote lines from a Parquet landing table, every CSV field as text.

    Fails when one of date, open, high, low or close is absent. Volume and
    name are optional in the files and come back null when absent. With
    `with_landing`, the landing columns `source` and `received_at` are kept
    (and `remarks`, when present), for quarantine and arrival order.
    """
    raw = spark.read.parquet(path)
    require_columns(raw, REQUIRED_QUOTE_FIELDS, "quote lines")
    cols = [
        (F.col(f).cast("string") if f in raw.columns else F.lit(None).cast("string")).alias(f)
        for f in QUOTE_FIELDS
    ]
    if with_landing:
        for f in LANDING_FIELDS:
            if f in raw.columns:
                cols.append(F.col(f))
    return raw.select(*cols)


def read_quote_csv(spark: SparkSession, path: str) -> DataFrame:
    """Quote lines straight from vendor CSV files with a header row.

    Types are never inferred and columns bind by header name, not position,
    so files with extra or reordered columns read the same. Fails when a
    required field is absent from the header.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    require_columns(raw, REQUIRED_QUOTE_FIELDS, "quote CSV")
    return _as_text(raw, QUOTE_FIELDS)


def read_daily_bars(spark: SparkSession, path: str) -> DataFrame:
    """Typed end-of-day vendor bars, with every revision and repeat kept."""
    df = spark.read.parquet(path)
    require_columns(
        df,
        ("symbol", "date", "open", "high", "low", "close", "revision", "published_at"),
        "daily bars",
    )
    return df


def read_forecast_models(spark: SparkSession, path: str) -> DataFrame:
    """Stored LSTM forecasters, one row per model."""
    df = spark.read.parquet(path)
    require_columns(df, ("model_id", "hidden", "window", "skip_first", "params"), "forecast models")
    return df


def read_run_settings(spark: SparkSession, path: str) -> DataFrame:
    """Stored parameter sets for the classification and forecast jobs."""
    df = spark.read.parquet(path)
    require_columns(
        df,
        ("setting_id", "k", "test_size", "split_seed", "window", "horizon",
         "hidden", "epochs", "learning_rate", "init_seed"),
        "run settings",
    )
    return df
