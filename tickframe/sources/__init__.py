"""Readers for the quote, bar, model and setting tables."""

from tickframe.sources.tables import (
    QUOTE_FIELDS,
    read_daily_bars,
    read_forecast_models,
    read_quote_csv,
    read_quote_lines,
    read_run_settings,
    require_columns,
    table_path,
)

__all__ = [
    "QUOTE_FIELDS",
    "read_daily_bars",
    "read_forecast_models",
    "read_quote_csv",
    "read_quote_lines",
    "read_run_settings",
    "require_columns",
    "table_path",
]
