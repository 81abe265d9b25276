"""Unusual prices, symbols, distances and errors, on small made-up rows."""

import datetime
from decimal import ROUND_HALF_EVEN, Context, Decimal

import pytest
from pyspark.sql import functions as F

from tickframe.functions.parsing import price_status
from tickframe.operators import quotes as Q
from tickframe.plans import daily

DAY = datetime.date(2021, 3, 1)


@pytest.mark.parametrize("text, status", [
    ("1.5\u2028", "invalid"), ("1.5\u0085", "invalid"), ("1e19", "valid"), ("1e20", "valid"), ("1e20x", "invalid"), (" 2. ", "valid"), ("NaN", "missing")])
def test_price_status(spark, text, status):
    assert spark.createDataFrame([(text,)], "t string").select(price_status("t")).first()[0] == status


def test_means_of_bars_keep_ten_places(spark):
    prices = [139.47, 139.48, 139.48]
    rows = [(f"S{i}", DAY, p, p, p, p) for i, p in enumerate(prices)]
    bars = spark.createDataFrame(rows, "symbol string, date date, open double, high double, low double, close double")
    exact = sum(map(Decimal, map(str, prices))) / 3
    want = exact.quantize(Decimal("1e-10"), ROUND_HALF_EVEN, Context(prec=38))
    assert Q.series_from_bars(bars).first().open_exact == want


def test_numeric_tickers_stay_text(spark, tmp_path):
    import duckdb

    duckdb.connect().execute(
        "copy (select '2021-03-01' date, '1' open, '2' high, '1' low, '2' \"close\", '5' volume, '0700' name, 'f' source, "
        f"timestamptz '2021-03-01 20:00:00+00' received_at, null::varchar remarks) to '{tmp_path}/quote_lines.parquet' (format parquet)")
    assert [r.symbol for r in daily.daily_series_by_symbol(spark, str(tmp_path)).collect()] == ["0700"]
