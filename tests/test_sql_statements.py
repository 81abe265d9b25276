"""Queries compared with the DuckDB SQL that states their results, over the same tables."""

import math
import os

import duckdb
import pytest

from tickframe.plans import daily

CASES = {
    "quote_scan": (daily.quote_scan, daily.QUOTE_SCAN_SQL),
    "typed_quotes": (daily.typed_quotes, daily.TYPED_QUOTES_SQL),
    "price_text_quarantine": (daily.price_text_quarantine, daily.PRICE_TEXT_QUARANTINE_SQL),
    "quote_date_parse": (daily.quote_date_parse, daily.QUOTE_DATE_PARSE_SQL),
    "random_split": (daily.random_split, daily.RANDOM_SPLIT_SQL),
    "chrono_split": (daily.chrono_split, daily.CHRONO_SPLIT_SQL),
    "bars_current": (daily.bars_current, daily.BARS_CURRENT_SQL),
}


def _norm(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_equals_its_sql(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        path = os.path.join(data_root, "..", folder)
    job, sql = CASES[name]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("quote_lines", "daily_bars"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{path}/{table}.parquet'")
    want = sorted((_norm(r) for r in con.execute(sql).fetchall()), key=repr)
    got = sorted((_norm(tuple(r)) for r in job(spark, path).collect()), key=repr)
    assert len(got) == len(want)
    assert got == want
