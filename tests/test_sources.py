import os

import pytest

from tickframe.operators import quotes as Q
from tickframe.sources.tables import read_quote_csv


def test_csv_round_trip(spark, tmp_path):
    path = os.path.join(tmp_path, "quotes.csv")
    with open(path, "w") as fh:
        # Invented vendor file: extra column, reordered fields.
        fh.write("name,close,date,open,low,high,extra\n")
        fh.write("A,11,2020-01-02,10,9,12,x\n")
        fh.write("B,23,2020-01-02,20,19,24,y\n")
    lines = read_quote_csv(spark, path)
    assert lines.columns == ["date", "open", "high", "low", "close", "volume", "name"]
    r = Q.published(Q.daily_series(lines)).collect()[0]
    assert (r.open, r.high, r.low, r.close) == (15.0, 18.0, 14.0, 17.0)


def test_csv_without_required_field_fails(spark, tmp_path):
    path = os.path.join(tmp_path, "bad.csv")
    with open(path, "w") as fh:
        fh.write("date,open,high,low\n2020-01-02,1,2,0\n")
    with pytest.raises(ValueError):
        read_quote_csv(spark, path)
