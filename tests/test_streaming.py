import os

import pytest
from tickframe.streaming.bars import merge_bars
from tickframe.streaming.store import VersionedTable

SCHEMA = ("date string, open string, high string, low string, close string, volume string, name string, "
          "source string, received_at timestamp")


def _land(spark, folder, rows, name):
    """Land one Parquet file, as a vendor feed drop would."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    cols = [c.split()[0] for c in SCHEMA.split(", ")]
    data = {c: [r[i] for r in rows] for i, c in enumerate(cols)}
    fields = [pa.field(c, pa.timestamp("us", tz="UTC") if c == "received_at" else pa.string()) for c in cols]
    pq.write_table(pa.table(data, schema=pa.schema(fields)), os.path.join(folder, name))


def _rows():
    import datetime

    t = lambda d, h: datetime.datetime(2021, 3, d, h)
    # Invented landing: the 2 March close arrives late, a line repeats, one open is junk.
    first = [("2021-03-01", "10", "12", "9", "11", "AAA", "f1", t(1, 20)),
             ("2021-03-02", "20", "22", "19", None, "AAA", "f1", t(2, 20))]
    second = [("2021-03-02", "21", "23", "20", "22", "AAA", "f2", t(5, 9)),
              ("2021-03-02", "21", "23", "20", "22", "AAA", "f2", t(5, 9)),
              ("2021-03-03", "n/a", "14", "12", "13", "bbb ", "f1", t(5, 21))]
    return [r[:5] + ("100",) + r[5:] for r in first], [r[:5] + ("100",) + r[5:] for r in second]


def test_lower_revision_never_replaces_higher(spark):
    import datetime

    schema = ("symbol string, date date, open double, high double, low double, close double, volume long, "
              "revision int, published_at timestamp")
    d = datetime.date(2021, 3, 1)
    hi = [("AAA", d, 1.0, 2.0, 0.5, 1.5, 10, 2, datetime.datetime(2021, 3, 5))]
    lo = [("AAA", d, 1.0, 9.0, 0.5, 9.5, 10, 1, datetime.datetime(2021, 3, 9)),
          ("AAA", d, 1.0, 9.0, 0.5, float("nan"), 10, 0, datetime.datetime(2021, 3, 10))]
    cur = merge_bars(merge_bars(None, spark.createDataFrame(hi, schema)), spark.createDataFrame(lo, schema))
    r = cur.collect()
    assert len(r) == 1 and r[0].revision == 2 and r[0].close == 1.5


def test_versioned_table_commit_is_idempotent(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "t"))
    assert t.read() is None
    t.commit(spark.range(3), version=5)
    t.commit(spark.range(10), version=5)
    assert t.read().count() == 3 and t.versions() == [5]
    with pytest.raises(Exception):
        spark.read.parquet(str(tmp_path / "t" / "missing")).count()
