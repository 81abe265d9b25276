import datetime

from pyspark.sql import functions as F

from tickframe.operators import quotes as Q
from tickframe.operators import series as S


def ramp(spark, n=15, key=None, start=10):
    d0 = datetime.date(2021, 1, 4)
    rows = [((key,) if key else ()) + (d0 + datetime.timedelta(days=i * 2), float(start + i)) for i in range(n)]
    schema = ("symbol string, " if key else "") + "date date, close double"
    return spark.createDataFrame(rows, schema)


def windows(spark, length, horizon, df=None, keys=()):
    df = df if df is not None else ramp(spark)
    p = S.series_positions(df, list(keys))
    return S.sliding_windows(S.chrono_split(S.scaled_close(p, list(keys)), list(keys)), list(keys), length, horizon)


def test_positions_scale_and_chrono_split(spark):
    p = S.series_positions(ramp(spark), [])
    rows = S.chrono_split(S.scaled_close(p, []), []).orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(15))
    assert all(abs(r.value - r.pos / 14) < 1e-15 for r in rows)
    assert [r.split for r in rows] == ["train"] * 12 + ["test"] * 3


def test_window_counts_and_examples(spark):
    w = windows(spark, 2, 1).collect()
    assert sum(r.split == "train" for r in w) == 10 and sum(r.split == "test" for r in w) == 1
    t = [r for r in w if r.split == "test"][0]
    assert t.x == [12 / 14, 13 / 14] and t.y == 1.0
    w = windows(spark, 2, 2).orderBy("pos").collect()
    assert len([r for r in w if r.split == "train"]) == 9 and not [r for r in w if r.split == "test"]
    assert w[0].x == [0.0, 1 / 14] and w[0].y == 3 / 14
    w = windows(spark, 10, 1).orderBy("pos").collect()
    assert len(w) == 2 and w[-1].y == 11 / 14


def test_windows_cross_blocks_like_plain_window(spark):
    df = ramp(spark, 300)
    p = S.chrono_split(S.scaled_close(S.series_positions(df, []), []), [])
    small = S.sliding_windows(p, [], 7, 2, bucket_rows=16).orderBy("split", "pos").collect()
    big = S.sliding_windows(p, [], 7, 2, bucket_rows=4096).orderBy("split", "pos").collect()
    assert [tuple(r) for r in small] == [tuple(r) for r in big]
    assert len(small) == (240 - 8) + (60 - 8)


def test_flat_series_scales_to_null_and_has_no_windows(spark):
    flat = spark.createDataFrame([(datetime.date(2021, 1, i + 1), 5.0) for i in range(15)], "date date, close double")
    p = S.scaled_close(S.series_positions(flat, []), [])
    assert all(r.value is None for r in p.collect())
    assert windows(spark, 2, 1, flat).count() == 0


def test_keyed_series_are_independent(spark):
    df = ramp(spark, 15, "A").unionByName(ramp(spark, 30, "B", start=100))
    w = windows(spark, 2, 1, df, ["symbol"])
    counts = {(r.symbol, r.split): r["count"] for r in w.groupBy("symbol", "split").count().collect()}
    assert counts == {("A", "train"): 10, ("A", "test"): 1, ("B", "train"): 22, ("B", "test"): 4}


def test_random_split_sizes_and_repartition_invariance(spark):
    df = ramp(spark, 101)
    a = {r.date: r.split for r in S.random_split(df, []).collect()}
    b = {r.date: r.split for r in S.random_split(df.repartition(7), []).collect()}
    assert a == b
    assert sum(v == "test" for v in a.values()) == 21


def test_random_split_follows_hash_order(spark):
    import hashlib

    df = ramp(spark, 40)
    got = {r.date: r.split for r in S.random_split(df, [], 0.25, 7).collect()}
    order = sorted(got, key=lambda d: (hashlib.md5(f"7:{d.isoformat()}".encode()).hexdigest(), d))
    assert {d for d in order[:10]} == {d for d, s in got.items() if s == "test"}


def test_train_only_scaling(spark):
    p = S.chrono_split(S.series_positions(ramp(spark), []), [])
    rows = S.scaled_close(p, [], fit_on=F.col("split") == "train").orderBy("pos").collect()
    assert abs(rows[-1].value - 14 / 11) < 1e-12


def test_bucketed_and_windowed_ranks_agree(spark):
    from tickframe.operators.ordering import month_bucket, ordered_index, running_count

    df = ramp(spark, 40, "A").unionByName(ramp(spark, 25, "B", start=3)).withColumn("flag", (F.col("close") % 3 == 0).cast("int"))
    keys = ["symbol"]
    a = ordered_index(df, keys, month_bucket("date"), [F.col("date")], out="pos", total="n")
    b = ordered_index(df, keys, month_bucket("date"), [F.col("date")], out="pos", total="n", bucketed=True)
    assert sorted(map(tuple, a.select("symbol", "date", "pos", "n").collect())) == sorted(
        map(tuple, b.select("symbol", "date", "pos", "n").collect()))
    c = running_count(df, keys, month_bucket("date"), [F.col("date")], "flag", "seen")
    d = running_count(df, keys, month_bucket("date"), [F.col("date")], "flag", "seen", bucketed=True)
    assert sorted(map(tuple, c.select("symbol", "date", "seen").collect())) == sorted(
        map(tuple, d.select("symbol", "date", "seen").collect()))


def test_tasks_that_sum_lines_by_symbol_grow_in_number_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(Q, "LINES_PER_TASK", 10)
    day = lambda i: f"2021-{1 + i % 12}-{1 + i % 28}"
    for n in (100, 300):
        rows = [(day(i), "1", "2", "1", f"{i}", f"s{i % 7}") for i in range(n)]
        lines = spark.createDataFrame(rows, "date string, open string, high string, low string, close string, name string")
        sums = Q.line_sums(lines, True)
        assert sums.rdd.getNumPartitions() == n // 10
        assert sums.agg(F.sum("lines"), F.sum("close_part")).first() == (n, n * (n - 1) // 2)
