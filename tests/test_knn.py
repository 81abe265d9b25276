import datetime
from decimal import Decimal
from pyspark.sql import functions as F
from tickframe.plans import direction

D0 = datetime.date(2020, 1, 1)


def frame(spark, rows, key=False):
    """rows: (id, value, label[, key]) -> dates, exact decimal opens, labels."""
    data = [((r[3],) if key else ()) + (D0 + datetime.timedelta(days=r[0]), Decimal(str(r[1])), r[2]) for r in rows]
    schema = ("symbol string, " if key else "") + "date date, open_exact decimal(30,10), label int"
    return spark.createDataFrame(data, schema)


TRAIN = [(1, 10, 1), (2, 12, 0), (3, 12, 1), (4, 14, 0), (5, 20, 0)]


def ids(rows):
    return [(r.neighbor_date - D0).days for r in sorted(rows, key=lambda r: r.rank)]


def brute(queries, train, k, dist):
    out = {}
    for q in queries:
        c = sorted(train, key=lambda t: (dist(q, t), t[0]))[:k]
        out[q[0]] = [t[0] for t in c]
    return out


def test_settings_of_a_series_stay_in_its_task(spark):
    series = frame(spark, [(i, i % 5, 0, "AB"[i % 2]) for i in range(40)], True).withColumn("close_open_exact", F.lit(1).cast("decimal(38,10)"))
    runs = F.broadcast(spark.createDataFrame([(1, 3, 0.2, 23), (2, 1, 0.5, 7)], "setting_id long, k int, test_size double, split_seed int"))
    found = direction._sweep(series, runs, ["symbol"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(symbol") == 1 and "hashpartitioning(setting_id#" in plan
    assert {(r.setting_id, r.split): r.total for r in found.where("symbol = 'A'").collect()} == {
        (1, "test"): 4, (1, "train"): 16, (2, "test"): 10, (2, "train"): 10}


def series_of(spark, n=40):
    d = frame(spark, [(i, i * 7 % 10, 0, "AB"[i % 2]) for i in range(n)], True)
    return d.withColumn("close_open_exact", (F.dayofmonth("date") % 2 - 1).cast("decimal(38,10)"))


def test_accuracy_by_symbol_joins_no_candidates(spark):
    found = direction.score(series_of(spark), ["symbol"])
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.symbol, r.split): r.total for r in found.collect()} == {(s, p): n for s in "AB" for p, n in (("test", 4), ("train", 16))}


def test_neighbours_by_symbol_need_one_shuffle_by_symbol(spark):
    found = direction.neighbors(direction.labelled_split(series_of(spark), ["symbol"]), ["symbol"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert found.count() == 40 * 7 and found.where("neighbor_date = date and distance <> 0").count() == 0
