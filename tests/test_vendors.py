"""Feeds, vendors, versions and forecast ranges against plain Python, on made-up quotes."""

import datetime
import math
import random

import pytest

from tickframe.operators import feeds
from tickframe.operators import quotes as Q
from tickframe.plans import daily, vendors

LINES = "date string, open string, high string, low string, close string, volume string, name string, source string, received_at timestamp"


def made_up_lines(n=300, seed=5):
    rng = random.Random(seed)
    for _ in range(n):
        day = rng.randint(1, 9)
        price = rng.choice(["", "n/a", *[f"{100 + rng.randint(0, 3)}.{rng.randint(0, 9)}"] * 8])
        landed = datetime.datetime(2021, 3, day, 20) + datetime.timedelta(rng.choice([0, 0, 1, 4]))
        yield (f"2021-3-{day}", price, "105", "99", price, "1", rng.choice(["AAA", "bbb ", "CCC", None]), rng.choice("xyz"), landed)


@pytest.fixture
def landing(spark, tmp_path):
    spark.createDataFrame(list(made_up_lines()), LINES).write.parquet(f"{tmp_path}/quote_lines.parquet")
    return str(tmp_path)


def test_weights_agree_with_the_prices_they_give(spark):
    rng = random.Random(2)
    rows = [("A", datetime.date(2021, 1, 1) + datetime.timedelta(d), s, 100 * math.exp(rng.gauss(0, off)))
            for d in range(80) for s, off in (("good", 0.001), ("fair", 0.004), ("poor", 0.02)) if rng.random() < 0.8]
    rows.append(("B", datetime.date(2021, 1, 1), "alone", 5.0))
    closes = spark.createDataFrame(rows, "symbol string, date date, source string, feed_close double")
    weights = feeds.feed_weights(closes)
    w = {r.source: r.weight for r in weights.collect()}
    assert sum(w.values()) == pytest.approx(1) and w["good"] > w["fair"] > w["poor"]
    days = {}
    for symbol, date, source, close in rows:
        days.setdefault((symbol, date), {})[source] = math.log(close)
    agreed = {k: sum(w[s] * p for s, p in v.items()) / sum(w[s] for s in v) for k, v in days.items()}
    errors = {s: [(v[s] - agreed[k]) ** 2 for k, v in days.items() if s in v and len(v) > 1] for s in w}
    e = {s: sum(v) / len(v) for s, v in errors.items() if v}
    m = sum(e.values()) / len(e)
    want = {s: 1 / (e.get(s, m) + m + 1e-12) for s in w}
    assert {s: v / sum(want.values()) for s, v in want.items()} == pytest.approx(w, rel=1e-6)
    for r in feeds.agreed_closes(closes, weights).collect():
        assert math.log(r.agreed_close) == pytest.approx(agreed[r.symbol, r.date], abs=1e-12)


def test_history_holds_the_series_of_every_past_day(spark, landing):
    history = vendors.daily_series_history_by_symbol(spark, landing).collect()
    lines = daily.load_lines(spark, landing)
    for day in range(1, 15):
        end = datetime.date(2021, 3, day)
        known = Q.daily_series(lines.where(f"received_at < '2021-03-{day + 1:02}'"), by_symbol=True).select("symbol", "date", *Q.PRICES).collect()
        held = [(r.symbol, r.date, r.open, r.high, r.low, r.close) for r in history if r.known_from <= end and (r.known_to is None or r.known_to > end)]
        assert sorted(held) == sorted(map(tuple, known))
    assert len(history) > len(known)


def test_reconciliation_names_missing_vendors_and_gaps(spark, tmp_path):
    day, at = datetime.date(2021, 3, 1), datetime.datetime(2021, 3, 1, 20)
    line = lambda name, close: ("2021-03-01", "1", "1", "1", close, "1", name, "x", at)
    spark.createDataFrame([line("AAA", "10.5"), line("BBB", "7")], LINES).write.parquet(f"{tmp_path}/quote_lines.parquet")
    spark.createDataFrame([("AAA", day, 1.0, 1.0, 1.0, 10.0, 1, 0, at), ("CCC", day, 1.0, 1.0, 1.0, 3.0, 1, 0, at)],
                          "symbol string, date date, open double, high double, low double, close double, volume long, revision int, published_at timestamp"
                          ).write.parquet(f"{tmp_path}/daily_bars.parquet")
    text = "date,open,high,low,close,volume,name\n2021-03-01,1,1,1,10.25,5,AAA\n"
    spark.createDataFrame([(1, "a", at, text)], "file_id long, path string, landed_at timestamp, content string").write.parquet(f"{tmp_path}/quote_files.parquet")
    got = {r.symbol: (r.missing, r.open_gap, r.close_gap) for r in vendors.vendor_reconciliation_by_symbol(spark, str(tmp_path)).collect()}
    assert got == {"AAA": ("", 0.0, 0.5), "BBB": ("bars,files", 0.0, 0.0), "CCC": ("lines,files", 0.0, 0.0)}
