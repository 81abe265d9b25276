"""As-of matches, linear forecasts, smoothing and regimes against plain Python."""

import datetime
import itertools
import random

import numpy as np
import pytest

from tickframe.operators import asof, regimes, ridge, smoothing


def test_latest_known_fact_of_every_row(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "b", "A", None]), rng.choice([1, 2, None]), rng.randint(0, 9)) for i in range(200)] * 2
    facts = [(k, d, v, rng.randint(0, 9), float(v * 10 + d)) for k in "abc" for d in (1, 2) for v in range(3)]
    facts += facts[:4]  # repeats multiply nothing
    got = asof.latest_known(spark.createDataFrame(rows, "id int, k string, d int, at int"),
                            spark.createDataFrame(facts, "k string, d int, v int, since int, price double"), ["k", "d"], "at", "since", "v", ["price"])
    want = [(*r, *max(((v, t, p) for k, d, v, t, p in facts if (k, d) == r[1:3] and t <= r[3]), default=(None,) * 3)) for r in rows]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_ridge_solves_the_penalised_problem(spark):
    rng = np.random.default_rng(2)
    data = {s: (rng.random((n, 10)), rng.random(n)) for s, n in (("a", 40), ("b", 3), ("c", 1))}
    rows = [(s, xi.tolist(), float(yi)) for s, (x, y) in data.items() for xi, yi in zip(x, y)]
    windows = spark.createDataFrame(rows, "symbol string, x array<double>, y double")
    models = ridge.fit(windows, ["symbol"])
    for m in models.collect():
        x, y = data[m.symbol]
        x = np.hstack([x, np.ones((len(x), 1))])
        want = np.linalg.solve(x.T @ x + np.diag([0.01] * 10 + [0]), x.T @ y)
        assert np.allclose([*m.weights, m.bias], want, atol=1e-9)
    by = {m.symbol: m for m in models.collect()}
    for r in ridge.forecast(windows, models, ["symbol"]).collect():
        assert r.prediction == pytest.approx(by[r.symbol].bias + np.dot(r.x, by[r.symbol].weights))


@pytest.mark.parametrize("block", [3, 4096])
def test_smoothing_equals_the_recurrence_whatever_the_blocks(spark, block):
    rng = random.Random(9)
    series = {s: [rng.uniform(-50, 200) for _ in range(n)] for s, n in (("a", 40), ("b", 1), ("c", 9))}
    df = spark.createDataFrame([(s, p, v) for s, vs in series.items() for p, v in enumerate(vs)], "symbol string, pos long, close double")
    got = {(r.symbol, r.pos): r for r in smoothing.smooth(df, ["symbol"], block_rows=block).collect()}
    assert len(got) == 50
    for s, values in series.items():
        level, trend = values[0], 0.0
        for p, v in enumerate(values):
            if p:
                now = 0.2 * v + 0.8 * (level + trend)
                level, trend = now, 0.1 * (now - level) + 0.9 * trend
            assert (got[s, p].close, got[s, p].level, got[s, p].trend) == pytest.approx((v, level, trend), abs=1e-9)


def cost(values, cuts):
    return sum(1 + ((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(cuts, [*cuts[1:], len(values)]))


def test_no_other_cut_has_a_smaller_total():
    rng = np.random.default_rng(3)
    for _ in range(60):
        values = rng.random(9) * 4 + rng.integers(0, 2) * np.repeat(rng.random(3) * 5, 3)
        every = ([0, *c] for k in range(9) for c in itertools.combinations(range(1, 9), k))
        assert cost(values, regimes.best_cuts(values)) == pytest.approx(min(cost(values, c) for c in every))


def test_regimes_cover_every_day_once(spark):
    day = lambda i: datetime.date(2020, 1, 1) + datetime.timedelta(i)
    rows = [("up", day(i), i, 10.0 + 5 * (i >= 20), float(i >= 20)) for i in range(30)] + [("flat", day(i), i, 7.0, None) for i in range(5)]
    got = regimes.regimes(spark.createDataFrame(rows, "symbol string, date date, pos long, close double, value double"), "symbol")
    assert sorted(map(tuple, got.collect())) == [("flat", 1, day(0), day(4), 5, 7.0), ("up", 1, day(0), day(19), 20, 10.0), ("up", 2, day(20), day(29), 10, 15.0)]
