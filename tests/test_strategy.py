"""Returns of direction trading against plain Python, on made-up prices."""

import datetime
import random
from decimal import Decimal

import pytest

from tickframe.operators.strategy import strategy_returns


def expected(days, k=7):
    capital = hold = peak = 1.0
    fall, trades = 0.0, 0
    for i, (o, c) in enumerate(days[1:], 1):
        near = sorted(range(i), key=lambda j: (abs(days[j][0] - o), j))[:k]
        up = 2 * sum(days[j][1] >= days[j][0] for j in near) >= len(near)
        if o > 0 and c > 0:
            hold *= c / o
            if up:
                capital, trades = capital * c / o, trades + 1
        peak = max(peak, capital)
        fall = max(fall, 1 - capital / peak)
    return len(days) - 1, trades, capital - 1, hold - 1, fall


def test_returns_match_plain_python(spark):
    rng = random.Random(8)
    series = {s: [(float(rng.randint(8, 14)), float(rng.randint(8, 14))) for _ in range(n)] for s, n in (("a", 60), ("b", 2), ("c", 1))}
    series["d"] = [(5.0, 6.0), (0.0, 4.0), (3.0, -1.0), (4.0, 2.0), (2.0, 3.0)]
    rows = [(s, datetime.date(2020, 1, 1) + datetime.timedelta(i), Decimal(o), int(c >= o), o, c) for s, days in series.items() for i, (o, c) in enumerate(days)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "symbol string, date date, open_exact decimal(38,10), label int, open double, close double")
    got = {r.symbol: tuple(r)[1:] for r in strategy_returns(df, "symbol").collect()}
    assert set(got) == {"a", "b", "d"}
    for s, found in got.items():
        assert found == pytest.approx(expected(series[s]), abs=1e-9)
    assert strategy_returns(df.where("false"), "symbol").collect() == []
