import datetime

import pytest

from tickframe.functions.parsing import parse_price_double, parse_quote_date, price_status, normalise_symbol
from tickframe.operators import quotes as Q


def _col(spark, values, f):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(f("t")).collect()]


def test_price_status_and_values(spark):
    texts = ["12.30", " \t7\t ", "1.5e3", "+.5", "5.", "-0.25", None, "", "  ", "NaN", "nan", "nAn",
             "n/a", "null", "-", "1,234.5", "13,90", "−12.5", "١٢.٣", "1.2.3", "inf", "Infinity"]
    status = _col(spark, texts, price_status)
    assert status[:6] == ["valid"] * 6
    assert status[6:12] == ["missing"] * 6
    assert status[12:] == ["invalid"] * (len(texts) - 12)
    values = _col(spark, texts, parse_price_double)
    assert values[:6] == [12.3, 7.0, 1500.0, 0.5, 5.0, -0.25]
    assert all(v is None for v in values[6:])


def test_date_texts(spark):
    texts = ["2021-3-7", "2021-03-07", " 2021-03-07 ", "2020-02-29", "2021-02-30", "2021-13-01", "2021-00-10",
             "2021-01-00", "07-03-2021", "2021/03/07", "2021-03-07 10:00", "2021-03-07T00:00:00Z", "20210-1-1", None]
    got = _col(spark, texts, parse_quote_date)
    day = datetime.date(2021, 3, 7)
    assert got[:4] == [day, day, day, datetime.date(2020, 2, 29)]
    assert all(v is None for v in got[4:])


def test_symbols(spark):
    assert _col(spark, ["qzx", "QZX ", " abc", "", "  ", None], normalise_symbol) == ["QZX", "QZX", "ABC", None, None, None]


# Invented dirty lines: missing prices, a NaN, a null date, a date missing on every high.
DIRTY = [
    ("2020-01-02", "10", "12", "9", "11", "A"),
    ("2020-01-02", "20", "24", "19", "23", "B"),
    ("2020-01-03", "", "13", "10", "12", "A"),
    ("2020-01-03", "22", "23", "20", "20", "B"),
    ("2020-01-06", "12", None, "11", "12", "A"),
    ("2020-01-07", "15", "16", "14", "15", "A"),
    ("2020-01-07", "NaN", "18", "12", "15", "B"),
    (None, "1", "1", "1", "1", "A"),
    ("2020-1-2", "abc", "18", "14", "17", "c "),
]


def lines_df(spark, rows=DIRTY):
    return spark.createDataFrame(rows, "date string, open string, high string, low string, close string, name string")


def test_daily_series_of_dirty_lines(spark):
    got = {r.date.isoformat(): r for r in Q.published(Q.daily_series(lines_df(spark))).collect()}
    assert sorted(got) == ["2020-01-02", "2020-01-03", "2020-01-07"]
    r = got["2020-01-02"]
    # Means over three lines of 2 January, the unpadded text included; 'abc' counts as missing.
    assert (r.open, r.high, r.low, r.close) == (15.0, 18.0, 14.0, 17.0)
    assert (r.close_open, r.high_low) == (2.0, 4.0)
    r = got["2020-01-03"]
    assert (r.open, r.high, r.low, r.close, r.close_open) == (22.0, 18.0, 15.0, 16.0, -6.0)
    r = got["2020-01-07"]
    assert (r.open, r.close_open) == (15.0, 0.0)


def test_incomplete_dates_name_missing_means(spark):
    inc = Q.incomplete_dates(Q.daily_means(lines_df(spark))).collect()
    assert [(r.date.isoformat(), r.missing, r.lines) for r in inc] == [("2020-01-06", "high", 1)]


def test_means_round_half_even_to_ten_places(spark):
    # 0.00000000005 is exactly half a unit in the tenth place: rounds to even (0).
    rows = [("2020-01-02", "0.0000000001", "1", "1", "1", "A"), ("2020-01-02", "0", "1", "1", "1", "A")]
    r = Q.daily_means(lines_df(spark, rows)).collect()[0]
    assert r.open == 0.0
    rows = [("2020-01-02", "0.0000000003", "1", "1", "1", "A"), ("2020-01-02", "0", "1", "1", "1", "A")]
    r = Q.daily_means(lines_df(spark, rows)).collect()[0]
    assert r.open == 0.0000000002


def test_quarantine_lists_invalid_cells_only(spark):
    q = Q.price_quarantine(lines_df(spark)).collect()
    assert [(r.column, r.text) for r in q] == [("open", "abc")]


def test_missing_required_column_fails(spark):
    df = lines_df(spark).drop("close")
    with pytest.raises(ValueError):
        Q.daily_series(df)


def test_strict_typing_fails_on_bad_text(spark):
    ok = lines_df(spark, [("2020-01-02", "10", "12", "9", "11", "A"), ("2020-01-03", "", None, "NaN", "1", "A")])
    assert len(Q.typed_quotes(ok, strict=True).collect()) == 2
    for row in (("2020-01-02", "abc", "12", "9", "11", "A"), ("2020-02-30", "10", "12", "9", "11", "A")):
        with pytest.raises(Exception):
            Q.typed_quotes(lines_df(spark, [row]), strict=True).collect()


def test_prices_of_any_size_count(spark):
    # Made-up prices: sums that outgrow a decimal, fillers of nines, and numbers only a double holds.
    rows = [("2020-01-02", "9e19", "1e20", "9" * 20, "1234567890.125"), ("2020-01-02", "9e19", "12.5", "9" * 20, "-0.125"),
            ("2020-01-03", "1e300", "1e27", "-1e30", "5"), ("2020-01-03", "0", "9e26", "0", "4")]
    lines = spark.createDataFrame(rows, "date string, open string, high string, low string, close string")
    assert Q.price_quarantine(lines).count() == 0
    first, second = Q.daily_series(lines).orderBy("date").collect()
    assert [first[c] for c in ("open", "high", "low", "close")] == [9e19, 50000000000000000006.25, 1e20, 617283945.0]
    assert str(first.high_exact) == "50000000000000000006.2500000000" and first.high_low == -49999999999999999992.75
    assert [second[c] for c in ("open", "high", "low", "close")] == pytest.approx([5e299, 9.5e26, -5e29, 4.5]) and second.close_open == -5e299


def test_means_equal_exact_fractions(spark):
    import random
    from decimal import ROUND_HALF_EVEN, Decimal, localcontext

    rng = random.Random(6)
    groups = {f"2020-01-{d:02}": [f"{rng.choice(['', '-'])}{rng.randint(0, 10 ** rng.randint(1, 22))}.{rng.randint(0, 10**7)}" for _ in range(rng.randint(1, 9))]
              for d in range(1, 29)}
    rows = [(d, t, t, t, t) for d, ts in groups.items() for t in ts]
    got = Q.daily_series(spark.createDataFrame(rows, "date string, open string, high string, low string, close string")).collect()
    with localcontext() as c:
        c.prec = 80
        for r in got:
            values = [Decimal(t) if abs(Decimal(t)) < 10**20 else Decimal(t) // 1 - (Decimal(t) < 0) for t in groups[r.date.isoformat()]]
            assert r.open_exact == (sum(values) / len(values)).quantize(Decimal("1e-10"), ROUND_HALF_EVEN)
