"""Landed CSV files, with made-up content."""

from tickframe.plans import direction
from tickframe.sources.csv_files import file_records


def test_records_follow_the_header():
    text = 'name,close,open,note,high,low,date\r\n"A,B",2,1,"two\nlines, ""quoted""",3,"",2021-03-01\r\n\r\nC,5\r\n'
    assert list(file_records(text)) == [["2021-03-01", "1", "3", None, "2", None, "A,B"], [None, None, None, None, "5", None, "C"]]
    assert file_records("") is None
    assert file_records("date,open,high,low,last\n1,2,3,4,5") is None
    assert file_records("date,open,open,high,low,close\n") is None
    assert list(file_records("date,open,high,low,close\n")) == []


def test_walk_forward_matches_plain_loops(spark, sf_small):
    rows = {}
    for r in direction.S.direction_labels(direction.series_by_symbol(spark, sf_small), ["symbol"]).collect():
        rows.setdefault(r.symbol, []).append((r.date, r.open_exact, r.label))
    want = {}
    for symbol, days in rows.items():
        days.sort()
        hits = 0
        for i in range(1, len(days)):
            near = sorted(days[:i], key=lambda d: (abs(d[1] - days[i][1]), d[0]))[:7]
            hits += int(2 * sum(d[2] for d in near) >= len(near)) == days[i][2]
        if len(days) > 1:
            want[symbol] = (hits, len(days) - 1)
    got = direction.direction_walk_forward_by_symbol(spark, sf_small).collect()
    assert {r.symbol: (r.correct, r.total) for r in got} == want
