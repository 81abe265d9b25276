"""Periodic runs against brute force, on small made-up texts."""

import hashlib
import random

import pytest
from tickframe.llm.periodic import periodic_runs, run_report, word_numbers


def all_runs(words):
    """Every run, by trying each period on each stretch."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(24, 3 * q):
                found.setdefault((i, j - i + q), q)  # the smallest period comes first
            i = max(j, i) + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_finds_all_runs_of_random_texts():
    rng = random.Random(3)
    seen = 0
    for _ in range(400):
        words = []
        while len(words) < rng.randint(0, 400):
            part = rng.choices("ab" if rng.random() < 0.5 else "abcdefgh", k=rng.randint(1, 60))
            words += (part * rng.randint(1, 9))[: rng.randint(1, 300)]
        runs = all_runs(words)
        assert periodic_runs(word_numbers(words)) == runs
        seen += len(runs)
    assert seen > 300


def test_long_texts_of_one_word_or_phrase():
    assert periodic_runs(word_numbers([b"a"] * 300_000)) == [(0, 300_000, 1)]
    assert periodic_runs(word_numbers([b"%d" % (i % 50_000) for i in range(200_000)])) == [(0, 200_000, 50_000)]


def test_report(spark, odd_documents):
    got = {(r.doc_id, r.n_runs): r for r in run_report(odd_documents).collect()}
    assert run_report(odd_documents).count() == odd_documents.count()
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    prose = got[4, 1]  # thirteen words, thirty times
    assert (prose.start, prose.length, prose.period, prose.exponent_milli) == (0, 390, 13, 30_000)
    assert prose.runs_sha256 == sha("0,390,13\n")
    assert prose.collapsed_sha256 == sha("The quick brown fox jumps over the lazy dog near the river bank.")
    assert got[0, 0].start is None and got[0, 0].collapsed_sha256 == got[0, 0].runs_sha256 == sha("")


def test_most_periods_first_of_equals(spark):
    text = " ".join(["a b"] * 20 + ["x"] + ["c"] * 24 + ["y"] + ["d"] * 24)  # made up
    row = run_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 41, 24, 1, 24_000)


def test_empty_table(no_documents):
    assert run_report(no_documents).collect() == []
