"""Repeat removal against brute force, on small made-up texts."""

import hashlib
import random

import numpy as np
import pytest
from tickframe.llm.passages import anchors, prefix_hashes, whole_texts
from tickframe.llm.phrases import phrase_report, recurring_runs, word_hashes
from tickframe.llm.substrings import repeat_report

SCHEMA = "doc_id long, text string, spans string, mark int, id int"


def made_up_rows():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    shared, other = text(60), text(45)
    rows = [text(80) + " " + shared + " " + text(20), shared, text(9) + "\n" + shared[3:] + "  " + other, other + " " + other,
            "ab" * 400, "z" * 199, "z" * 200, "y" * 201, ("one two three " * 40).strip(), "", None, "  \n ", text(3000) + " " + other,
            shared[: len(shared) // 2] + " " + shared[len(shared) // 2 :]]
    rows = [(i, t) for i, t in enumerate(rows)] + [(None, text(10) + " " + other), (1, shared)]
    return [(i, t, "x", 1, 2) for i, t in rows]


def removed_bytes(rows):
    texts = [(t or "").encode() for _, t, *_ in rows]
    count = {}
    for t in texts:
        for i in range(len(t) - 199):
            count[t[i : i + 200]] = count.get(t[i : i + 200], 0) + 1
    for (doc, *_), t in zip(rows, texts):
        gone = [False] * len(t)
        for i in range(len(t) - 199):
            if count[t[i : i + 200]] > 1:
                gone[i : i + 200] = [True] * 200
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield doc, len(t), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()


def removed_words(rows):
    order = lambda doc: (doc is None, doc or 0)
    texts = [(doc, (t or "").encode().split()) for doc, t, *_ in rows]
    first = {}
    for doc, w in sorted(texts, key=lambda r: order(r[0])):
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i : i + 13]), doc)
    for doc, w in texts:
        gone = [False] * len(w)
        for i in range(len(w) - 12):
            if order(first[tuple(w[i : i + 13])]) < order(doc):
                gone[i : i + 13] = [True] * 13
        yield doc, len(w), sum(gone), hashlib.sha256(b" ".join(x for x, g in zip(w, gone) if not g)).hexdigest()


@pytest.mark.parametrize("job, expected", [(repeat_report, removed_bytes), (phrase_report, removed_words)])
def test_matches_brute_force(spark, job, expected):
    rows = made_up_rows()
    got = job(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected(rows), key=repr)


@pytest.mark.parametrize("job", [repeat_report, phrase_report])
def test_empty_table(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).collect() == []


def test_common_phrase_among_very_many_words(spark):
    # Made-up texts: four words that all share, which anchor every window around them, between words of their own.
    common = min((f"a{i} b c d" for i in range(20_000)), key=lambda t: anchors(prefix_hashes(word_hashes(t.encode())), 4)[0])
    own = lambda n, side: " ".join(f"{n * 18 + k:x}{side}" for k in range(9))
    rows = [(n, f"{own(n, 'x')} {common} {own(n, 'y')}") for n in range(70_000)]
    rows += [(70_000 + n, f"{own(n, 'x')} {common} other {n}") for n in range(3)]
    got = phrase_report(spark.createDataFrame(rows, "doc_id long, text string").repartition(8)).where("n_removed > 0").collect()
    assert sorted((r.doc_id, r.n_removed) for r in got) == [(70_000 + n, 13) for n in range(3)]


def test_runs_that_share_only_few_words_are_not_kept(spark, tmp_path):
    # Made-up texts: one of thirteen words that two share, and four words that all share between words of their own.
    common = min((f"a{i} b c d" for i in range(20_000)), key=lambda t: anchors(prefix_hashes(word_hashes(t.encode())), 4)[0])
    own = lambda n, side: " ".join(f"{n * 18 + k:x}{side}" for k in range(9))
    rows = [(n, f"{own(n, 'x')} {common} {own(n, 'y')}") for n in range(50)] + [(50, f"{own(7, 'x')} {common} other")]
    texts = whole_texts(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text")
    assert sorted(r.id for r in recurring_runs(texts, str(tmp_path)).collect()) == [7, 50]


def test_different_bytes_with_equal_hashes_stay(spark):
    # Made-up texts whose polynomial hashes agree as a whole, though their first 24 bytes differ.
    rest = " ".join(str(i * i + 3) for i in range(100))[:176]
    texts = ["aaacetjaclaadvaaaaaaaait" + rest, "zzpaaaamaarjaanfgqexxfaa" + rest]
    assert len({int(prefix_hashes(np.frombuffer(t.encode(), np.uint8))[-1]) for t in texts}) == 1
    got = repeat_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.n_removed for r in got] == [0, 0]


def test_different_words_with_equal_hashes_stay(spark):
    # The same made-up bytes as the first of thirteen words.
    texts = [first + " one two three four five six seven eight nine ten eleven twelve" for first in ("aaacetjaclaadvaaaaaaait", "zzpaaaamaarjaanfgqexxfaa")]
    texts = [t.replace("ait ", "ait3 ").replace("faa ", "faa3 ") for t in texts]
    got = phrase_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.n_removed for r in got] == [0, 0]
