"""Toxicity on made-up texts, with invented words for insults and groups."""

import random

import numpy as np
import pytest
from tickframe.llm import toxicity
from tickframe.llm.toxicity import fit_toxicity, held_out_toxicity, pairs, rate_toxicity, term_hashes, train


def made_up(n, seed):
    """Texts that are toxic where 'zorp' meets 'flimmers'; either word alone is harmless."""
    rng = random.Random(seed)
    for i in range(n):
        words = [f"w{rng.randint(0, 300)}" for _ in range(rng.randint(3, 60))]
        kind = i % 4
        words += ["zorp"] * (kind in (0, 1)) + ["Flimmers,"] * (kind in (0, 2))
        rng.shuffle(words)
        yield " ".join(words), int(kind == 0)


def test_sum_over_all_pairs():
    f = np.random.default_rng(4).normal(size=(7, 3))
    assert pairs(f) == pytest.approx(sum(f[i] @ f[j] for i in range(7) for j in range(i)))


def test_learns_words_that_offend_together():
    model = train([(term_hashes(t.encode()), y) for t, y in made_up(2000, 1)])
    right = [(model.score(t.encode()) >= 0.3) == y for t, y in made_up(400, 2)]
    assert sum(right) >= 392
    first, second = (int(np.searchsorted(model.terms, term_hashes(t)[0])) for t in (b"zorp", b"flimmers"))
    assert model.factors[first] @ model.factors[second] > 0.1


def test_terms_of_long_texts_do_not_depend_on_blocks(monkeypatch):
    text = " ".join(f"Word{i},x{i % 7}" for i in range(3000)).encode()
    whole = term_hashes(text)
    monkeypatch.setattr(toxicity, "BLOCK", 100)
    assert (term_hashes(text) == whole).all() and len(whole) == 3007


def test_held_out_documents(spark):
    rows = list(enumerate(made_up(1200, 3)))
    docs = spark.createDataFrame([(i, t) for i, (t, _) in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y, 1) for i, (_, y) in rows if i % 10], "doc_id long, toxic int, quality int")
    got = held_out_toxicity(docs, labels).collect()
    held = [r.predicted == rows[r.doc_id][1][1] for r in got if r.held_out]
    assert len(got) == 1200 and sum(held) >= 0.97 * len(held) > 200


def test_odd_rows(spark, odd_documents, no_documents):
    # Made-up labels: null, contradicting and without document.
    labels = spark.createDataFrame([(4, 1), (4, 0), (5, None), (None, 1), (6, 0), (99, 1)], "doc_id long, toxic int")
    model = fit_toxicity(odd_documents, labels)
    scores = rate_toxicity(odd_documents, model).collect()
    assert len(scores) == odd_documents.count() and all(0 <= r.score <= 1 for r in scores)
    assert rate_toxicity(no_documents, model).collect() == []
    assert {r.score for r in rate_toxicity(odd_documents, fit_toxicity(no_documents, labels)).collect()} == {0.5}
