"""Toxicity of texts by a factorization machine over hashed terms.

The score adds a weight for every term that occurs and a product of factors
for every pair of them, so that words which only offend together count, too.
A text takes one pass whatever its number of pairs. Weights and factors are
learned in NumPy from a bounded sample of labelled documents; terms that tell
nothing about its labels have none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import map_rows, utf8
from .passages import mixed, prefix_hashes, span_hashes

BITS = 24
#: Bytes of a text that are hashed at once.
BLOCK = 1 << 20

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 or b == 39 else 32 for b in range(256))


def blocks(text: bytes) -> Iterator[bytes]:
    """The text in lower case without punctuation, cut between words. Only a word longer than a block is cut."""
    text = text.translate(_LETTERS)
    at = 0
    while at < len(text):
        end = len(text) if len(text) - at <= BLOCK else text.rfind(b" ", at, at + BLOCK) + 1 or at + BLOCK
        yield text[at:end]
        at = end


def term_hashes(text: bytes) -> np.ndarray:
    """Hashes of the different terms of a whole text, in order."""
    found = [np.zeros(0, np.int32)]
    for block in blocks(text):
        letters = np.frombuffer(block, np.uint8)
        inside = np.concatenate([[False], letters != 32, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        start, end = edges[::2], edges[1::2]
        hashes = mixed(span_hashes(prefix_hashes(letters), start, end) + (end - start).astype(np.uint64))
        found.append(np.unique(hashes >> np.uint64(64 - BITS)).astype(np.int32))
    return found[-1] if len(found) < 3 else np.unique(np.concatenate(found))


@dataclass
class ToxicityModel:
    terms: np.ndarray  # hashes in order
    weights: np.ndarray
    factors: np.ndarray  # one row for each term
    bias: float

    def score(self, text: bytes) -> float:
        """Probability that a text is toxic."""
        at = known_terms(self.terms, term_hashes(text))
        return float(probability(self.bias + self.weights[at].sum() + pairs(self.factors[at])))


def known_terms(known: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Places in `known` of those of `terms` that are there; both in order."""
    at = np.searchsorted(known, terms)
    at[at == len(known)] = 0
    return at[known[at] == terms] if len(known) else at[:0]


def pairs(factors: np.ndarray) -> float:
    """The sum of the products of all pairs of rows."""
    return ((factors.sum(axis=0) ** 2).sum() - (factors**2).sum()) / 2


def probability(z: float) -> float:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def evidence(toxic: np.ndarray, count: np.ndarray, all_toxic: float, total: int) -> np.ndarray:
    """Likelihood ratio statistic of each term and the label: `count` samples have the term, `toxic` of them are toxic."""
    part = lambda x: x * np.log(np.maximum(x, 1e-12))
    cells = part(toxic) + part(count - toxic) + part(all_toxic - toxic) + part(total - count - all_toxic + toxic)
    return 2 * (cells + part(total) - part(count) - part(total - count) - part(all_toxic) - part(total - all_toxic))


def train(samples: list[tuple[np.ndarray, float]], dim: int = 8, epochs: int = 10, rate: float = 0.3, shrink: float = 0.001,
          shrink_factors: float = 0.03, least: float = 12.0, seed: int = 1) -> ToxicityModel:
    """Fit a model to (term hashes, label) by stochastic gradient steps scaled for each term.

    Texts with equal terms count once, with their mean label. Only terms whose
    evidence is `least` or more take part. `shrink` and `shrink_factors` draw
    weights and factors to zero; pairs get what single terms cannot explain.
    """
    texts: dict[bytes, list[float]] = {}
    for terms, label in samples:
        texts.setdefault(terms.tobytes(), []).append(label)
    found = [(np.frombuffer(t, np.int32), sum(ys) / len(ys)) for t, ys in texts.items()]
    toxic, total = sum(y for _, y in found), len(found)
    known, at = np.unique(np.concatenate([np.zeros(0, np.int32), *(t for t, _ in found)]), return_inverse=True)
    count = np.bincount(at, minlength=len(known)).astype(float)
    labels = np.repeat([y for _, y in found], [len(t) for t, _ in found])
    known = known[evidence(np.bincount(at, labels, len(known)), count, toxic, total) >= least]
    bags = [(known_terms(known, t), y) for t, y in found]
    bias = float(np.log((toxic + 1) / (total - toxic + 1)))
    rng = np.random.default_rng(seed)
    w, v = np.zeros(len(known)), rng.normal(0, 0.01, (len(known), dim))
    w_sum, v_sum, bias_sum = np.ones(len(known)), np.ones((len(known), dim)), 1.0
    for _ in range(epochs):
        for i in rng.permutation(len(bags)):
            at, label = bags[i]
            own, f = w[at], v[at]
            total_f = f.sum(axis=0)
            error = probability(bias + own.sum() + pairs(f)) - label
            bias_sum += error**2
            bias -= rate * error / np.sqrt(bias_sum)
            w_sum[at] += error**2
            step = rate / np.sqrt(w_sum[at])
            moved = own - step * error
            w[at] = np.sign(moved) * np.maximum(np.abs(moved) - step * shrink, 0)
            slope = error * (total_f - f) + shrink_factors * f
            v_sum[at] += slope**2
            v[at] = f - rate * slope / np.sqrt(v_sum[at])
    return ToxicityModel(known, w, v, float(bias))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 20_000, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic") -> ToxicityModel:
    """Train on about `rows` labelled documents, picked by a hash of their id; all of them if there are fewer.

    Only the hashed terms of whole texts reach the driver, at most 2^24 small
    numbers for a document. Of contradicting labels the higher counts; without
    labels every text gets a score of one half.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).cast("int").alias("label"))
    known = known.join(docs.where(F.col(text_col).isNotNull()).select(id_col).distinct(), id_col, "left_semi")
    share = min(1.0, rows / max(known.count(), 1))
    picked = known.where(F.pmod(F.xxhash64(F.col(id_col), F.lit(5)), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col), F.col(text_col)).join(picked, id_col)

    def terms(rows):
        for doc, text, label in rows:
            yield doc, term_hashes(text).tobytes(), label

    found = map_rows(texts, [F.col(id_col).cast("long"), utf8(F.col(text_col)), F.col("label")], terms, "id long, terms binary, label int").collect()
    return train([(np.frombuffer(r.terms, np.int32), r.label) for r in sorted(found)])


def rate_toxicity(docs: DataFrame, model: ToxicityModel, keep: dict[str, Column] | None = None, text_col: str = "text") -> DataFrame:
    """Score every whole text from 0 to 1: the columns of `keep` (expressions by name) and `score`.

    Null texts count as empty and get the score of a text without any known
    term. Every input row gives one output row; other columns are ignored.
    """
    keep = keep or {"doc_id": F.col("doc_id")}
    types = dict(docs.select(*(c.alias(k) for k, c in keep.items())).dtypes)

    def work(rows):
        for *kept, text in rows:
            yield *kept, model.score(text)

    return map_rows(docs, [*keep.values(), utf8(F.col(text_col))], work, ", ".join(f"`{k}` {types[k]}" for k in keep) + ", score double")


def held_out_toxicity(docs: DataFrame, labels: DataFrame, toxic_from: float = 0.3) -> DataFrame:
    """Toxicity of all documents, learned from the labels of three quarters of them.

    A document is held out when the CRC-32 of its id leaves 2 modulo 4.
    """
    held = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    model = fit_toxicity(docs.where(~held), labels.where(~held))
    rated = rate_toxicity(docs, model, {"doc_id": F.col("doc_id"), "held_out": held})
    return rated.withColumn("predicted", (F.col("score") >= toxic_from).cast("int"))
