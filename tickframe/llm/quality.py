"""Quality rules: word and line counts, and a labelling of lines by a conditional random field.

A linear-chain CRF labels each line content or boilerplate; the share of
characters in content lines decides whether a document stays.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import map_rows, utf8

UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
FEATURES = 7
#: Longest run of lines used as one training sequence; decoding takes whole texts.
TRAIN_LINES = 64


def line_features(line: bytes, seen: bool) -> tuple[float, ...]:
    """Bias, upper case share, other than letters, repeated words, short line, repeated line, no word."""
    words = line.split()
    if not words:
        return 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0
    visible = sum(map(len, words))
    letters = visible - len(line.translate(None, LETTERS + SPACES))
    upper = len(line) - len(line.translate(None, UPPER))
    return (1.0, upper / visible, 1 - letters / visible, 1 - len(set(words)) / len(words),
            1.0 if len(words) < 4 else 0.0, 1.0 if seen else 0.0, 0.0)


def text_features(text: bytes) -> tuple[np.ndarray, list[int]]:
    """Features and size in bytes of every line."""
    seen: set[bytes] = set()
    rows, sizes = [], []
    for line in text.split(b"\n"):
        rows.append(line_features(line, line in seen))
        seen.add(line)
        sizes.append(len(line))
    return np.array(rows), sizes


@dataclass
class LineModel:
    """Weights of the boilerplate label against content, and of the four label changes."""

    weights: np.ndarray
    change: np.ndarray

    def label(self, features: np.ndarray) -> list[int]:
        """The likeliest labels by Viterbi decoding: 0 content, 1 boilerplate. Ties go to content."""
        (cc, cb), (bc, bb) = self.change.tolist()
        content = boiler = 0.0
        back = []
        for k, score in enumerate((features @ self.weights).tolist()):
            if k:
                to_c, to_b = (content + cc, boiler + bc), (content + cb, boiler + bb)
                from_c, from_b = int(to_c[1] > to_c[0]), int(to_b[1] > to_b[0])
                back.append((from_c, from_b))
                content, boiler = to_c[from_c], to_b[from_b]
            boiler += score
        labels = [int(boiler > content)]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]

    def content_share(self, text: bytes) -> float:
        """Share of a text's bytes in content lines; 1 for an empty text."""
        features, sizes = text_features(text)
        total = sum(sizes)
        return sum(n for n, k in zip(sizes, self.label(features)) if not k) / total if total else 1.0


def train_lines(samples: list[tuple[bytes, int]], rounds: int = 100, rate: float = 0.5, decay: float = 1e-3) -> LineModel:
    """Fit the field to documents labelled 1 good or 0 bad, by its exact gradient.

    At first a document's label stands for all its lines. Then each line of a
    bad document takes the label that its own features give, since a bad
    document may hold good lines, and the field is fitted again. Both kinds of
    document weigh the same. Without documents of both every line is content.
    """
    cut = []
    for text, good in samples:
        x, _ = text_features(text)
        cut += [(x[i : i + TRAIN_LINES], 1 - good) for i in range(0, len(x), TRAIN_LINES)]
    count = Counter(y for _, y in cut)
    w, change = np.zeros(FEATURES), np.zeros((2, 2))
    if len(count) < 2:
        return LineModel(w, change)
    steps = max(len(x) for x, _ in cut)
    x = np.zeros((len(cut), steps, FEATURES))
    on = np.zeros((len(cut), steps), bool)
    for i, (rows, _) in enumerate(cut):
        x[i, : len(rows)], on[i, : len(rows)] = rows, True
    bad = np.array([k for _, k in cut])
    weight = np.array([0.5 / count[k] for k in bad]) / on.sum(axis=1)
    y = bad[:, None] * on
    for _ in range(rounds):
        miss = (y - 1 / (1 + np.exp(-x @ w))) * on * weight[:, None]
        w += rate * 10 * (np.einsum("it,itf->f", miss, x) - decay * w)
    y = y * (x @ w > 0)
    for _ in range(rounds):
        boiler, pair = marginals(x @ w, on, change)
        seen = np.stack([1 - y, y], axis=-1)
        miss = (y - boiler) * on * weight[:, None]
        step = np.einsum("ita,itb->itab", seen[:, :-1], seen[:, 1:]) - pair
        w += rate * 10 * (np.einsum("it,itf->f", miss, x) - decay * w)
        change += rate * (np.einsum("itab,it->ab", step, on[:, 1:] * weight[:, None]) - decay * change)
    return LineModel(w, change)


def marginals(score: np.ndarray, on: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of boilerplate at each line, and of each pair of labels at each step, by forward-backward."""
    n, steps = score.shape
    emit = np.stack([np.zeros_like(score), score], axis=-1)
    fwd, bwd = np.zeros_like(emit), np.zeros_like(emit)
    fwd[:, 0] = emit[:, 0]
    for t in range(1, steps):
        fwd[:, t] = np.logaddexp(fwd[:, t - 1, :1] + change[0], fwd[:, t - 1, 1:] + change[1]) + emit[:, t]
    for t in range(steps - 2, -1, -1):
        nxt = emit[:, t + 1] + bwd[:, t + 1]
        go = np.logaddexp(change[:, 0] + nxt[:, :1], change[:, 1] + nxt[:, 1:])
        bwd[:, t] = np.where(on[:, t + 1, None], go, 0.0)
    norm = np.logaddexp(*fwd[np.arange(n), on.sum(axis=1) - 1].T)[:, None]
    pair = fwd[:, :-1, :, None] + change + (emit + bwd)[:, 1:, None, :] - norm[:, :, None, None]
    return np.exp(np.minimum(fwd[:, :, 1] + bwd[:, :, 1] - norm, 0)), np.exp(np.minimum(pair, 0))


def fit_line_model(docs: DataFrame, labels: DataFrame, per_class: int = 1000) -> LineModel:
    """Train on about `per_class` whole texts of each class, picked by a hash of the document id.

    `labels` has doc_id and quality (1 good, 0 bad); other values and documents labelled both ways are left out.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("good"), F.max("quality").alias("other"))
    known = known.where("good = other and doc_id is not null").select("doc_id", "good")
    sizes = {r[0]: r[1] for r in known.groupBy("good").count().collect()}
    if len(sizes) < 2:
        return train_lines([])
    share = F.when(F.col("good") == 1, int(1e6 * min(1, per_class / sizes[1]))).otherwise(int(1e6 * min(1, per_class / sizes[0])))
    picked = known.where(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000)) < share)
    rows = docs.select("doc_id", utf8(F.col("text")).alias("t")).join(F.broadcast(picked), "doc_id").select("t", "good")
    return train_lines(sorted((bytes(t), int(g)) for t, g in rows.collect()))


def repeated_words(words: list[bytes], span: int = 3) -> int:
    """Words inside windows of `span` words that the text holds at least twice."""
    grams = list(zip(*(words[k:] for k in range(span))))
    if len(set(grams)) == len(grams):
        return 0
    count = Counter(grams)
    covered = end = 0
    for i, g in enumerate(grams):
        if count[g] > 1:
            covered += i + span - max(i, end)
            end = i + span
    return covered


def quality_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines that hold a word, and words in repeated windows."""
    words = text.split()
    visible = text.translate(None, SPACES + bytes(range(0x80, 0xC0)))  # one byte left for each code point
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return len(words), len(visible), symbols, len(lines) - len(set(lines)), repeated_words(words)


def rate_quality(docs: DataFrame, model: LineModel, keep: dict[str, Column] | None = None, text_col: str = "text",
                 min_words: int = 50, max_repeated: float = 0.5, min_content: float = 0.5) -> DataFrame:
    """Counts, content share and verdict for every whole text.

    Columns: those of `keep` by name, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, content_share, base_failed (too few words or
    too many in repeated windows) and kept. Null text has no words and fails.
    Every row gives one row; other columns are ignored.
    """
    keep = keep or {"doc_id": F.col("doc_id")}
    types = dict(docs.select(*(c.alias(k) for k, c in keep.items())).dtypes)
    schema = ", ".join(f"`{k}` {types[k]}" for k in keep) + (
        ", n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " content_share double, base_failed boolean, kept boolean")

    def work(rows):
        for *kept, text in rows:
            counts = quality_counts(text)
            failed = counts[0] < min_words or counts[4] > max_repeated * counts[0]
            share = model.content_share(text)
            yield *kept, *counts, share, failed, not failed and share >= min_content

    return map_rows(docs, [*keep.values(), utf8(F.col(text_col))], work, schema)


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality counts and verdicts of all documents, the line model trained on the labelled ones."""
    return rate_quality(docs, fit_line_model(docs, labels))
