"""Language identification by averaged hashed subword embeddings.

A text is the average of the embeddings of its hashed byte n-grams; a linear
softmax over that average gives the language. Both are trained by stochastic
gradient descent in NumPy on a bounded sample. A held-back part of the sample
sets the softmax temperature and the score below which an answer is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import map_rows, utf8

BITS = 16
GRAMS = (2, 3, 4)
BLOCK = 1 << 18
UNDETERMINED = "und"


def gram_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Hash buckets of the byte n-grams inside words, in blocks of bounded size.

    ASCII case is ignored. A gram may begin or end with the white space beside
    a word, never hold any within.
    """
    data = np.frombuffer(b" " + text.lower() + b" ", np.uint8)
    for at in range(0, len(data) - 1, BLOCK):
        block = data[at : at + BLOCK + max(GRAMS) - 1]
        letters = block.astype(np.uint32)
        space = block <= 32
        for n in GRAMS:
            count = min(len(block) - n + 1, BLOCK)
            if count <= 0:
                continue
            code = letters[:count].copy()
            inside = np.zeros(count, bool)
            for k in range(1, n):
                code = code * np.uint32(257) + letters[k : k + count]
                if k < n - 1:
                    inside |= space[k : k + count]
            code = (code + np.uint32(n)) * np.uint32(2654435761)
            yield (code >> np.uint32(32 - BITS))[~inside]


@dataclass
class LanguageModel:
    labels: list[str]
    table: np.ndarray  # logit of each language for each bucket
    bias: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0

    def logits(self, text: bytes) -> np.ndarray:
        total, count = np.zeros(len(self.labels)), 0
        for buckets in gram_buckets(text):
            total += self.table[buckets].sum(axis=0)
            count += len(buckets)
        return total / max(count, 1) + self.bias

    def predict(self, text: bytes) -> tuple[str, float]:
        p = softmax(self.logits(text) / self.temperature)
        best = int(np.argmax(p))
        return self.labels[best], float(p[best])


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(samples: list[tuple[bytes, str]], dim: int = 16, epochs: int = 5, rate: float = 0.5,
          reject_share: float = 0.01, seed: int = 1) -> LanguageModel:
    """Fit embeddings and softmax; every fifth sample only calibrates.

    The temperature minimises the log loss of the calibration part. The
    rejection score is passed by all but `reject_share` of its right answers.
    """
    labels = sorted({lang for _, lang in samples})
    if not labels:
        return LanguageModel([UNDETERMINED], np.zeros((1 << BITS, 1), np.float32), np.zeros(1))
    rng = np.random.default_rng(seed)
    emb = rng.normal(0, 0.1, (1 << BITS, dim))
    out = np.zeros((dim, len(labels)))
    bias = np.zeros(len(labels))
    code = {lang: k for k, lang in enumerate(labels)}
    fit = [s for i, s in enumerate(samples) if i % 5] or samples
    hold = samples[::5]
    bags = []
    for text, lang in fit:
        buckets = np.concatenate([*gram_buckets(text), np.zeros(0, np.uint32)])
        ids, counts = np.unique(buckets, return_counts=True)
        if len(ids):
            bags.append((ids, counts / counts.sum(), code[lang]))
    share = np.bincount([k for _, _, k in bags], minlength=len(labels)) if bags else np.ones(len(labels))
    weight = share.sum() / np.maximum(share, 1) / len(labels)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(bags)):
            ids, part, k = bags[i]
            mean = part @ emb[ids]
            err = softmax(mean @ out + bias)
            err[k] -= 1
            err *= step * min(weight[k], 5)
            back = out @ err
            out -= np.outer(mean, err)
            bias -= 0.1 * err
            emb[ids] -= np.outer(part * min(len(ids), 100), back)
    model = LanguageModel(labels, (emb @ out).astype(np.float32), bias)
    if hold:
        z = np.array([model.logits(t) for t, _ in hold])
        truth = np.array([code[lang] for _, lang in hold])
        pick = np.arange(len(truth))
        loss = {t: -np.log(softmax(z / t)[pick, truth] + 1e-12).mean() for t in np.geomspace(0.05, 20, 60)}
        model.temperature = float(min(loss, key=loss.get))
        p = softmax(z / model.temperature)
        right = p.max(axis=1)[p.argmax(axis=1) == truth]
        model.reject_below = float(np.quantile(right, reject_share)) if len(right) else 0.0
    return model


def fit_languages(docs: DataFrame, per_language: int = 500, text_col: str = "text", lang_col: str = "lang",
                  id_col: str = "doc_id") -> LanguageModel:
    """Train on about `per_language` whole texts of each language, picked by a hash of id and text."""
    rows = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(lang_col).count().collect()}
    if not sizes:
        return train([])
    pick = F.pmod(F.xxhash64(F.col(id_col), F.length(text_col), F.lit(7)), F.lit(1_000_000))
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, int(1_000_000 * min(1.0, per_language / n)))))
    sample = rows.where(pick < share[F.col(lang_col)]).select(utf8(F.col(text_col)).alias("t"), lang_col)
    return train(sorted((bytes(t), lang) for t, lang in sample.collect()))


def identify(docs: DataFrame, model: LanguageModel, keep: dict[str, Column] | None = None,
             text_col: str = "text") -> DataFrame:
    """Language, score and rejection for every whole text.

    Columns: those of `keep` (long or boolean expressions by name), `lang`,
    `score` (0 to 1) and `rejected` (the score is below the calibrated
    bound). Null texts and texts without a letter are `und` with score 0, not
    rejected. Every input row gives one output row; other columns are ignored.
    """
    keep = keep or {"doc_id": F.col("doc_id")}
    types = dict(docs.select(*(c.alias(k) for k, c in keep.items())).dtypes)
    schema = ", ".join(f"`{k}` {types[k]}" for k in keep) + ", lang string, score double, rejected boolean"

    def work(rows):
        for *kept, has_letter, text in rows:
            lang, score = model.predict(text) if has_letter else (UNDETERMINED, 0.0)
            yield *kept, lang, score, has_letter and score < model.reject_below

    letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return map_rows(docs, [*keep.values(), letter, utf8(F.col(text_col))], work, schema)


def held_out_languages(docs: DataFrame) -> DataFrame:
    """Languages of all documents, learned from three quarters of them.

    A document is held out when the CRC-32 of its id leaves 2 modulo 4.
    """
    held = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    model = fit_languages(docs.where(~held))
    found = identify(docs, model, {"doc_id": F.col("doc_id"), "held_out": held})
    return found.withColumnRenamed("lang", "lang_pred")
