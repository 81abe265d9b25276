"""Removal of long byte strings that occur more than once, by a hash-compared suffix sort.

Suffixes are merge-sorted by their first bytes up to the length in question.
Two suffixes are compared by binary search for their common extension on
prefix polynomial hashes, which takes a logarithmic number of steps. Equal
neighbours in the sorted order are checked byte by byte. Stretches that occur
again as a whole are told by a strong digest and are not sorted.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .passages import anchors, equal_spans, in_blocks, merged, prefix_hashes, span_hashes, whole_texts, window_spans, without_spans

WIDTH = 200
GRAM = 48
#: Suffixes that are sorted together, which bounds the memory of a task.
SORTED = 50_000


class Suffixes:
    """Comparison of the suffixes of `data`, cut to `width` bytes."""

    def __init__(self, data: np.ndarray, width: int):
        self.data, self.width, self.prefix = data, width, prefix_hashes(data)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common extension of each pair, by binary search."""
        same = np.zeros(len(a), np.int64)
        equal = span_hashes(self.prefix, a, a + self.width) == span_hashes(self.prefix, b, b + self.width)
        same[equal] = self.width
        left = np.flatnonzero(~equal)
        a, b = a[left], b[left]
        low, high = np.zeros(len(left), np.int64), np.full(len(left), self.width - 1)
        while (low < high).any():
            middle = (low + high + 1) // 2
            match = span_hashes(self.prefix, a, a + middle) == span_hashes(self.prefix, b, b + middle)
            low, high = np.where(match, middle, low), np.where(match, high, middle - 1)
        same[left] = low
        return same

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 as each suffix of `a` sorts before, with or after that of `b`."""
        n = self.common(a, b)
        at = np.minimum(n, self.width - 1)
        return np.where(n == self.width, 0, np.sign(self.data[a + at].astype(np.int16) - self.data[b + at]))

    def sort(self, order: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Merge-sort each class of suffixes; `start` and `size` give the class of every entry of `order`."""
        place, run = np.arange(len(order)), 1
        while run < size.max(initial=0):
            block = (place - start) // run
            low = start + (block ^ 1) * run
            base = np.minimum(start + (block & ~1) * run, start + size)
            low = np.minimum(low, start + size)
            high = np.minimum(low + run, start + size)
            other = low.copy()
            while True:  # how many of the neighbouring run sort before each entry
                todo = np.flatnonzero(low < high)
                if not len(todo):
                    break
                middle = (low[todo] + high[todo]) // 2
                sign = self.before(order[middle], order[todo])
                less = (sign < 0) | ((sign == 0) & (block[todo] & 1 == 1))
                low[todo], high[todo] = np.where(less, middle + 1, low[todo]), np.where(less, high[todo], middle)
            to = base + (place - start) % run + low - other
            merged_order = np.empty_like(order)
            merged_order[to] = order
            order, run = merged_order, 2 * run
        return order


def repeated_windows(parts: list[tuple[int, bytes]], width: int = WIDTH, gram: int = GRAM) -> list[np.ndarray]:
    """For each (anchor, text), which windows of `width` bytes occur again in any of the texts."""
    data = np.frombuffer(b"".join(p for _, p in parts), np.uint8)
    sizes = np.array([len(p) for _, p in parts])
    begin = np.cumsum(sizes) - sizes
    counts = sizes - width + 1
    suffixes = Suffixes(data, width)
    part = np.repeat(np.arange(len(parts)), counts)
    windows = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + begin[part]
    # Equal windows hold their anchor first at the same distance, so only such windows are compared.
    keys = np.array([a for a, _ in parts], np.int64)
    grams = anchors(suffixes.prefix, gram).view(np.int64)
    hits = np.flatnonzero(grams == np.repeat(keys, sizes)[: len(grams)])
    distance = hits[np.searchsorted(hits, windows)] - windows
    group = np.cumsum(np.concatenate([[0], keys[1:] != keys[:-1]]))[part] * width + distance
    order = np.argsort(group, kind="stable")
    ranked = group[order]
    first = np.concatenate([[0], np.flatnonzero(ranked[1:] != ranked[:-1]) + 1])
    size = np.diff(np.append(first, len(ranked)))
    entries, size = windows[order[np.repeat(size > 1, size)]], size[size > 1]
    del group, order, ranked, distance, hits, grams, part, windows
    pairs = [(np.zeros(0, np.int64),) * 2]
    ends = np.cumsum(size)
    done = classes = 0
    while classes < len(size):  # whole classes, SORTED suffixes or so at a time
        upto = max(classes + 1, int(np.searchsorted(ends, done + SORTED, "right")))
        own = size[classes:upto]
        start = np.repeat(np.cumsum(own) - own, own)
        ranked = suffixes.sort(entries[done : ends[upto - 1]], start, np.repeat(own, own))
        pair = np.flatnonzero(start[1:] == start[:-1])
        first, second = ranked[pair], ranked[pair + 1]
        equal = suffixes.common(first, second) == width
        pairs.append((first[equal], second[equal]))
        done, classes = int(ends[upto - 1]), upto
    a, b = (np.concatenate(x) for x in zip(*pairs))
    twice = np.zeros(len(data), bool)
    # Collisions: pairs at one distance are checked together, each stretch of bytes once.
    by = np.lexsort((a, b - a))
    a, b = a[by], b[by]
    cut = np.flatnonzero((np.diff(a) != 1) | (np.diff(b) != 1)) + 1
    for i, j in zip([0, *cut.tolist()], [*cut.tolist(), len(a)]):
        if i == j:
            continue
        s, t, n = a[i], b[i], j - i
        match = data[s : s + n + width - 1] == data[t : t + n + width - 1]
        good = np.ones(n, bool) if match.all() else np.convolve(match, np.ones(width), "valid") > width - 0.5
        twice[s : s + n] |= good
        twice[t : t + n] |= good
    return [twice[i : i + n] for i, n in zip(begin, counts)]


def compare_parts(rows):
    for block in in_blocks(rows, 1 << 20):
        for (_, doc, mark, start, _), marked in zip(block, repeated_windows([(r[0], r[4]) for r in block])):
            for a, b in window_spans(marked, WIDTH):
                yield doc, mark, start + a, start + b


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a 200-byte string that starts anywhere else too.

    One row per document: the id, n_bytes, `spans` (removed, in bytes of the
    UTF-8 text) and `kept`, the bytes left. All copies go, also overlapping
    ones and those in one document; strings are judged on the input. Null text
    is empty; rows repeated with the same id are documents of their own.
    """
    texts = whole_texts(docs, id_col, text_col)
    spans = equal_spans(
        texts, lambda data: np.frombuffer(data, np.uint8), lambda data: lambda a, b: data[a:b], WIDTH, GRAM,
        settled=F.col("same") > 1, compared=F.col("nth") == 1, compare=compare_parts, within=True, name="repeated-bytes", digests=True)

    def work(rows):
        for doc, data, found in rows:
            gone = merged(found)
            edges = [0, *(x for s in gone for x in s), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            yield None if doc == (1 << 63) - 1 else doc, len(data), [{"start": a, "stop": b} for a, b in gone], kept

    return without_spans(texts, spans, work, "doc_id long, n_bytes long, spans array<struct<start:int,stop:int>>, kept binary").withColumnRenamed("doc_id", id_col)


def repeat_report(docs: DataFrame) -> DataFrame:
    """How much of each document is repeated elsewhere, and a digest of the rest."""
    return remove_repeats(docs).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
