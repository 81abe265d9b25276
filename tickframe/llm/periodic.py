"""Detection and collapse of periodic runs: word sequences repeated back to back.

Seeds come from an index of equal k-grams within a text, extensions follow
their diagonal, that is, all pairs of words one lag apart. A run of smallest
period q holds at least three periods and 24 words, so 16 words or more recur
one period on. Grams of 16 words thus find all periods up to 16, grams of 32
those up to 32, and so on. A gram no shorter than the period cannot recur
within it, so neighbouring occurrences are all the pairs that are needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import map_rows, utf8

SHORTEST, PERIODS = 24, 3
#: The fewest words of a run that recur one period on.
GRAM = 16

RUN = "struct<start:long,length:long,period:long>"


def word_numbers(words: list[bytes]) -> np.ndarray:
    """A number for each word, the same for equal words."""
    known: dict[bytes, int] = {}
    return np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))


def gram_pairs(words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(k, positions, lags to the next occurrence) of all k-grams that recur, for k = 16, 32, ...

    Grams are numbered exactly, by pairs of the numbers of their halves. Those
    that occur once are left out of the next round, which ends most texts early.
    """
    n, k = len(words), 1
    number = np.where(np.bincount(words)[words] > 1, words, -1) if n else words
    while 2 * k <= n and PERIODS * k <= n:
        at = np.flatnonzero((number[: n - 2 * k + 1] >= 0) & (number[k : n - k + 1] >= 0))
        pair = number[at] * (n + 1) + number[at + k]
        order = np.argsort(pair, kind="stable")
        at, pair = at[order], pair[order]
        same = pair[1:] == pair[:-1]
        if not same.any():
            return
        k *= 2
        if k >= GRAM:
            yield k, at[:-1][same], (at[1:] - at[:-1])[same]
        twice = np.append(same, False) | np.append(False, same)
        number = np.full(n - k + 1, -1)
        number[at[twice]] = np.cumsum(np.append(0, ~same))[twice]


def agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many values agree from the start of two arrays of one length."""
    done, size = 0, 64
    while done < len(a):
        differ = a[done : done + size] != b[done : done + size]
        if differ.any():
            return done + int(differ.argmax())
        done, size = done + size, 2 * size
    return len(a)


def periodic_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every run in numbered words, by start, then period."""
    runs, n = [], len(words)
    for k, at, lag in gram_pairs(words):
        fits = (lag <= k) & ((lag > k // 2) | (k == GRAM))
        at, lag = at[fits], lag[fits]
        order = np.lexsort((at, lag))
        covered: dict[int, int] = {}  # by lag, the end of the furthest extension
        for i, q in zip(at[order].tolist(), lag[order].tolist()):
            if i < covered.get(q, 0):
                continue
            start = i - agreeing(words[:i][::-1], words[q : i + q][::-1])
            covered[q] = end = i + agreeing(words[i : n - q], words[i + q :])
            if end - start + q >= max(SHORTEST, PERIODS * q):
                runs.append((start, end - start + q, q))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the periodic runs of every text and keep only the first period of each.

    One row per input row: the id, n_words, `runs` (start, length and smallest
    period in words, by start, then period) and `kept`, the words left, joined
    by one space, as UTF-8. Words are separated by ASCII white space. A run
    holds three periods and 24 words or more. Null text has no words; rows
    with equal ids are texts of their own; other columns are ignored.
    """
    def work(rows):
        for doc, text in rows:
            words = text.split()
            runs = periodic_runs(word_numbers(words))
            stay = np.ones(len(words), bool)
            for start, length, period in runs:
                stay[start + period : start + length] = False
            kept = b" ".join(compress(words, stay.tolist()) if runs else words)
            yield doc, len(words), [dict(zip(("start", "length", "period"), r)) for r in runs], kept

    found = map_rows(docs, [F.col(id_col).cast("long"), utf8(F.col(text_col))], work, f"id long, n_words long, runs array<{RUN}>, kept binary")
    return found.withColumnRenamed("id", id_col)


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs of each document, its run of most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first counts, then the one of the
    shortest period. Without a run, its four columns are null.
    """
    more = lambda r, best: r["length"] * best["period"] > best["length"] * r["period"]
    most = F.aggregate("runs", F.lit(None).cast(RUN), lambda best, r: F.when(best.isNull() | more(r, best), r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return collapse_runs(docs).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.*", F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("kept", 256).alias("collapsed_sha256"))
