"""Removal of repeated phrases by sharded Aho-Corasick automata.

Phrases that recur are confirmed by counting over the whole corpus. Each shard
of documents gets the confirmed phrases that may occur in it, compiles them
into an automaton, and streams its texts through it to find every occurrence.
A phrase goes to a shard once, however many documents there hold it, and text
that the same documents share is one phrase, as long as it may be.
"""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, run_dir
from .batches import map_rows
from .passages import mixed, prefix_hashes, span_hashes, text_runs, whole_texts

WIDTH = 13
GRAM = 4
#: Windows in one shard that may recur, or so, which bounds the memory of its automata.
SHARD = 100_000


def word_hashes(data: bytes) -> np.ndarray:
    """A hash for each word of a text."""
    letters = np.frombuffer(data, np.uint8)
    inside = np.concatenate([[False], (letters != 32) & ((letters < 9) | (letters > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    return mixed(span_hashes(prefix_hashes(letters), start, end) + (end - start).astype(np.uint64))


def cut_words(data: bytes):
    words = data.split()
    return lambda a, b: b" ".join(words[a:b])


def digest(text: bytes, size: int) -> bytes:
    return hashlib.blake2b(text, digest_size=size).digest()


class Phrases:
    """Phrases with the smallest id of a document that holds them, found in any text in one pass.

    Each word becomes three letters of three alphabets, so that phrases match
    at whole words only and no state of the automaton has many followers.
    """

    def __init__(self):
        import ahocorasick

        self.codes, self.automaton = {}, ahocorasick.Automaton()

    def add(self, words: list[bytes], owner: int) -> None:
        codes = self.codes
        text = "".join([codes.get(w) or codes.setdefault(w, code(len(codes))) for w in words])
        if self.automaton.get(text, (owner + 1,))[0] > owner:
            self.automaton.add_word(text, (owner, len(words)))

    def repeated(self, words: list[bytes], doc: int) -> list[tuple[int, int]]:
        """Spans of the words covered by phrases that a document with a smaller id holds."""
        if not self.codes:
            return []
        self.automaton.make_automaton()  # does nothing if no phrase was added since
        text = "".join([self.codes.get(w, "\x01\x01\x01") for w in words])
        found = [(end // 3 + 1 - size, end // 3 + 1) for end, (owner, size) in self.automaton.iter(text) if owner < doc]
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, np.array([a for a, _ in found], np.int64), 1)
        np.add.at(depth, np.array([b for _, b in found], np.int64), -1)
        edge = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(depth) > 0]).astype(np.int8)))
        return list(zip(edge[::2].tolist(), edge[1::2].tolist()))


def code(n: int) -> str:
    """Three letters for the n-th word."""
    return chr(2 + n % 100) + chr(102 + n // 100 % 100) + chr(202 + n // 10_000)


def recurring_runs(texts: DataFrame, folder: str) -> DataFrame:
    """Runs (id, mark, start, count, first, lead, varied) that may hold windows of other documents.

    `lead` is the place of the run's text in the document with the smallest id
    that has it, and `first` the smallest id with its anchor. `varied` tells
    that a run of another text may share some of its windows.
    """
    runs = text_runs(texts, word_hashes, WIDTH, GRAM, cut_words, sides=True).withColumn("body", F.xxhash64("body"))
    anchor, body = Window.partitionBy("anchor"), Window.partitionBy("anchor", "body")
    differ = lambda *by: F.min("body").over(Window.partitionBy("anchor", *by)) < F.max("body").over(Window.partitionBy("anchor", *by))
    met = (
        runs.withColumns({"first": F.min("id").over(anchor), "top": F.max("id").over(anchor), "varied": F.max("again").over(anchor) & differ()})
        .where("first < top")
        .withColumns({"lead": F.min(F.struct("id", "mark", "start")).over(body), "last": F.max("id").over(body)})
        .withColumn("varied", F.col("varied") | differ("before")).withColumn("varied", F.col("varied") | differ("after"))
        .where("varied or lead.id < last"))
    return materialize(met.select("id", "mark", "start", "count", "first", "lead", "varied"), f"{folder}/runs")


def stretches(asked: list) -> list[list]:
    """Runs of one document as [first window, end, varied, last], neighbours that the same places ask for as one."""
    out: list[list] = []
    last = None
    for w in sorted(asked, key=lambda w: w["start"]):
        by = w["varied"], w["places"], w["low"], w["high"]
        if out and out[-1][1] == w["start"] and by == last:
            out[-1][1] += w["count"]
        else:
            out.append([w["start"], w["start"] + w["count"], w["varied"], w["last"]])
        last = by
    return out


def candidate_phrases(texts: DataFrame, runs: DataFrame, shard: Column, folder: str) -> DataFrame:
    """The text that each shard's documents may share with earlier ones: (shard, owner, last, phrase, data, windows).

    A stretch of text that the same documents of a shard share is one phrase;
    `owner` is the smallest id that holds it, `last` the largest in the shard.
    Varied ones have a digest of each of their windows, to be confirmed by
    counting. Shard -1 lists windows that only the first document with their
    anchor holds, without the text.
    """
    place = F.xxhash64("id", "mark", F.col("start") - F.col("lead.start"))
    asked = (
        runs.where("varied or id > lead.id").withColumn("shard", F.when(F.col("id") > F.col("first"), shard).otherwise(-1))
        .groupBy("shard", "lead", "count", "varied")
        .agg(F.max("id").alias("last"), F.count("*").alias("places"), F.sum(F.shiftright(place, 32)).alias("high"), F.sum(place.bitwiseAND(0xFFFFFFFF)).alias("low"))
        .groupBy(F.col("lead.id").alias("id"), F.col("lead.mark").alias("mark"), "shard")
        .agg(F.collect_list(F.struct(F.col("lead.start").alias("start"), "count", "varied", "last", "places", "high", "low")).alias("asked")))

    def cut(rows):
        done = None
        for doc, mark, data, shard, wanted in rows:
            if (doc, mark, shard) == done:  # a copy with the same id
                continue
            done = doc, mark, shard
            piece = cut_words(data)
            for start, stop, varied, last in stretches(wanted):
                text = piece(start, stop + WIDTH - 1)
                windows = [digest(piece(i, i + WIDTH), 16) for i in range(start, stop)] if varied else None
                yield shard, doc, last, int.from_bytes(digest(text, 8), "big", signed=True), text if shard >= 0 else None, windows

    found = map_rows(texts.join(asked, ["id", "mark"]), [F.col(c) for c in ("id", "mark", "data", "shard", "asked")], cut,
                     "shard int, owner long, last long, phrase long, data binary, windows array<binary>")
    return materialize(found, f"{folder}/phrases")


def confirmed_windows(phrases: DataFrame) -> DataFrame:
    """Windows `at` of varied phrases that several documents hold, with the smallest id that does: (shard, phrase, at, owner)."""
    windows = phrases.select("shard", "phrase", "owner", "last", F.posexplode("windows").alias("at", "window"))
    owners = windows.groupBy("window").agg(F.min("owner").alias("owner"), F.max("last").alias("top")).where("owner < top").drop("top")
    return windows.where("shard >= 0").drop("owner").join(owners, "window").where("owner < last").select("shard", "phrase", "at", "owner")


def joined(parts: set[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """(first word, end, owner) of windows (at, owner), neighbours of one owner as one phrase."""
    out: list[list[int]] = []
    for at, owner in sorted(parts):
        if out and out[-1][2] == owner and out[-1][1] == at:
            out[-1][1] += 1
        else:
            out.append([at, at + 1, owner])
    return [(a, b + WIDTH - 1, owner) for a, b, owner in out]


def remove_phrases(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by a 13-word window that also starts in a document with a smaller id.

    One row per document: the id, n_words, `spans` (removed, in words) and
    `kept`, the words left, joined by one space, as UTF-8. The document with
    the smallest id keeps a passage. Null text has no words; a null id counts
    as the largest; rows with equal ids never remove from each other.
    """
    texts = whole_texts(docs, id_col, text_col)
    folder = run_dir(docs.sparkSession, "repeated-phrases")
    runs = recurring_runs(texts, folder)
    windows = runs.agg(F.sum("count")).first()[0] or 0
    shard = F.pmod(F.xxhash64("id", "mark"), F.lit(windows // SHARD + 1)).cast("int")
    phrases = candidate_phrases(texts, runs, shard, folder)
    sent = phrases.where("shard >= 0").select(
        "shard", "phrase", "data", F.when(F.col("windows").isNull(), F.col("owner")).alias("owner"))
    both = (
        sent.unionByName(confirmed_windows(phrases), allowMissingColumns=True)
        .unionByName(texts.select(shard.alias("shard"), "id", "data"), allowMissingColumns=True))
    both = both.repartition("shard").sortWithinPartitions("shard", F.col("id").isNotNull())

    def stream(rows):
        for _, group in itertools.groupby(rows, key=lambda r: r[0]):
            known, varied, parts = Phrases(), {}, {}
            for _, doc, data, phrase, at, owner in group:
                if doc is None:
                    if at is not None:
                        parts.setdefault(phrase, set()).add((at, owner))
                    elif owner is None:
                        varied[phrase] = data
                    else:
                        known.add(data.split(), owner)
                    continue
                if parts:
                    for phrase, found in parts.items():
                        words = varied[phrase].split()
                        for a, b, owner in joined(found):
                            known.add(words[a:b], owner)
                    parts = {}
                words = data.split()
                gone = known.repeated(words, doc)
                edges = [0, *(x for s in gone for x in s), len(words)]
                kept = b" ".join([w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]])
                yield None if doc == (1 << 63) - 1 else doc, len(words), [{"start": a, "stop": b} for a, b in gone], kept

    return map_rows(both, [F.col(c) for c in ("shard", "id", "data", "phrase", "at", "owner")], stream,
                    "doc_id long, n_words long, spans array<struct<start:int,stop:int>>, kept binary").withColumnRenamed("doc_id", id_col)


def phrase_report(docs: DataFrame) -> DataFrame:
    """How many words of each document repeat earlier ones, and a digest of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return remove_phrases(docs).select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
