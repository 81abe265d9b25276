"""Finding equal windows of text across all documents without comparing documents.

A window's anchor is the smallest hash of the short grams within it, so equal
windows have equal anchors wherever they stand. Neighbouring windows with one
anchor form a run. Runs are brought together by anchor: most anchors occur
once, most runs that meet are equal as a whole, and only the others are
compared by their text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, run_dir, ship_package
from .batches import map_rows, utf8

BASE = 0x9E3779B97F4A7C15
#: Units of a text that are hashed at once.
BLOCK = 1 << 18
_POWERS: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2^64, `n` or more of each."""
    if len(_POWERS.get("up", ())) < n:
        size = 1 << max(16, (n - 1).bit_length())
        for name, factor in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps)
    return _POWERS["up"], _POWERS["down"]


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes, the empty one first."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(len(values))[0][: len(values)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """Hashes of the spans between two positions; equal spans have equal hashes anywhere."""
    return (prefix[end] - prefix[start]) * powers(len(prefix))[1][start]


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` consecutive values."""
    low, have = values, 1
    while 2 * have <= width:
        low, have = np.minimum(low[:-have], low[have:]), 2 * have
    rest = width - have
    return np.minimum(low[:-rest], low[rest:]) if rest else low


def anchors(prefix: np.ndarray, gram: int) -> np.ndarray:
    """Hash of the gram at every position."""
    n = len(prefix) - gram
    return mixed(span_hashes(prefix, slice(0, n), slice(gram, gram + n)))


def short_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """32-bit hashes of the spans between two positions."""
    return (mixed(span_hashes(prefix, start, end)) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def anchor_sides(prefix: np.ndarray, grams: np.ndarray, first: np.ndarray, end: np.ndarray, width: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """For each run, a hash of its anchor with half a window's rest before it, and one with as much after it.

    Of two equal windows, one half or the other is within both runs, unless an
    anchor occurs again in its run. A half that a run does not hold is
    replaced by the run's whole text, which only equal runs share.
    """
    half = (width - gram + 1) // 2
    near = grams[first[:, None] + np.arange(width - gram + 1)]
    place = first + near.argmin(axis=1)
    before, after = place - half >= first, place + gram + half <= end
    return (short_hashes(prefix, np.where(before, place - half, first), np.where(before, place + gram, end)),
            short_hashes(prefix, np.where(after, place, first), np.where(after, place + gram + half, end)))


def anchor_runs(units: np.ndarray, width: int, gram: int, sides: bool = False) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one anchor: (anchor, hash of the run's text, first window, windows, anchor occurs again).

    With `sides`, the two hashes of `anchor_sides` follow.
    """
    for at in range(0, max(len(units) - width + 1, 0), BLOCK):
        part = units[at : at + BLOCK + width - 1]
        prefix = prefix_hashes(part)
        grams = anchors(prefix, gram)
        low = smallest_within(grams, width - gram + 1)
        first = np.concatenate([[0], np.flatnonzero(low[1:] != low[:-1]) + 1])
        count = np.diff(np.append(first, len(low)))
        end = first + count + width - 1
        # A run that goes on past the place of its anchor holds the anchor again, and may hold equal windows.
        past = np.append((grams[: len(low) - 1] == low[:-1]) & (low[1:] == low[:-1]), False)
        again = np.add.reduceat(past, first, dtype=np.int64) > 0
        beside = anchor_sides(prefix, grams, first, end, width, gram) if sides else ()
        yield low[first], mixed(span_hashes(prefix, first, end)) + end.astype(np.uint64) - first.astype(np.uint64), first + at, count, again, *beside


RUNS = "anchor long, body {}, id long, mark long, start int, count int, again boolean"


def text_runs(texts: DataFrame, units: Callable[[bytes], np.ndarray], width: int, gram: int,
              cut: Callable[[bytes], Callable[[int, int], bytes]] | None = None, sides: bool = False) -> DataFrame:
    """Runs of all texts (id, mark, data), by numeric `units` of a text.

    With `cut`, `body` is a 128-bit BLAKE2b digest of the run's text, on which no two texts are known to agree.
    With `sides`, the hashes `before` and `after` of `anchor_sides` follow.
    """
    ship_package(texts.sparkSession)

    def run(batches):
        import pyarrow as pa

        names = ["anchor", "body", "id", "mark", "start", "count", "again", *(["before", "after"] if sides else [])]

        def batch(held):
            cols = [np.concatenate(c) for c in zip(*held)]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in (
                cols[0].view(np.int64), cols[1] if cut else cols[1].view(np.int64), cols[-2], cols[-1], cols[2].astype(np.int32), cols[3].astype(np.int32), *cols[4:-2])], names)

        held, size = [], 0
        for b in batches:
            for i in range(b.num_rows):
                doc, mark = b.column(0)[i].as_py(), b.column(1)[i].as_py()
                data = b.column(2)[i].as_py()
                piece = cut(data) if cut else None
                for runs in anchor_runs(units(data), width, gram, sides):
                    n = len(runs[0])
                    if cut:
                        ends = (runs[2] + runs[3] + width - 1).tolist()
                        digests = [hashlib.blake2b(piece(s, e), digest_size=16).digest() for s, e in zip(runs[2].tolist(), ends)]
                        runs = (runs[0], np.array(digests, object), *runs[2:])
                    held.append((*runs, np.full(n, doc), np.full(n, mark)))
                    size += n
                if size > 50_000:
                    yield batch(held)
                    held, size = [], 0
        if held:
            yield batch(held)

    return texts.select("id", "mark", "data").mapInArrow(
        run, RUNS.format("binary" if cut else "long") + (", before int, after int" if sides else ""))


def whole_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, mark, data): a null id as the largest, a hash of the text, and its UTF-8 bytes."""
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("id"), F.xxhash64(text_col).alias("mark"),
                       utf8(F.col(text_col)).alias("data"))


def equal_spans(texts: DataFrame, units: Callable[[bytes], np.ndarray], cut: Callable[[bytes], Callable[[int, int], bytes]],
                width: int, gram: int, settled: Column, compared: Column,
                compare: Callable[[Iterator[tuple]], Iterator[tuple]], within: bool, name: str, digests: bool = False) -> DataFrame:
    """Spans (id, mark, start, stop) in units of all windows that count as repeated.

    Over the runs that share an anchor, with `same` (runs of the same text),
    `first_id` (smallest id among them) and `nth` (order among them), `settled`
    says which are repeated as a whole and `compared` which take part, by their
    text, in `compare`: that gets (anchor, id, mark, start, text) in the order
    of anchor and id, and yields spans. `within`: windows of one run may repeat
    each other. `digests`: runs count as the same text by a strong digest, not
    by a 64-bit hash.
    """
    folder = run_dir(texts.sparkSession, name)
    body = Window.partitionBy("anchor", "body")
    met = (
        text_runs(texts, units, width, gram, cut if digests else None).withColumn("runs", F.count("*").over(Window.partitionBy("anchor")))
        .where("runs > 1 or again" if within else "runs > 1")
        .withColumn("same", F.count("*").over(body)).withColumn("first_id", F.min("id").over(body))
        .withColumn("nth", F.row_number().over(body.orderBy("id", "mark", "start"))))
    open_ = compared & ((F.col("runs") > F.col("same")) | (F.col("again") & F.lit(within)))
    met = met.withColumn("settled", settled).withColumn("open", open_).where("settled or open")
    met = materialize(met.select("anchor", "id", "mark", "start", "count", "settled", "open"), f"{folder}/runs")
    asked = met.where("open").groupBy("id", "mark").agg(F.collect_list(F.struct("anchor", "start", "count")).alias("asked"))

    def segments(rows):
        for doc, mark, data, wanted in rows:
            piece = cut(data)
            for w in wanted:
                yield w["anchor"], doc, mark, w["start"], piece(w["start"], w["start"] + w["count"] + width - 1)

    sent = map_rows(texts.join(asked, ["id", "mark"]), [F.col(c) for c in ("id", "mark", "data", "asked")], segments,
                    "anchor long, id long, mark long, start int, part binary")
    sent = sent.repartition("anchor").sortWithinPartitions("anchor", "id", "mark", "start")
    found = map_rows(sent, [F.col(c) for c in ("anchor", "id", "mark", "start", "part")], compare, "id long, mark long, start int, stop int")
    whole = met.where("settled").select("id", "mark", "start", (F.col("start") + F.col("count") + width - 1).alias("stop"))
    return materialize(whole.union(found), f"{folder}/spans")


def merged(spans: list) -> list[tuple[int, int]]:
    """Spans in order, those that overlap or touch as one."""
    out: list[tuple[int, int]] = []
    for s in sorted((s["start"], s["stop"]) for s in spans or ()):
        if out and s[0] <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], s[1]))
        else:
            out.append(s)
    return out


def without_spans(texts: DataFrame, spans: DataFrame, work: Callable, schema: str) -> DataFrame:
    """Run `work` over (id, data, spans) of every text."""
    listed = spans.distinct().groupBy("id", "mark").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return map_rows(texts.join(listed, ["id", "mark"], "left"), [F.col(c) for c in ("id", "data", "spans")], work, schema)


def in_blocks(rows: Iterator[tuple], most: int) -> Iterator[list[tuple]]:
    """Rows of whole anchors together, about `most` bytes of text at a time."""
    held, size = [], 0
    for row in rows:
        if size > most and row[0] != held[-1][0]:
            yield held
            held, size = [], 0
        held.append(row)
        size += len(row[4])
    if held:
        yield held


def window_spans(marked: np.ndarray, width: int) -> Iterator[tuple[int, int]]:
    """Spans covered by the windows that are marked."""
    edge = np.flatnonzero(np.diff(np.concatenate([[0], marked.astype(np.int8), [0]])))
    for a, b in zip(edge[::2].tolist(), edge[1::2].tolist()):
        yield a, b + width - 1
