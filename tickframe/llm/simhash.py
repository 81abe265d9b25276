"""Near-duplicate groups of 64-bit SimHash fingerprints.

Fingerprints that differ in at most three bits share at least five of their
eight bytes, in place. An inverted index over byte positions finds the pairs
that share three bytes of one half, a tally of equal bytes drops those below
five, and a bit count verifies the rest.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize, run_dir
from .batches import map_rows, utf8
from .components import connected_components

SEED = 42
SHINGLE = 3
MAX_BITS = 3
MIN_BYTES = 8 - MAX_BITS
#: Five equal bytes leave three in one half at least, so these triples meet every pair.
TRIPLES = [t for half in (range(4), range(4, 8)) for t in combinations(half, 3)]
#: Fingerprints of one posting list that a task compares at once; longer lists are dealt out in blocks.
BLOCK = 20_000


def fingerprint(text: bytes) -> int:
    """SimHash over XXH64 of the word shingles, ASCII letters in lower case. No words: 0."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(SHINGLE, len(words))
    starts, ends = starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), 8192):
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[at : at + 8192], ends[at : at + 8192])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def link_forest(prints: np.ndarray, other: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect what lies within MAX_BITS, one for each print reached.

    With `other`, only links between the two sets count. A print leaves the
    search once it is reached, so dense groups cost little.
    """
    sides = [np.unique(prints)] if other is None else [np.unique(prints), np.unique(other)]
    left = list(sides)
    links = []
    while any(map(len, left)):
        side = 0 if len(left[0]) else 1
        todo = [(side, left[side][0])]
        left[side] = left[side][1:]
        while todo:
            side, a = todo.pop()
            side = side if other is None else 1 - side
            apart = left[side] ^ a
            shared = (apart.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = shared >= MIN_BYTES
            near[near] = np.bitwise_count(apart[near]) <= MAX_BITS
            found = left[side][near]
            left[side] = left[side][~near]
            links += [(int(a), int(b)) for b in found]
            todo += [(side, b) for b in found]
    return links


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints (column `print`) within three bits of each other."""
    keys = F.array(*(F.struct(F.lit(n).alias("triple"), sum(
        (F.shiftrightunsigned("print", 8 * p).bitwiseAND(F.lit(255)) * F.lit(256**k) for k, p in enumerate(t)), F.lit(0)).alias("bytes"))
        for n, t in enumerate(TRIPLES)))
    postings = prints.select("print").distinct().select("print", F.explode(keys).alias("k")).select("print", "k.*")
    sizes = postings.groupBy("triple", "bytes").agg(F.count("*").alias("n")).where("n > 1")
    listed = postings.join(sizes, ["triple", "bytes"])
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("print"), blocks).cast("int")
    dealt = listed.withColumn("blocks", blocks).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("triple", "bytes", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "print")
    group = ["triple", "bytes", "i", "j"]
    ordered = dealt.repartition(*group).sortWithinPartitions(*group)

    def work(rows):
        from itertools import groupby

        for (_, _, i, j), members in groupby(rows, key=lambda r: r[:4]):
            sides: tuple[list, list] = ([], [])
            for r in members:
                sides[r[4] != i].append(r[5])
            one, two = (np.array(s, np.int64).view(np.uint64) for s in sides)
            for a, b in link_forest(one) if i == j else link_forest(one, two):
                yield a - (a >> 63 << 64), b - (b >> 63 << 64)

    return map_rows(ordered, [F.col(c) for c in (*group, "own", "print")], work, "a long, b long")


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint and component of every row.

    Columns: the id, `mark` (a hash of the text), `print` (the fingerprint as
    a signed long), `root` (its component) and component_id, the smallest id
    in the component. Texts without words, null ones included, share
    fingerprint zero and link like any others. Rows repeated with the same id
    are rows of one component; null ids never name one unless it has no other.

    Only distinct fingerprints are indexed, so exact copies cost nothing more.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "simhash")

    def work(rows):
        for doc, mark, text in rows:
            value = fingerprint(text)
            yield doc, mark, value - (value >> 63 << 64)

    prints = map_rows(docs, [F.col(id_col).cast("long"), F.xxhash64(text_col), utf8(F.col(text_col))], work, "id long, mark long, print long")
    prints = materialize(prints, f"{folder}/prints")
    links = materialize(near_links(prints), f"{folder}/links")
    first = prints.groupBy("print").agg(F.min("id").alias("id"))
    rooted = first.join(connected_components(links), F.col("print") == F.col("node"), "left").select(
        "print", F.coalesce("root", "print").alias("root"), "id")
    named = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    groups = materialize(rooted.drop("id").join(named, "root"), f"{folder}/groups")
    return prints.join(groups, "print").select(F.col("id").alias(id_col), "mark", "print", "root", "component_id")


def near_copies(docs: DataFrame) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the first document of its component."""
    return near_groups(docs).select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
