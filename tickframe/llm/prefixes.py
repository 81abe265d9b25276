"""The prefix trie of all conversations: which openings they share, and what sharing saves.

A conversation is the sequence of its turns' 16-byte ids (the first half of a
SHA-256 digest), read as one big-endian key. Equal conversations are counted
together, keys are dealt to tasks by range, and each task reads its range in
order, a block at a time, into an adaptive radix tree. Its nodes part at any
byte, but only depths where a turn ends give nodes of the trie. What lies
between the first and the last key of a range is complete. Prefixes of these
two may go on in the next range: they are passed on and finished together, a
few for each range.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize, run_dir
from .batches import map_rows
from .radix import RadixTree

#: Bytes of a turn id.
TURN = 16
#: Ids of equal conversations that are listed together before their list is hashed.
LISTED = 10_000

NODE = "conv_id long, depth long, parent_conv_id long, parent binary, path binary, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
NO_ENDS = hashlib.sha256().hexdigest()


class Part(NamedTuple):
    """What is known of one prefix: its conversations, and sums over its children that are complete."""

    key: bytes
    sizes: list[int]  # bytes of each text
    convs: int = 0
    conv: int = (1 << 63) - 1
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str = NO_ENDS

    def plus(self, other: Part) -> Part:
        return Part(self.key, self.sizes, self.convs + other.convs, min(self.conv, other.conv), self.children + other.children,
                    self.leaves + other.leaves, self.saved + other.saved, other.ends if self.ends == NO_ENDS else self.ends)


def path_of(key: bytes) -> bytes:
    return hashlib.sha256(key).digest()[:TURN]


def fold(parts: list[Part], edges: Iterable[bytes] = ()) -> tuple[list[list], list[Part]]:
    """Complete trie nodes, as rows of NODE, and parts of those that lie on the way to a key of `edges`.

    A row whose parent is not complete names it by a hash of its path.
    """
    tree, sizes = RadixTree(), {}
    for part in parts:
        node = tree.place(part.key)
        node.value = part if node.value is None else node.value.plus(part)
        sizes[part.key] = part.sizes
    open_nodes = {id(node) for key in edges for node in tree.path(key)}
    rows: list[list] = []
    left: list[Part] = []
    below: dict[int, tuple[Part, list[list]]] = {}  # by tree node, the sums over the nearest trie nodes below its start, and these
    for node in tree.bottom_up():
        part, nearest = node.value or Part(b"", []), []
        for child in node.children:
            if child:
                more, found = below.pop(id(child))
                part, nearest = part.plus(more), nearest + found if nearest else found
        size = sizes.get(node.key, [])
        for at in range(node.high - node.high % TURN, node.low if node.high else -1, -TURN):
            key, depth = node.key[:at], at // TURN
            if id(node) in open_nodes:
                for row in nearest:
                    row[3] = path_of(key)
                part = part._replace(children=part.children + len(nearest))
                if part.convs:
                    left.append(part._replace(key=key, sizes=size[:depth]))
                part, nearest = Part(b"", []), []
                continue
            for row in nearest:
                row[2] = part.conv
            saved = part.saved + (part.convs - 1) * (size[depth - 1] if depth else 0)
            children = part.children + len(nearest)
            leaves = part.leaves if children else 1
            rows.append([part.conv, depth, None, None, path_of(key) if part.children else None, part.convs, children, leaves, saved, part.ends])
            part, nearest = Part(b"", [], part.convs, part.conv, 0, leaves, saved), [rows[-1]]
        below[id(node)] = part, nearest
    return rows, left


def equal_conversations(rows: Iterable[tuple]) -> Iterator[Part]:
    """One part for each key from sorted lists of ids; the lists are hashed as they pass."""
    part, ends = None, hashlib.sha256()
    for key, sizes, convs, conv, ids in rows:
        if part is None or part.key != key:
            if part:
                yield part._replace(ends=ends.hexdigest())
            part, ends = Part(key, sizes), hashlib.sha256()
        else:
            ends.update(b",")
        part = part._replace(convs=part.convs + convs, conv=min(part.conv, conv))
        ends.update(ids.encode())
    if part:
        yield part._replace(ends=ends.hexdigest())


def range_nodes(rows: Iterable[tuple], block: int) -> Iterator[tuple]:
    """Complete nodes of one range of keys, then what is left of its edges."""
    held: list[Part] = []
    first = last = None
    fresh = 0
    for part in equal_conversations(rows):
        first, last = part.key if first is None else first, part.key
        held.append(part)
        fresh += 1
        if fresh == block:
            done, held = fold(held, (first, last))
            yield from ((*row, None, None) for row in done)
            fresh = 0
    if held:
        done, held = fold(held, (first, last))
        yield from ((*row, None, None) for row in done)
    for p in held:
        yield p.conv, None, None, None, None, p.convs, p.children, p.leaves, p.saved, p.ends, p.key, p.sizes


def last_nodes(rows: Iterable[tuple]) -> Iterator[tuple]:
    """The nodes that ranges left open."""
    parts = [Part(*row) for row in rows]
    yield from (tuple(row) for row in (fold(parts)[0] if parts else ()))


def turn_keys(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, key, sizes) of each conversation."""
    text: Column = F.coalesce("text", F.lit(""))
    role: Column = F.coalesce("role", F.lit(""))
    said = F.concat(F.length(role), F.lit(":"), role, text)
    read = turns.where("conv_id is not null").select(
        "conv_id", F.struct("turn", F.substring(F.sha2(said, 256), 1, 2 * TURN).alias("id"), F.octet_length(text).alias("size")).alias("t"))
    if conversations is not None:
        read = read.unionByName(conversations.where("conv_id is not null").select("conv_id", F.lit(None).cast(read.schema["t"].dataType).alias("t")))
    told = read.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return told.select("conv_id", F.unhex(F.array_join("t.id", "")).alias("key"), F.col("t.size").alias("sizes"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = 20_000) -> DataFrame:
    """Every distinct opening of the conversations in `turns` (conv_id, turn, role, text), one row each.

    An opening of d turns is the node of depth d, the empty one its root. Its
    members are all conversations that begin with it. Columns: conv_id (the
    smallest member; with the depth it names the node), depth, parent_conv_id,
    n_convs (members), n_children, n_leaves (childless nodes from here on),
    saved_tokens (UTF-8 bytes that are not stored again when equal turns below
    and here are kept once) and ends_sha256, a digest of the ascending ids of
    the members that end here, joined by commas.

    Turns are ordered by `turn`, null first, equal ones by their content; null
    roles and texts are empty; rows without conv_id belong to no conversation.
    `conversations` may name more ids, such as those without any turn. Without
    conversations there is no node. Other columns are ignored. A tree holds
    `block` different conversations at once.
    """
    folder = run_dir(turns.sparkSession, "conversation-trie")
    listed = turn_keys(turns, conversations).groupBy("key", F.expr(f"floor(conv_id / {LISTED}L)").alias("list")).agg(
        F.first("sizes").alias("sizes"), F.count("*").alias("convs"), F.min("conv_id").alias("conv"), F.sort_array(F.collect_list("conv_id")).alias("ids"))
    listed = materialize(listed.withColumn("ids", F.array_join(F.col("ids").cast("array<string>"), ",")), f"{folder}/keys")
    ranged = listed.repartitionByRange("key").sortWithinPartitions("key", "list")
    found = map_rows(ranged, [F.col(c) for c in ("key", "sizes", "convs", "conv", "ids")], lambda rows: range_nodes(rows, block), f"{NODE}, key binary, sizes array<int>")
    found = materialize(found, f"{folder}/ranges")
    parts = [F.col(c) for c in ("key", "sizes", "n_convs", "conv_id", "n_children", "n_leaves", "saved_tokens", "ends_sha256")]
    top = materialize(map_rows(found.where("key is not null").coalesce(1), parts, last_nodes, NODE), f"{folder}/top")
    nodes = found.where("key is null").drop("key", "sizes").unionByName(top)
    parents = nodes.where("path is not null").select(F.col("path").alias("parent"), F.col("conv_id").alias("found"))
    return nodes.drop("path").join(parents, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "found").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
