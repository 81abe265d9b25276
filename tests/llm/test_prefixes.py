"""The conversation trie against plain dictionaries, on small made-up turns."""

import hashlib
import random

import pytest
from tickframe.llm import prefixes
from tickframe.llm.radix import RadixTree

TURNS = "conv_id long, turn int, role string, text string, n_convs string, key int"


def expected(convs):
    """All nodes of {conv_id: [(role, text), ...]}, by brute force."""
    nodes = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    for p, members in nodes.items():
        below = [q for q in nodes if q[: len(p)] == p]
        inner = {q[:-1] for q in nodes if q}
        saved = sum((len(nodes[q]) - 1) * len(q[-1][1].encode()) for q in below if q)
        ends = ",".join(str(c) for c in sorted(members) if len(convs[c]) == len(p))
        yield (min(members), len(p), min(nodes[p[:-1]]) if p else None, len(members), sum(q[:-1] == p for q in nodes if q),
               sum(q not in inner for q in below), saved, hashlib.sha256(ends.encode()).hexdigest())


def rows_of(convs):
    return [(c, t, *turn, "x", 1) for c, turns in convs.items() for t, turn in enumerate(turns)]


@pytest.mark.parametrize("block", [3, 20_000])
def test_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(prefixes, "LISTED", 7)
    rng = random.Random(8)
    said = [("user", "hi"), ("assistant", "hé"), ("user", ""), ("", "hi"), ("us", "erhi"), ("user", "ok " * 50)]
    convs = {c: rng.choices(said[: rng.choice([2, 6])], k=rng.randint(0, 6)) for c in range(150)}
    convs |= {c: said[:3] for c in range(200, 240)} | {300: said * 20, 301: said * 20 + said[:1], 302: said * 19}
    got = prefixes.conversation_trie(spark.createDataFrame(rows_of(convs), TURNS), spark.createDataFrame([(c,) for c in convs], "conv_id long"), block)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected(convs), key=repr)


def test_nodes_do_not_depend_on_blocks():
    # Made-up keys of one or several turns, folded at once or a few at a time.
    rng = random.Random(1)
    keys = sorted({b"".join(bytes([rng.choice(b"ab")]) * prefixes.TURN for _ in range(rng.randint(0, 7))) for _ in range(80)})
    parts = [prefixes.Part(k, [3] * (len(k) // prefixes.TURN), 1, i) for i, k in enumerate(keys)]
    whole = prefixes.fold(parts)[0]
    rows, held = [], []
    for i in range(0, len(parts), 4):
        done, held = prefixes.fold(held + parts[i : i + 4], (keys[0], parts[min(i + 3, len(parts) - 1)].key))
        rows += done
    rows += prefixes.fold(held)[0]
    conv = {r[4]: r[0] for r in rows if r[4]}
    rows = [(*r[:2], conv[r[3]] if r[3] else r[2], *r[5:]) for r in rows]
    assert sorted(rows, key=repr) == sorted(((*r[:3], *r[5:]) for r in whole), key=repr)


def test_tree_layouts_hold_every_byte():
    tree = RadixTree()
    keys = [bytes([a, b]) for a in range(256) for b in range(0, 256, 1 + a)]
    random.Random(2).shuffle(keys)
    for key in keys:
        tree.place(key).value = key
    assert all(tree.place(key).value == key for key in keys)
    assert {n.room for n in tree.bottom_up()} == {4, 16, 48, 256}


def test_nulls_and_repeated_rows(spark):
    # Made up: a null turn comes first, null role and text are empty, a row without conversation is in none.
    rows = [(1, 2, "user", "b"), (1, None, None, None), (2, 0, "", ""), (2, 1, "user", "b"), (2, 1, "user", "b"), (None, 0, "user", "z")]
    got = prefixes.conversation_trie(spark.createDataFrame([(*r, "x", 1) for r in rows], TURNS)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected({1: [("", ""), ("user", "b")], 2: [("", ""), ("user", "b"), ("user", "b")]}), key=repr)


def test_no_conversations(spark):
    assert prefixes.conversation_trie(spark.createDataFrame([], TURNS)).collect() == []
