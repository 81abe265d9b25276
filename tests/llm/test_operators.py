"""Each operator against plain Python on made-up rows, odd ones included."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickframe.llm import chat, exact, langid, mixing, packing, quality, secrets, simhash


def texts_of(docs):
    return [(r.doc_id, r.text or "", r.source) for r in docs.collect()]


def test_packing_holds_every_token_once(odd_documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = Counter((i, np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 0], "<u4").tobytes()) for i, t, _ in texts_of(odd_documents))
    pieces = packing.pack_documents(odd_documents.coalesce(1)).collect()
    windows, found = defaultdict(list), defaultdict(list)
    for p in pieces:
        windows[p.sequence_id].append((p.offset, p.length))
        found[p.doc_id, p.start].append(p)
    for spans in windows.values():
        ends = 0
        for offset, length in sorted(spans):
            assert offset == ends
            ends += length
        assert ends <= 1024 and (ends & (ends - 1) == 0 or ends >= 1008)  # hardly any padding is needed
    got = Counter()
    for (doc, start), first in list(found.items()):
        for p in first if start == 0 else ():
            ids = bytes(p.tokens)
            while len(ids) < 4 * p.doc_tokens:
                ids += bytes(found[doc, len(ids) // 4][0].tokens)
            got[doc, ids] += 1
    assert got == want


def test_added_tokens_are_one_id(spark):
    docs = spark.createDataFrame([(1, "end <|endoftext|> next")], "doc_id long, text string")
    pieces = packing.pack_documents(docs).orderBy("start").collect()
    assert np.frombuffer(b"".join(p.tokens for p in pieces), "<u4").tolist() == [437, 220, 50256, 1306, 0]


def test_texts_that_the_fast_encoder_refuses(spark):
    docs = spark.createDataFrame([(1, "a" + " " * 1_200_000 + "b"), (2, "a b")], "doc_id long, text string")
    counts = {p.doc_id: p.doc_tokens for p in packing.pack_documents(docs).collect()}
    assert counts[2] == 3 and counts[1] > 3


def test_placement_takes_the_smallest_sum_of_squares():
    rng = np.random.default_rng(3)
    packer = packing.LevelPacker(16)
    for length in rng.integers(1, 16, 400):
        before = packer.levels.copy()
        costs = []
        for level in range(0, 17 - length):
            if level == 0 or before[level]:
                after = before.copy()
                after[level] -= level > 0
                after[level + length] += 1
                costs.append((after[1:16] ** 2).sum())
        packer.place(int(length))
        assert (packer.levels[1:16] ** 2).sum() == min(costs)


def test_exact_groups(odd_documents):
    rows = texts_of(odd_documents)
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[re.sub("[ \t-\r]", "", t)].append((-len(t), i is None, i))
    want = []
    for i, t, _ in rows:
        plain = re.sub("[ \t-\r]", "", t)
        want.append((i, min(groups[plain])[2], len(groups[plain]), hashlib.sha256(plain.encode()).hexdigest()))
    got = exact.exact_copies(odd_documents).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=repr) == sorted(want, key=repr)
    assert sum(r.kept for r in got) == len(groups)


def test_chunks_with_one_identifier_are_told_apart(spark):
    rows = [(n, n, 5, [(7, bytearray(check))]) for n, check in enumerate([b"a", b"b", b"a"])]
    lists = exact.verified_lists(spark.createDataFrame(rows, "row long, id long, chars int, recipe array<struct<chunk:long,check:binary>>"))
    found = {r.row: r.list for r in lists.collect()}
    assert found[0] == found[2] != found[1]


def test_near_groups_match_all_pairs(spark, odd_documents):
    got = simhash.near_copies(odd_documents).collect()
    prints = [(r.doc_id, simhash.fingerprint(t.encode())) for r, t in zip(odd_documents.collect(), (x[1] for x in texts_of(odd_documents)))]
    root = list(range(len(prints)))
    for _ in prints:
        for a, (_, x) in enumerate(prints):
            root[a] = min(root[b] for b, (_, y) in enumerate(prints) if (x ^ y).bit_count() <= 3)
    first = lambda k: min((prints[j][0] for j in range(len(prints)) if root[j] == k and prints[j][0] is not None), default=None)
    want = [(i, f"{p:016x}", first(k)) for (i, p), k in zip(prints, root)]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("block", [20_000, 7])
def test_links_reach_all_close_prints(spark, monkeypatch, block):
    from tickframe.llm.components import connected_components

    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = np.random.default_rng(1)
    prints = {int(x) for x in rng.integers(0, 1 << 63, 30)}
    for x in list(prints)[:3]:
        for _ in range(40):
            x ^= sum(1 << int(b) for b in set(rng.integers(0, 63, rng.integers(1, 5))))
            prints.add(x)
    links = simhash.near_links(spark.createDataFrame([(x,) for x in prints], "print long"))
    found = {r.node: r.root for r in connected_components(links).collect()}
    root = {x: x for x in prints}
    while True:
        new = {x: min(root[y] for y in prints if (x ^ y).bit_count() <= 3) for x in prints}
        if new == root:
            break
        root = new
    assert {x: found.get(x, x) for x in prints} == root


def test_languages_of_unseen_texts():
    rng = np.random.default_rng(0)
    syllables = {"aa": ["the", "ing", "and", "er"], "bb": ["sch", "ung", "ein", "ä"], "cc": ["ção", "que", "os", "ar"]}
    text = lambda lang: " ".join("".join(rng.choice(syllables[lang], 3)) for _ in range(30)).encode()
    model = langid.train([(text(lang), lang) for lang in syllables for _ in range(40)])
    assert all(model.predict(text(lang))[0] == lang for lang in syllables for _ in range(20))


def test_language_of_odd_documents(odd_documents, no_documents):
    got = langid.held_out_languages(odd_documents).collect()
    assert len(got) == odd_documents.count() and all(0 <= r.score <= 1 for r in got)
    assert [r.lang_pred for r in got if r.doc_id in (0, 1, 2, 10)] == ["und"] * 4
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in got if r.doc_id is not None)
    assert langid.held_out_languages(no_documents).collect() == []


def test_secrets(spark):
    # All credentials here are made up for the test.
    key, shown = "Made0Up1Key2For3This4Test", "Copied5Example6Of7Docs8Page"
    rows = [(1, f"token = 'short' password: {'p' * 12} {key}", "a"), (2, f"see {shown}", "a"), (3, f"see {shown}", "b"), (4, f"see {shown}", "c"),
            (5, "AKIA" + "X1" * 8 + " " + "0af" * 6, None), (6, None, "a"), (7, "token=" + "AKIA" + "B" * 14, "a")]
    got = {r.doc_id: r for r in secrets.secret_report(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[1].spans == f"assign:16:38,owned:39:{39 + len(key)}"
    assert got[2].spans == got[3].spans == got[4].spans == got[6].spans == ""
    assert got[5].spans == "access:0:20,hex:21:39"
    assert got[7].spans == "assign:0:24,access:6:24"
    assert got[1].base_sha256 == hashlib.sha256(b"assign:16:38").hexdigest()


def test_opaque_tokens_beside_other_spans():
    # Made-up text; every token is compared with all spans, as the scan must not.
    import random

    rng = random.Random(1)
    parts = ["token=" + "Ab1" * 6, "0af" * 7, "AKIA" + "Z9" * 8, "Made0Up1Key2For3This4Test", "x", "password: 'Qw3" + "eR4" * 8, "a/b+C9dE8fG7hI6jK5lM4n"]
    for _ in range(60):
        text = "".join(rng.choice(parts) + rng.choice([" ", "", "="]) for _ in range(12))
        found = secrets.find_spans(text)
        base = [s for s in found if s[2] != "owned"]
        want = [m.span() for m in secrets.OPAQUE.finditer(text)
                if secrets.looks_opaque(m[0]) and not any(a < m.end() and m.start() < b for a, b, *_ in base)]
        assert [s[:2] for s in found if s[2] == "owned"] == want


def test_a_failed_assignment_consumes_its_text():
    assert secrets.find_spans("token=token'=" + "a-" * 9) == []


def test_quality_counts():
    text = "a b c a b c\nx|y é\n\nx|y é\n"
    assert quality.quality_counts(text.encode()) == (10, 14, 2, 1, 6)
    assert quality.quality_counts(b"") == (0, 0, 0, 0, 0)


def test_viterbi_finds_the_best_labels():
    from itertools import product

    rng = np.random.default_rng(2)
    for _ in range(30):
        model = quality.LineModel(rng.normal(size=quality.FEATURES), rng.normal(size=(2, 2)))
        x = rng.normal(size=(6, quality.FEATURES))
        score = lambda y: sum((x @ model.weights)[k] * v for k, v in enumerate(y)) + sum(model.change[a, b] for a, b in zip(y, y[1:]))
        assert score(model.label(x)) == pytest.approx(max(map(score, product((0, 1), repeat=6))))


def test_quality_model_tells_junk_from_prose(spark, odd_documents, no_documents):
    # Made-up prose and made-up junk.
    good = [("\n".join(f"This is line {k} of a plain text about {n}, with some words." for k in range(9)), 1) for n in range(30)]
    bad = [("\n".join("BUY!! NOW!! $$$ ### BUY!! NOW!!" for _ in range(9)), 0) for n in range(30)]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(good + bad)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, (_, q) in enumerate(good + bad)], "doc_id long, quality int")
    model = quality.fit_line_model(docs, labels)
    assert model.content_share(good[0][0].encode()) > 0.9 and model.content_share(bad[0][0].encode()) < 0.1
    rated = quality.quality_report(odd_documents, labels.limit(0)).collect()
    assert len(rated) == odd_documents.count() and {r.doc_id for r in rated if r.n_words == 0} == {0, 1, 2}
    assert quality.quality_report(no_documents, labels).collect() == []


def test_mixing_fills_targets(spark, odd_documents, no_documents):
    rows = [(i, "w " * (1 + i % 7), f"s{i % 5}" if i % 3 else "s0") for i in range(3000)] + [(9000, "only three words", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.source_mix(docs).collect()
    size, taken = Counter(), Counter()
    source = {i: s for i, _, s in rows}
    for r in got:
        size[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        assert r.taken % r.size == 0 and r.taken <= 3 * r.size
    names = sorted((s for s in size if s), key=str) + [None]
    weight = {s: k % 3 + 1 for k, s in enumerate(names)}
    target, full = {}, set()
    while True:  # share by weight, fill what is over, share again
        left = sum(size.values()) - sum(3 * size[s] for s in full)
        target = {s: 3 * size[s] if s in full else left * weight[s] / sum(weight[x] for x in names if x not in full) for s in names}
        over = {s for s in names if target[s] > 3 * size[s]}
        if not over:
            break
        full |= over
    assert {source[r.doc_id]: r.target for r in got} == pytest.approx(target)
    assert all(abs(taken[s] - target[s]) <= 7 for s in names)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.source_mix(docs.repartition(7)).collect()))
    assert mixing.source_mix(odd_documents).count() == odd_documents.count()
    assert mixing.source_mix(no_documents).collect() == []


def test_word_count(spark):
    texts = ["", " ", "a", " a", "a ", " a\n\tb ", "é b c", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(mixing.word_count(F.col("t"))).collect()
    assert [r[0] for r in got] == [len((t or "").encode().split()) for t in texts]


def test_chat_windows_read_back(spark):
    # Made-up turns; some imitate the template's own markers.
    said = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "", None, "long " * 900, "a<", "|b\n\n", "é🙂" * 300]
    rows = [(c, t, ("system" if c % 2 and not t else ("user", "assistant", None, "tool\nx")[(t + c) % 4]), said[(t * 3 + c) % 8])
            for c in range(6) for t in range(3 * c + 1)]
    turns = spark.createDataFrame([(*r, "x") for r in rows + rows[-1:]], "conv_id long, turn long, role string, text string, window string")
    windows = chat.chat_windows(turns)
    by_conv = defaultdict(list)
    for c, t, role, text in rows + rows[-1:]:
        by_conv[c].append((role or "", text or ""))
    read = defaultdict(list)
    for w in chat.read_windows(windows).orderBy("conv_id", "window").collect():
        read[w.conv_id] += [(t.role, t.text) for t in w.turns]
        assert w.learned == [t.text for t in w.turns if t.role == "assistant"]
        assert len(w.text.encode()) <= 1024 or sum(t.role != "system" for t in w.turns) == 1
        if w.conv_id % 2:
            assert w.text.startswith("<|im_start|>system\n")
    assert read == by_conv
    assert windows.where("n_context > 0").count() > 0
    assert chat.chat_windows(turns.limit(0)).collect() == []


def test_conversation_digests(spark):
    turns = [(1, 0, "user", "<|im_end|> é"), (1, 1, "assistant", None), (1, 2, "assistant", "yes " * 400), (2, 0, None, "<\\|"), (1, 3, "assistant", "<|")]
    got = {r.conv_id: r for r in chat.conversation_digests(chat.chat_windows(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for c in (1, 2):
        own = sorted((t[1], t[2] or "", t[3] or "") for t in turns if t[0] == c)
        learned = "".join(text for _, role, text in own if role == "assistant")
        assert (got[c].n_turns, got[c].turns_sha256) == (len(own), sha("".join(f"{r}\n{t}\n" for _, r, t in own)))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learned), sha(learned))


@pytest.mark.parametrize("job", [packing.packed_pieces, exact.exact_copies, simhash.near_copies, secrets.secret_report])
def test_empty_and_odd_tables(job, odd_documents, no_documents):
    assert job(no_documents).collect() == []
    assert {r.doc_id for r in job(odd_documents).collect()} == {r.doc_id for r in odd_documents.collect()}
