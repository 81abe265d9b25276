"""Sum-of-squares packing of tokenised documents into training windows.

Each document is placed into the fill level that keeps the sum of squared
counts of partially filled windows smallest. The counts live in a level array
of one entry per fill level, so a placement costs one pass over the array.
"""

from __future__ import annotations

import base64
import json
import os
import sys
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import map_rows

#: Pre-tokenisation pattern of the byte-level BPE vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A window is full enough when one token in so many is missing, or fewer.
SPARE = 64

PACKED = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"


def read_file(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def token_encoder(ranks: bytes, tokenizer: str) -> Callable[[str], bytes]:
    """Byte-level BPE of a text as little-endian unsigned 32-bit ids.

    `tokenizer` is the JSON description of the same vocabulary. It names the
    added tokens, which are one id wherever they stand in a text, and encodes
    the few texts that the faster encoder refuses, such as very long runs of
    white space.
    """
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    added = {t["content"]: t["id"] for t in json.loads(tokenizer)["added_tokens"]}
    bpe = tiktoken.Encoding("pieces", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens=added)
    slower = []

    def encode(text: str) -> bytes:
        try:
            found = bpe.encode(text, allowed_special="all")
        except ValueError:
            if not slower:
                from tokenizers import Tokenizer

                slower.append(Tokenizer.from_str(tokenizer))
            found = slower[0].encode(text, add_special_tokens=False).ids
        ids = array("I", found)
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    return encode


class LevelPacker:
    """Places items into windows of `size` tokens by the sum-of-squares rule."""

    def __init__(self, size: int):
        self.size = size
        self.levels = np.zeros(size + 1, np.int64)  # open windows by fill level
        self.open: list[list[int]] = [[] for _ in range(size + 1)]
        self.pieces: dict[int, list[tuple]] = {}
        self.next = 0

    def new_window(self) -> int:
        self.next += 1
        return self.next - 1

    def place(self, length: int) -> tuple[int, int, bool]:
        """Window, offset and whether the window is now full, for an item shorter than a window."""
        n, size = self.levels, self.size
        # Moving a window from level h to h + length changes the sum of squares by this much.
        change = 2 * (n[1 + length : size + 1] - n[1 : size + 1 - length]) + 2
        change[-1:] -= 2 * n[size] + 1  # a full window no longer counts
        change[n[1 : size + 1 - length] == 0] = np.iinfo(np.int64).max
        best = int(np.argmin(change)) if len(change) else -1
        if best < 0 or change[best] > 2 * n[length] + 1:
            window, level = self.new_window(), 0
        else:
            level = best + 1
            window = self.open[level].pop()
            n[level] -= 1
        full = level + length == size
        if not full:
            n[level + length] += 1
            self.open[level + length].append(window)
        return window, level, full


def pack_stream(rows: Iterable[tuple], size: int, base: int) -> Iterator[tuple]:
    """Pack (id, ids) rows; yields the columns of PACKED.

    Documents of a window's length or more first fill whole windows. At the
    end, windows that lack no more than one token in `SPARE` stay as they are.
    The others are poured together, cutting documents where needed, and the
    last one is laid out in power-of-two sequences, which need no padding.
    """
    packer = LevelPacker(size)
    for doc_id, ids in rows:
        total = len(ids) // 4
        start = 0
        while total - start >= size:
            yield doc_id, start, size, total, base + packer.new_window(), 0, ids[4 * start : 4 * (start + size)]
            start += size
        if start == total:
            continue
        window, offset, full = packer.place(total - start)
        held = packer.pieces.setdefault(window, [])
        held.append((doc_id, start, total - start, total, offset, ids[4 * start :]))
        if full:
            for d, s, n, t, o, piece in packer.pieces.pop(window):
                yield d, s, n, t, base + window, o, piece
    for window in [w for level in packer.open[size - size // SPARE :] for w in level]:
        for d, s, n, t, o, piece in packer.pieces.pop(window):
            yield d, s, n, t, base + window, o, piece
    left = sorted(packer.pieces.values(), key=lambda p: -p[-1][4] - p[-1][2])
    rest = sum(p[2] for held in left for p in held)
    window, room, offset = packer.new_window(), _next_length(rest, size), 0
    for d, s, n, t, _, ids in (p for held in left for p in held):
        at = 0
        while at < n:
            if offset == room:
                window, room, offset = packer.new_window(), _next_length(rest, size), 0
            take = min(n - at, room - offset)
            yield d, s + at, take, t, base + window, offset, ids[4 * at : 4 * (at + take)]
            at, offset, rest = at + take, offset + take, rest - take


def _next_length(rest: int, size: int) -> int:
    """A whole window while enough tokens are left, then the largest power of two that fits."""
    return size if rest >= size else 1 << max(0, rest.bit_length() - 1)


def pack_documents(docs: DataFrame, ranks_path: str | None = None, size: int = 1024, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every document, end it with `end_id` and pack all into windows of `size` tokens.

    One row per piece: document id, first token and length of the piece, the
    document's token count, sequence id, offset there, and the piece's ids as
    little-endian unsigned 32-bit integers. Each partition is packed in one
    pass with its own level array, so nothing is shuffled and no state grows
    with the table. Null text counts as empty and yields the end id alone;
    repeated rows are packed separately; other columns are ignored; an empty
    table gives no rows. The JSON description of the tokenizer lies beside
    `ranks_path` under the same name. Sequence ids hold the partition number in their
    upper bits, so a task that runs again gives the same ids.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks, tokenizer = read_file(path), read_file(os.path.splitext(path)[0] + ".json").decode()
    end = np.array([end_id], "<u4").tobytes()

    def work(rows):
        from pyspark import TaskContext

        encode = token_encoder(ranks, tokenizer)
        tokens = ((i, encode(t) + end) for i, t in rows)
        return pack_stream(tokens, size, TaskContext.get().partitionId() << 33)

    return map_rows(docs, [F.col(id_col).cast("long"), F.coalesce(F.col(text_col), F.lit(""))], work, PACKED)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """The pieces of 1024-token packing with a CRC-32 of each piece's ids."""
    return pack_documents(docs).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
