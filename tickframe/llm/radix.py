"""An adaptive radix tree over byte keys, with compressed paths."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any


class Node:
    """Bytes `low` to `high` of `key`, an optional value for the key that ends there, and children by their next byte.

    The layout grows with the number of children. Up to 4 and up to 16 have
    their bytes listed beside them, up to 48 are found by a table of 256 slots,
    and more have a place for every byte.
    """

    __slots__ = ("key", "low", "high", "value", "room", "bytes", "children")

    def __init__(self, key: bytes, low: int, high: int, value: Any = None):
        self.key, self.low, self.high, self.value = key, low, high, value
        self.room, self.bytes, self.children = 4, bytearray(), []

    def slot(self, byte: int) -> int:
        """Where the child of `byte` is among `children`, -1 if nowhere."""
        if self.room <= 16:
            return self.bytes.find(byte)
        if self.room == 48:
            return self.bytes[byte] - 1
        return byte if self.children[byte] else -1

    def add(self, byte: int, child: Node) -> None:
        """Add a child for a byte that has none."""
        if self.room < 256 and len(self.children) == self.room:
            self.grow()
        if self.room == 256:
            self.children[byte] = child
            return
        self.children.append(child)
        if self.room == 48:
            self.bytes[byte] = len(self.children)
        else:
            self.bytes.append(byte)

    def grow(self) -> None:
        if self.room == 4:
            self.room = 16
        elif self.room == 16:
            slots = bytearray(256)
            for at, byte in enumerate(self.bytes):
                slots[byte] = at + 1
            self.room, self.bytes = 48, slots
        else:
            self.children = [self.children[at - 1] if at else None for at in self.bytes]
            self.room, self.bytes = 256, bytearray()


def agree_until(a: bytes, b: bytes, low: int, high: int) -> int:
    """The first position from `low` on where two keys differ, `high` at most."""
    a, b = a[low:high], b[low:high]
    if a == b:
        return low + len(a)
    differ = int.from_bytes(a, "big") ^ int.from_bytes(b, "big")
    return low + len(a) - (differ.bit_length() + 7) // 8


class RadixTree:
    """Values by key. No path is stored byte by byte: a node begins only where keys part or end."""

    def __init__(self):
        self.root = Node(b"", 0, 0)

    def place(self, key: bytes) -> Node:
        """The node where `key` ends, made if there is none."""
        node = self.root
        while node.high < len(key):
            byte = key[node.high]
            at = node.slot(byte)
            if at < 0:
                leaf = Node(key, node.high, len(key))
                node.add(byte, leaf)
                return leaf
            child = node.children[at]
            upto = agree_until(key, child.key, child.low, min(child.high, len(key)))
            if upto < child.high:
                node.children[at] = upper = Node(child.key, child.low, upto)
                child.low = upto
                upper.add(child.key[upto], child)
                child = upper
            node = child
        return node

    def path(self, key: bytes) -> Iterator[Node]:
        """The nodes from the root to the end of a key that was placed."""
        node = self.root
        yield node
        while node.high < len(key):
            node = node.children[node.slot(key[node.high])]
            yield node

    def bottom_up(self) -> Iterator[Node]:
        """All nodes, children before their parent."""
        order = [self.root]
        for node in order:
            order += [c for c in node.children if c]
        return reversed(order)
