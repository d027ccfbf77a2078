"""An adaptive radix tree (Leis, Kemper and Neumann, 2013) over byte strings.

Each node branches on one byte and stores its children in the smallest of four layouts that fits.
Path compression collapses byte sequences with no branch or key ending into the node below them.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterable, Iterator
from typing import NamedTuple

_NO_SLOT = 255


class PrefixMatch(NamedTuple):
    """A prefix of key ID ``number``, ``units`` units long. ``is_key`` if it is the whole key."""

    units: int
    number: int
    is_key: bool


class _Node:
    """References the first ``depth`` bytes of key ID ``number``, so paths are never copied."""

    __slots__ = ("number", "depth", "children")

    def __init__(self, key_id: int, depth: int):
        self.number, self.depth = key_id, depth
        self.children: _SortedChildren | _IndexedChildren | _DirectChildren | None = (
            None
        )

    def adopt(self, byte: int, child: _Node) -> None:
        if self.children is None:
            self.children = _SortedChildren(4)
        elif len(self.children.nodes) == self.children.capacity:
            self.children = self.children.grown()
        self.children.add(byte, child)

    def split(self, depth: int) -> _Node:
        """Truncate this node's compressed path at ``depth`` and return a node for the suffix."""
        suffix_node = _Node(self.number, self.depth)
        suffix_node.children, self.children, self.depth = self.children, None, depth
        return suffix_node


class _SortedChildren:
    """Node4/Node16 layout: parallel arrays of sorted key bytes and children."""

    __slots__ = ("capacity", "bytes", "nodes")

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.bytes = bytearray()
        self.nodes = []

    def find(self, byte: int) -> _Node | None:
        slot = self.bytes.find(byte)
        return self.nodes[slot] if slot >= 0 else None

    def add(self, byte: int, child: _Node) -> None:
        slot = bisect(self.bytes, byte)
        self.bytes.insert(slot, byte)
        self.nodes.insert(slot, child)

    def items(self) -> Iterable[tuple[int, _Node]]:
        return zip(self.bytes, self.nodes)

    def grown(self) -> _SortedChildren | _IndexedChildren:
        return _copy_children(
            _SortedChildren(16) if self.capacity == 4 else _IndexedChildren(), self
        )


class _IndexedChildren:
    """Node48 layout: up to 48 children in insertion order, with a byte-to-slot index."""

    __slots__ = ("slots", "nodes")
    capacity = 48

    def __init__(self):
        self.slots = bytearray([_NO_SLOT]) * 256
        self.nodes = []

    def find(self, byte: int) -> _Node | None:
        slot = self.slots[byte]
        return self.nodes[slot] if slot != _NO_SLOT else None

    def add(self, byte: int, child: _Node) -> None:
        self.slots[byte] = len(self.nodes)
        self.nodes.append(child)

    def items(self) -> Iterable[tuple[int, _Node]]:
        occupied = (
            (byte, slot) for byte, slot in enumerate(self.slots) if slot != _NO_SLOT
        )
        return ((byte, self.nodes[slot]) for byte, slot in occupied)

    def grown(self) -> _DirectChildren:
        return _copy_children(_DirectChildren(), self)


class _DirectChildren:
    """Node256 layout: children indexed directly by byte value."""

    __slots__ = ("nodes",)
    capacity = 256

    def __init__(self):
        self.nodes = [None] * 256

    def find(self, byte: int) -> _Node | None:
        return self.nodes[byte]

    def add(self, byte: int, child: _Node) -> None:
        self.nodes[byte] = child

    def items(self) -> Iterable[tuple[int, _Node]]:
        return ((byte, child) for byte, child in enumerate(self.nodes) if child)

    def grown(self) -> _DirectChildren:
        return self


def _copy_children(target, source):
    for byte, child in source.items():
        target.add(byte, child)
    return target


class RadixTree:
    """A set of byte strings with IDs in insertion order. A key may be a prefix of another."""

    def __init__(self, keys: Iterable[bytes] = ()):
        self.keys: list[bytes] = []
        self._root = _Node(0, 0)
        for key in keys:
            self.add(key)

    def add(self, key: bytes) -> None:
        key_id = len(self.keys)
        node = self._root
        matched = 0
        self.keys.append(key)
        while True:
            path = self.keys[node.number]
            matched += common_prefix_length(
                key[matched : node.depth], path[matched : node.depth]
            )
            if matched < node.depth:
                node.adopt(path[matched], node.split(matched))
            if matched == len(key):
                node.number = key_id
                return
            child = node.children and node.children.find(key[matched])
            if child is None:
                node.adopt(key[matched], _Node(key_id, len(key)))
                return
            node = child

    def prefixes(self, unit_size: int) -> Iterator[PrefixMatch]:
        """Yield distinct prefixes whose length is a multiple of ``unit_size``, in ascending order.

        A branch inside a unit yields nothing; a compressed path yields one prefix per unit
        boundary it reaches.
        """
        stack = [(self._root, -1)] if self.keys else []
        while stack:
            node, parent_depth = stack.pop()
            key_length = len(self.keys[node.number])
            for num_units in range(
                parent_depth // unit_size + 1, node.depth // unit_size + 1
            ):
                yield PrefixMatch(
                    num_units, node.number, num_units * unit_size == key_length
                )
            if node.children:
                stack += [(child, node.depth) for _, child in node.children.items()][
                    ::-1
                ]

    def capacities(self) -> Iterator[int]:
        """Yield the child capacity of each inner node."""
        stack = [self._root]
        while stack:
            if children := stack.pop().children:
                yield children.capacity
                stack += [child for _, child in children.items()]


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length], "big") ^ int.from_bytes(
        right[:length], "big"
    )
    return length - (diff_bits.bit_length() + 7) // 8
