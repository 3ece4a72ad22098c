"""A radix trie over full texts, used for exact deduplication."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class _Node:
    """A trie node. `label` holds its incoming edge's bytes; it is terminal if it has `rows`."""

    __slots__ = ("children", "label", "min_id", "rows")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, _Node] = {}
        self.rows: list[int] = []
        self.min_id = 0


class RadixTrie:
    """A compressed trie that stores each distinct text and each shared prefix only once."""

    def __init__(self):
        self._root = _Node(b"")
        self._n_rows = 0

    def insert(self, text: bytes, doc_id: int) -> None:
        """Insert `text` as the next row, in O(len(text)) time."""
        node, position = self._root, 0
        while position < len(text):
            first_byte = text[position]
            child = node.children.get(first_byte)
            if child is None:
                child = node.children[first_byte] = _Node(text[position:])
            elif not text.startswith(child.label, position):
                child = node.children[first_byte] = _split_edge(child, text, position)
            node = child
            position = position + len(child.label)
        node.min_id = min(node.min_id, doc_id) if node.rows else doc_id
        node.rows.append(self._n_rows)
        self._n_rows += 1

    def smallest_ids(self) -> np.ndarray:
        """For each row in insertion order, return the minimum id among rows with the same text."""
        min_ids = [0] * self._n_rows
        for node in self._nodes():
            for row in node.rows:
                min_ids[row] = node.min_id
        return np.array(min_ids, np.int64)

    def _nodes(self) -> Iterator[_Node]:
        stack = [self._root]
        while stack:
            yield (node := stack.pop())
            stack += node.children.values()


def common_prefix_length(prefix: bytes, text: bytes, position: int = 0) -> int:
    """Return the length of the longest common prefix of `prefix` and `text[position:]`."""
    n_matched, step = 0, 32
    while (
        size := min(step, len(prefix) - n_matched, len(text) - position - n_matched)
    ) > 0:
        chunk = prefix[n_matched : n_matched + size]
        offset = position + n_matched
        if diff_bits := int.from_bytes(chunk) ^ int.from_bytes(
            text[offset : offset + size]
        ):
            return n_matched + size - (diff_bits.bit_length() + 7) // 8
        n_matched, step = n_matched + size, 4 * step
    return n_matched


def _split_edge(node: _Node, text: bytes, position: int) -> _Node:
    """Split the node's edge where `text` diverges from its label, and return the new parent."""
    n_matched = common_prefix_length(node.label, text, position)
    parent, node.label = _Node(node.label[:n_matched]), node.label[n_matched:]
    parent.children[node.label[0]] = node
    return parent
