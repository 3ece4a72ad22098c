"""Wu-Manber (1994) multi-pattern search for equal-length patterns, using words as symbols.

A window slides over the text. The shift table maps the window's last block of words to the
distance it can advance without missing a match. When the shift is zero, the suffix hash selects a
bucket of patterns, the prefix hash filters it, and the remaining candidates are verified word by
word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shelfcast.llm import arrays

BLOCK_WORDS = 2
MIN_TABLE_BITS = 20

# The text is split into lanes of this many window positions, which are scanned in lockstep.
LANE_WORDS = 128


class PatternIndex(NamedTuple):
    """The shift table and each pattern's start offset in `source`, sorted by bucket key."""

    shifts: np.ndarray
    buckets: np.ndarray
    source: np.ndarray
    starts: np.ndarray
    length: int
    numbers: np.ndarray

    @classmethod
    def compile(
        cls, source: np.ndarray, starts: np.ndarray, length: int
    ) -> PatternIndex:
        """Index the `length`-word pattern at each start. A pattern's ID is its index in `starts`.

        Patterns that overlap in `source` share both word storage and shift table entries.
        """
        block_size = min(BLOCK_WORDS, length)
        n_blocks = int(np.minimum(np.diff(np.sort(starts)), length).sum()) + length
        n_slots = 1 << max((8 * n_blocks).bit_length(), MIN_TABLE_BITS)
        shifts = np.full(n_slots, length - block_size + 1, np.uint8)
        # Later blocks overwrite earlier ones, which leaves the smallest safe shift.
        for offset in range(length - block_size + 1):
            shifts[_hash_blocks(source, starts + offset, block_size) % n_slots] = (
                length - block_size - offset
            )
        buckets = _bucket_keys(source, starts, length)
        order = np.argsort(buckets).astype(np.int32)
        return cls(
            shifts,
            buckets[order],
            source,
            starts[order].astype(np.int32),
            length,
            order,
        )

    def search(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offsets and pattern IDs of all matches, including overlapping ones."""
        length, candidates = self.length, self.stops(text)
        lookup_keys = _bucket_keys(text, candidates, length)
        low, high = (
            np.searchsorted(self.buckets, lookup_keys, side)
            for side in ("left", "right")
        )
        for candidate_idx, pattern_idx in arrays.expand_ranges_in_batches(low, high):
            starts = candidates[candidate_idx]
            for offset in range(length):
                is_match = (
                    text[starts + offset]
                    == self.source[self.starts[pattern_idx] + offset]
                )
                starts = starts[is_match]
                pattern_idx = pattern_idx[is_match]
            yield starts, self.numbers[pattern_idx]

    def stops(self, text: np.ndarray) -> np.ndarray:
        """Return the start offsets of candidate windows, which the shift table cannot skip."""
        length = self.length
        block_size = min(BLOCK_WORDS, length)
        n_windows = len(text) - length + 1
        cursors = np.arange(0, n_windows, LANE_WORDS)
        lane_ends = np.minimum(cursors + LANE_WORDS, n_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            suffix_hashes = _hash_blocks(
                text, cursors + length - block_size, block_size
            )
            shifts = self.shifts[suffix_hashes & (len(self.shifts) - 1)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)


def _hash_blocks(text: np.ndarray, starts: np.ndarray, block_size: int) -> np.ndarray:
    """Compute a 31-bit hash of the `block_size` words at each start offset."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(block_size):
        hashes = (
            hashes + text[starts + offset].astype(np.uint64)
        ) * arrays.GOLDEN_GAMMA
    return (hashes >> 33).view(np.int64)


def _bucket_keys(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Pack each window's suffix hash (high bits) and prefix hash (low bits) into one key."""
    block_size = min(BLOCK_WORDS, length)
    suffix_hashes = _hash_blocks(text, starts + length - block_size, block_size)
    return suffix_hashes << 32 | _hash_blocks(text, starts, block_size)
