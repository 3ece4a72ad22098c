"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of a string set.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino (WABI 2012). Strings are read from
right to left, and each iteration inserts one more suffix of every string. The partial BWT is
stored in a file with one entry per suffix, in sorted order: the symbol preceding the suffix, and
the length of its longest common prefix (LCP) with the previous suffix. Each iteration streams that
file into a new one, inserting its entries and ranking them to get the next insertion positions.
"""

from __future__ import annotations

import io
import uuid
from typing import NamedTuple

import numpy as np
from pyarrow import fs

from shelfcast.llm import arrays

# Symbols are encoded as byte + 1, which fits because UTF-8 never uses byte 255. Symbol 0 is the
# sentinel that precedes each string.
N_SYMBOLS = 256
MAX_PREFIX = 255
CHUNK_ENTRIES = 1 << 17


class _LcpUpdates(NamedTuple):
    """LCP updates sorted by position in the next file. `strings` is -1 for existing entries."""

    positions: np.ndarray
    prefixes: np.ndarray
    strings: np.ndarray


def build_bwt(
    data: bytes,
    offsets: np.ndarray,
    scratch: fs.FileSystem,
    chunk_entries: int = CHUNK_ENTRIES,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and LCP array (capped at 255) of a collection of non-empty strings.

    Equal suffixes are ordered by string index. Intermediate files in `scratch` get unique names so
    that attempts of the same task do not conflict, and each is deleted once it has been read.
    """
    encoded_data = np.frombuffer(data, np.uint8) + 1
    lengths = np.diff(offsets)
    n_strings, run_id = len(lengths), uuid.uuid4().hex
    updates = _LcpUpdates(
        np.arange(n_strings), np.zeros(n_strings, np.uint8), np.arange(n_strings)
    )
    # Number of suffixes starting with each symbol after the next iteration. Empty ones sort first.
    bucket_sizes = np.zeros(N_SYMBOLS, np.int64)
    size = 0
    path = None
    for column in range(lengths.max(initial=0) + 1):
        is_new = updates.strings >= 0
        string_ids = updates.strings[is_new]
        positions = updates.positions[is_new]
        symbols = encoded_data[offsets[string_ids + 1] - column - 1] * (
            lengths[string_ids] > column
        )
        bucket_sizes += np.bincount(symbols, minlength=N_SYMBOLS)
        bucket_sizes[0], size = n_strings, size + len(string_ids)
        scanner = _RankScanner(arrays.lengths_to_offsets(bucket_sizes)[:-1])

        previous_path, path = path, f"{run_id}-{column}"
        source = (
            scratch.open_input_stream(previous_path) if previous_path else io.BytesIO()
        )
        with source, scratch.open_output_stream(path) as target:
            for start in range(0, size, chunk_entries):
                end = min(start + chunk_entries, size)
                inserted = slice(*np.searchsorted(positions, [start, end]))
                chunk_positions = positions[inserted] - start
                entries = _insert_symbols(
                    source, end - start, chunk_positions, symbols[inserted]
                )
                updated = slice(*np.searchsorted(updates.positions, [start, end]))
                entries[updates.positions[updated] - start, 1] = updates.prefixes[
                    updated
                ]
                target.write(entries.reshape(-1))
                is_active = symbols[inserted] > 0
                scanner.scan(
                    entries, chunk_positions[is_active], string_ids[inserted][is_active]
                )
        if previous_path:
            scratch.delete_file(previous_path)
        updates = scanner.edits()

    with scratch.open_input_stream(path) as source:
        entries = np.frombuffer(source.read(2 * size), np.uint8).reshape(-1, 2)
    scratch.delete_file(path)
    return entries[:, 0].copy(), entries[:, 1].copy()


def recover_suffix_array(
    bwt: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the string index and start offset of each BWT entry's suffix, using LF mapping."""
    lf_mapping = np.empty(len(bwt), np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
    string_ids, starts = np.empty((2, len(bwt)), np.int32)
    active_ids = positions = np.arange(len(lengths))
    for column in range(lengths.max(initial=0) + 1):
        remaining = lengths[active_ids] - column
        string_ids[positions], starts[positions] = active_ids, remaining
        active_ids = active_ids[remaining > 0]
        positions = lf_mapping[positions[remaining > 0]]
    return string_ids, starts


def _insert_symbols(
    source, size: int, positions: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    """Return the next `size` entries, with `symbols` at `positions` and the rest from `source`."""
    entries = np.empty(size, "<u2")
    is_existing = np.ones(size, bool)
    is_existing[positions] = False
    entries[is_existing] = np.frombuffer(
        source.read(2 * (size - len(positions))), "<u2"
    )
    entries[positions] = symbols
    return entries.view(np.uint8).reshape(-1, 2)


class _RankScanner:
    """Computes the next iteration's LCP updates in one sequential scan of the entries.

    By LF mapping, the kth entry with symbol c maps to the kth suffix that starts with c. The LCP
    of that suffix is one plus the minimum LCP since the previous entry with c.
    """

    def __init__(self, bucket_starts: np.ndarray):
        self.next_position = bucket_starts
        self.found: list[tuple[np.ndarray, ...]] = []
        # State from earlier chunks: the last entry of each symbol and the minimum LCPs between them.
        self.summary = np.empty(0, np.uint8), np.empty(0, np.uint8), np.empty(0, bool)

    def scan(
        self, entries: np.ndarray, positions: np.ndarray, string_ids: np.ndarray
    ) -> None:
        """Process the next chunk, where the new suffixes of `string_ids` are at `positions`."""
        n_carried = len(self.summary[0])
        symbols = np.concatenate([self.summary[0], entries[:, 0]])
        lcps = np.concatenate([self.summary[1], entries[:, 1], np.uint8([MAX_PREFIX])])
        is_new = np.concatenate([self.summary[2], np.zeros(len(entries), bool)])
        entry_string_ids = np.empty(len(symbols), np.int32)
        is_new[positions + n_carried], entry_string_ids[positions + n_carried] = (
            True,
            string_ids,
        )

        order = np.argsort(symbols, kind="stable")
        starts = np.searchsorted(
            symbols, np.arange(N_SYMBOLS, dtype=np.uint8), sorter=order
        )
        ends = np.append(starts[1:], len(symbols))
        self.next_position[self.summary[0]] -= 1

        # An insertion sets the LCP of the new suffix and changes the LCP of its successor.
        needs_update = is_new.take(order)
        needs_update[1:] |= needs_update[:-1].copy()
        ranks = np.flatnonzero(needs_update)
        ranks = ranks[order[ranks] >= n_carried]
        current, previous = order[ranks], order[ranks - 1]
        symbol = symbols[current]
        occurrence = ranks - starts[symbol]
        min_lcps = np.minimum.reduceat(
            lcps, np.column_stack([previous, current]).ravel() + 1
        )[::2]
        self.found.append(
            (
                symbol,
                self.next_position[symbol] + occurrence,
                (np.minimum(min_lcps, MAX_PREFIX - 1) + 1) * (occurrence > 0),
                np.where(is_new[current], entry_string_ids[current], -1),
            )
        )

        self.next_position += ends - starts
        last_positions = np.sort(order[ends[ends > starts] - 1])
        carried_lcps = np.minimum.reduceat(lcps, np.append(0, last_positions[:-1] + 1))
        self.summary = symbols[last_positions], carried_lcps, is_new[last_positions]

    def edits(self) -> _LcpUpdates:
        symbols, *columns = map(np.concatenate, zip(*self.found, strict=True))
        order = np.argsort(symbols, kind="stable")
        return _LcpUpdates(*(column[order] for column in columns))
