"""Task-local helpers that route binned rows to tree nodes and accumulate their histograms."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np

# Rows per chunk, sized so that their cell indices and weights fit in the CPU cache together.
CHUNK_ROWS = 8192

# Minimum row count at which counting features in pairs outweighs the cost of marginalizing.
# Above the bin limit, the joint histogram of a pair would no longer fit in the cache.
MIN_ROWS_FOR_PAIRING = 500
MAX_PAIRED_BINS = 64

# Number of split results cached per task. Each takes one bit per row.
SPLIT_CACHE_SIZE = 1024

# The path from the root to a node. Each step is (feature, last bin of the left child, goes left).
Path = tuple[tuple[int, int, bool], ...]


def make_row_router(bins: np.ndarray) -> Callable[[Path], np.ndarray]:
    """Build a function that returns the sorted indices of the rows at a node.

    Rows are tracked as bitsets during traversal. Querying paths in sorted order reuses the work
    for their common prefixes.
    """
    current_path = []
    row_masks = [np.packbits(np.ones(bins.shape[1], bool))]

    @lru_cache(SPLIT_CACHE_SIZE)
    def get_left_mask(feature: int, split_bin: int) -> np.ndarray:
        return np.packbits(bins[feature] <= split_bin)

    def get_node_rows(path: Path) -> np.ndarray:
        while tuple(current_path) != path[: len(current_path)]:
            del current_path[-1], row_masks[-1]
        for feature, split_bin, is_left in path[len(current_path) :]:
            left = row_masks[-1] & get_left_mask(feature, split_bin)
            current_path.append((feature, split_bin, is_left))
            row_masks.append(left if is_left else row_masks[-1] ^ left)
        return _set_bit_indices(row_masks[-1])

    return get_node_rows


def make_histogram_builder(
    bins: np.ndarray, residuals: np.ndarray, n_bins: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function from row indices to a flat histogram of (count, residual sum) per feature bin.

    Large row sets are accumulated into joint histograms of feature pairs, which halves the number
    of additions. The marginals of each joint histogram are the histograms of its two features.
    """
    n_features = len(bins)
    n_pairs = (len(bins) + 1) // 2
    can_pair = n_bins <= MAX_PAIRED_BINS
    if can_pair:
        paired_bins = np.multiply(bins[:n_pairs], n_bins, dtype=np.uint16)
        paired_bins[: n_features - n_pairs] += bins[n_pairs:]
        row_reducer = np.ones(n_bins)
        column_reducer = np.tile(np.eye(2), (n_bins, 1))
        pair, first_bin, second_bin = np.indices((n_pairs, n_bins, n_bins)).reshape(
            3, -1
        )
        marginal_cells = np.column_stack(
            [pair * n_bins + first_bin, (n_pairs + pair) * n_bins + second_bin]
        )
    codes = _to_row_major(paired_bins if can_pair else bins)
    offsets = np.arange(codes.shape[1]) * (n_bins**2 if can_pair else n_bins)

    def iter_chunks(rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(rows), CHUNK_ROWS):
            chunk = rows[start : start + CHUNK_ROWS]
            # Pack the count (real) and residual (imaginary) so that one addition updates both.
            weights = np.ones(len(chunk), complex)
            weights.imag = residuals.take(chunk)
            yield codes.take(chunk, axis=0), weights

    def accumulate_per_feature(rows: np.ndarray) -> np.ndarray:
        totals = np.zeros(2 * n_pairs * n_bins, complex)
        for chunk_codes, weights in iter_chunks(rows):
            cells = (
                marginal_cells.take(chunk_codes + offsets, axis=0)
                if can_pair
                else chunk_codes + offsets
            )
            np.add.at(totals, cells.ravel(), weights.repeat(cells[0].size))
        return totals.view(float)

    def accumulate_pairwise(rows: np.ndarray) -> np.ndarray:
        totals = np.zeros((n_pairs, n_bins**2), complex)
        for chunk_codes, weights in iter_chunks(rows):
            for pair_totals, cells in zip(totals, chunk_codes.T, strict=True):
                np.add.at(pair_totals, cells.astype(np.intp), weights)
        joint_histograms = totals.view(float).reshape(n_pairs, n_bins, 2 * n_bins)
        return np.concatenate(
            [joint_histograms @ column_reducer, row_reducer @ joint_histograms],
            axis=None,
        )

    def build_histogram(rows: np.ndarray) -> np.ndarray:
        accumulate = (
            accumulate_pairwise
            if can_pair and len(rows) >= MIN_ROWS_FOR_PAIRING
            else accumulate_per_feature
        )
        return accumulate(rows)[: 2 * n_features * n_bins]

    return build_histogram


def _to_row_major(columns: np.ndarray) -> np.ndarray:
    """Transpose a feature-major array in cache-sized chunks."""
    rows = np.empty(columns.shape[::-1], columns.dtype)
    for start in range(0, len(rows), CHUNK_ROWS):
        chunk = slice(start, start + CHUNK_ROWS)
        for target, source in zip(rows[chunk].T, columns[:, chunk], strict=True):
            target[:] = source
    return rows


def _set_bit_indices(bits: np.ndarray) -> np.ndarray:
    """Return the indices of the set bits. For sparse bitsets, only nonzero bytes are unpacked."""
    nonzero_bytes = (bits != 0).nonzero()[0]
    if 2 * len(nonzero_bytes) > len(bits):
        return np.unpackbits(bits).view(bool).nonzero()[0]
    bit_indices = np.unpackbits(bits.take(nonzero_bytes)).view(bool).nonzero()[0]
    return (nonzero_bytes << 3).take(bit_indices >> 3) | (bit_indices & 7)
