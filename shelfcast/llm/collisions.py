"""Collision counting on sorted random projections, and calibration of LSH search parameters."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

# Window half-width, in standard deviations of the projected distance of a pair at the threshold.
WINDOW_SIGMAS = 1.5

# Projections have unit standard deviation and are quantized to one byte with this step size.
QUANTIZATION_STEP = 1 / 32

# Hyperplanes may pass through the origin (0), the mean vector (1), or a point in between.
CENTERING_FACTORS = (0.0, 0.5, 0.75, 1.0)
MAX_PLANES = 31
MAX_SWEEPS = 100_000


@dataclass(frozen=True)
class SearchConfig:
    """Search parameters derived by `calibrated`. `centres` is keyed by vector dimension."""

    threshold: float
    n_projections: int
    half_window: int
    min_collisions: int
    n_planes: int
    n_sweeps: int
    centres: Mapping[int, np.ndarray]
    seed: int

    @classmethod
    def calibrated(
        cls,
        sample: list[np.ndarray],
        n_cells: float,
        threshold: float,
        recall: float,
        n_projections: int,
        seed: int,
    ) -> SearchConfig:
        """Return the cheapest configuration that achieves `recall` for pairs at the threshold.

        `sample` holds one matrix of unit vectors per dimension. Hyperplanes through the mean give
        balanced partitions even if the vectors share a direction, but separate similar pairs more
        often and so require more sweeps. Both effects are estimated from the sample.
        """
        if not (0 < threshold < 1 and 0 < recall < 1 and 0 < n_projections < 256):
            raise ValueError(
                "Threshold and recall lie between 0 and 1, with 1 to 255 projections"
            )
        max_miss_rate = (1 - recall) / 2
        distance = math.sqrt(2 - 2 * threshold)
        half_window = math.ceil(WINDOW_SIGMAS * distance / QUANTIZATION_STEP)
        p_collision = math.erf(
            half_window * QUANTIZATION_STEP / distance / math.sqrt(2)
        )
        binomial_pmf = [
            math.comb(n_projections, k)
            * p_collision**k
            * (1 - p_collision) ** (n_projections - k)
            for k in range(n_projections + 1)
        ]
        min_collisions = int(
            np.searchsorted(np.cumsum(binomial_pmf), max_miss_rate, "right")
        )
        _, centering, *lsh_params = min(
            _candidate_partitionings(
                sample or [np.eye(2)], n_cells, distance, max_miss_rate
            )
        )
        centers = {
            unit_vectors.shape[1]: centering * unit_vectors.mean(axis=0)
            for unit_vectors in sample
        }
        return cls(
            threshold,
            n_projections,
            half_window,
            min_collisions,
            *lsh_params,
            centers,
            seed,
        )

    def projections(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's quantized random projections. Quantization loses no collisions."""
        shape = (unit_vectors.shape[1], self.n_projections)
        directions = np.random.default_rng([self.seed, 0]).normal(size=shape)
        return np.clip(
            unit_vectors @ directions / QUANTIZATION_STEP + 128, 0, 255
        ).astype(np.uint8)

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell (LSH bucket) in each sweep, as one sign bit per hyperplane."""
        dim = unit_vectors.shape[1]
        shape = (dim, self.n_sweeps * self.n_planes)
        planes = np.random.default_rng([self.seed, 1]).normal(size=shape)
        is_above = (unit_vectors - self.centres.get(dim, 0)) @ planes > 0
        bits = is_above.reshape(-1, self.n_sweeps, self.n_planes)
        return bits @ (1 << np.arange(self.n_planes, dtype=np.int32))


def count_collisions(projections: np.ndarray, half_window: int) -> np.ndarray:
    """For each pair of rows, count the byte columns that differ by at most `half_window`.

    Each column is counting-sorted into cumulative bitsets of the rows below each value, packed 64
    rows per word. The window centered on a row is the difference of two such bitsets.
    """
    n_rows, n_projections = projections.shape
    values = projections.T.astype(np.int64)
    row_ids = np.arange(n_rows)
    offsets = 257 * np.arange(n_projections)[:, None]
    bitsets = np.zeros((n_projections, 257, -(-n_rows // 64)), "<u8")
    word_indices = ((offsets + values + 1) * bitsets.shape[2] + row_ids // 64).ravel()
    np.add.at(
        bitsets.reshape(-1),
        word_indices,
        np.tile(1 << (row_ids % 64).astype(np.uint64), n_projections),
    )
    bitsets = np.cumsum(bitsets, axis=1).reshape(257 * n_projections, -1)

    windows = bitsets.take(offsets + np.minimum(values + half_window + 1, 256), axis=0)
    windows -= bitsets.take(offsets + np.maximum(values - half_window, 0), axis=0)
    counts = np.zeros(64 * windows[0].size, np.uint8)
    for projection_windows in windows:
        counts += np.unpackbits(projection_windows.view(np.uint8), bitorder="little")
    return counts.reshape(n_rows, -1)[:, :n_rows]


def _candidate_partitionings(
    sample: list[np.ndarray], n_cells: float, distance: float, max_miss_rate: float
) -> Iterator[tuple[float, float, int, int]]:
    """Yield (cost, centering, n_planes, n_sweeps) for each partitioning within `max_miss_rate`.

    Shuffling a vector once costs about as much as counting its collisions in two full cells.
    """
    for centering in CENTERING_FACTORS:
        radii, angles = [], []
        for unit_vectors in sample:
            centered = unit_vectors - centering * unit_vectors.mean(axis=0)
            radii.append(np.maximum(np.linalg.norm(centered, axis=1), distance / 2))
            cosines = centered @ centered.T / np.outer(radii[-1], radii[-1])
            angles.append(
                np.arccos(
                    np.clip(cosines[np.triu_indices(len(unit_vectors), 1)], -1, 1)
                )
            )
        # A random hyperplane separates two vectors with probability angle / pi.
        p_same_side = 1 - 2 * np.arcsin(distance / 2 / np.concatenate(radii)) / math.pi
        n_pairs, bin_edges = np.histogram(
            1 - np.concatenate(angles) / math.pi, 500, (0, 1)
        )
        for n_planes in range(1, MAX_PLANES + 1):
            if (
                n_sweeps := _required_sweeps(p_same_side**n_planes, max_miss_rate)
            ) < MAX_SWEEPS:
                load_factor = (
                    n_cells
                    * n_pairs
                    @ bin_edges[1:] ** n_planes
                    / max(n_pairs.sum(), 1)
                )
                yield n_sweeps * (2 + load_factor), centering, n_planes, n_sweeps


def _required_sweeps(p_same_cell: np.ndarray, max_miss_rate: float) -> int:
    def meets_recall_target(n_sweeps: int) -> bool:
        return np.mean((1 - p_same_cell) ** n_sweeps) <= max_miss_rate

    return bisect_left(range(MAX_SWEEPS), True, key=meets_recall_target)
