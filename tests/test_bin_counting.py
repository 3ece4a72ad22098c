"""Tests that per-task row routing and node histograms are exact for any number of rows."""

import numpy as np
import pytest

from shelfcast.models import binned_rows
from shelfcast.models.bin_counting import (
    MIN_ROWS_FOR_PAIRING,
    CHUNK_ROWS,
    make_histogram_builder,
    make_row_router,
)


@pytest.mark.parametrize(
    ("n_features", "width"), [(1, 1), (1, 9), (5, 64), (38, 32), (3, 300)]
)
def test_histogram_matches_per_feature_bincount_for_any_row_count(n_features, width):
    rng = np.random.default_rng(0)
    n_rows = 2 * CHUNK_ROWS + 3
    bins = rng.integers(0, width, (n_features, n_rows), np.min_scalar_type(width - 1))
    residuals = rng.integers(-99, 99, n_rows) / 8
    build_histogram = make_histogram_builder(bins, residuals, width)
    for size in (0, 1, MIN_ROWS_FOR_PAIRING - 1, MIN_ROWS_FOR_PAIRING, n_rows):
        indices = np.sort(rng.permutation(n_rows)[:size])
        expected = [
            np.column_stack(
                [
                    np.bincount(feature_bins, weights, width)
                    for weights in (None, residuals[indices])
                ]
            )
            for feature_bins in bins[:, indices]
        ]
        np.testing.assert_array_equal(build_histogram(indices), np.ravel(expected))


def test_row_router_resolves_paths_in_any_order():
    bins = np.random.default_rng(1).integers(0, 32, (3, 1003), np.uint8)
    splits = (0, 20, False), (1, 3, True), (2, 15, False), (0, 20, True)
    route_rows = make_row_router(bins)
    for path in [*(splits[:n] for n in (3, 0, 1, 4, 2)), splits[1:], splits[2:]]:
        mask = np.ones(1003, bool)
        for feature, split_bin, is_left in path:
            mask &= (bins[feature] <= split_bin) == is_left
        np.testing.assert_array_equal(route_rows(path), mask.nonzero()[0])


def test_blocks_are_sampled_independently_when_aggregated_together():
    rng = np.random.default_rng(2)
    sizes = (900, 1, 777, 13, 1000, 250, 640, 5)
    blocks = [
        (0, rng.integers(0, 8, (3, n), np.uint8), rng.normal(size=n)) for n in sizes
    ]
    nodes = [((), 0.1), ((), 0.7), (((1, 2, False),), 0.7)]

    def compute_histograms(task_blocks):
        return binned_rows._compute_partial_histograms(
            iter(task_blocks), nodes, 0.8, 2**-30, (3, 8)
        )

    np.testing.assert_array_equal(
        compute_histograms(blocks), sum(compute_histograms([block]) for block in blocks)
    )
