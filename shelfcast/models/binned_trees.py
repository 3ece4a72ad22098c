"""Grow a stage of regression trees from histograms that Spark aggregates over binned rows.

Uses histogram subtraction: only the smaller child of each split is counted, and its sibling's
histogram is derived by subtracting it from the parent's.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from shelfcast.models.binned_rows import FeatureBins, Path, compute_quantization_step
from shelfcast.models.tree_nodes import GAIN_TOLERANCE, Node, Tree

if TYPE_CHECKING:
    from shelfcast.models.boosting import TreeSettings

# Histogram output limit per task and pass. One level of a default stage needs at most 16 MB.
PASS_BYTES = 32 << 20

# Nodes per split search batch, sized so that their histograms fit in the CPU cache.
NODES_AT_ONCE = 16


class _CandidateNode(NamedTuple):
    """A node that may still be split, with the count and residual sum of its sampled rows."""

    tree: int
    number: int
    path: Path
    n: int = 0
    total: float = 0.0


class _Split(NamedTuple):
    """A node's best split, with the row count and residual sum of the node and its left child."""

    n: float
    total: float
    feature: int
    cut: int
    gain: float
    n_left: float
    on_left: float


def grow_stage(
    blocks: DataFrame,
    bins: FeatureBins,
    settings: TreeSettings,
    first: int,
    n_trees: int,
) -> list[Tree]:
    """Fit `n_trees` trees to the blocks' residuals. `first` is the index of the stage's first tree."""
    rng = np.random.default_rng([settings.seed, first])
    quantization_step = compute_quantization_step(blocks)
    sample_starts = rng.random(n_trees).tolist()
    trees = [[] for _ in range(n_trees)]
    n_features, n_bins = bins.shape
    n_sampled_features = math.ceil(settings.colsample * n_features)
    nodes_per_pass = max(PASS_BYTES // (16 * n_features * n_bins), 1)
    # Each entry is (node to count, sibling, parent histogram). The last two are None for roots.
    pending = [
        (_CandidateNode(tree_id, 1, ()), None, None) for tree_id in range(n_trees)
    ]

    def add_leaf(node: _CandidateNode) -> None:
        value = settings.learning_rate * node.total / max(node.n, 1)
        trees[node.tree].append(Node(node.number, None, None, node.n, None, value))

    def apply_split(node: _CandidateNode, histogram: np.ndarray, split: _Split) -> None:
        n, total, feature, split_bin, gain, n_left, left_sum = split
        if gain < settings.gamma or gain <= GAIN_TOLERANCE * n:
            return add_leaf(node._replace(n=int(n), total=total))

        tree_id, node_id, path, *_ = node
        trees[tree_id].append(
            Node(
                node_id,
                feature,
                float(bins.cuts[feature][split_bin]),
                int(n),
                gain,
                None,
            )
        )
        left_path, right_path = (
            (*path, (feature, split_bin, is_left)) for is_left in (True, False)
        )
        children = [
            _CandidateNode(tree_id, 2 * node_id, left_path, int(n_left), left_sum),
            _CandidateNode(
                tree_id, 2 * node_id + 1, right_path, int(n - n_left), total - left_sum
            ),
        ]
        if len(left_path) < settings.max_depth:
            pending.append(
                (*sorted(children, key=lambda child: child.n), histogram.copy())
            )
        else:
            for child in children:
                add_leaf(child)

    # Process the deepest nodes first, so the number of pending histograms is bounded by the settings.
    while pending:
        requests = pending[-nodes_per_pass:]
        del pending[-nodes_per_pass:]
        node_samples = [
            (node.path, sample_starts[node.tree]) for node, _, _ in requests
        ]
        histograms = bins.histograms(
            blocks, node_samples, settings.subsample, quantization_step
        )
        for batch in batched(
            _with_sibling_histograms(requests, histograms), NODES_AT_ONCE
        ):
            batch_nodes, batch_histograms = zip(*batch, strict=True)
            sampled_features = np.sort(
                [rng.permutation(n_features)[:n_sampled_features] for _ in batch]
            )
            splits = _find_best_splits(
                np.array(batch_histograms), sampled_features, settings.min_child_weight
            )
            for node, histogram, split in zip(
                batch_nodes, batch_histograms, splits, strict=True
            ):
                apply_split(node, histogram, split)
    return [sorted(tree) for tree in trees]


def leaf_values(trees: Sequence[Tree], bins: FeatureBins) -> dict[Path, float] | None:
    """Sum the trees' leaf values by path. Return None if any split threshold is not a bin edge."""
    edge_to_bin = [
        {edge: index for index, edge in enumerate(edges.tolist())}
        for edges in bins.cuts
    ]
    values = defaultdict(float)
    for tree in trees:
        paths = {1: ()}
        for node_id, feature, threshold, _, _, value in tree:
            if feature is None:
                values[paths[node_id]] += value
            elif (split_bin := edge_to_bin[feature].get(threshold)) is None:
                return None
            else:
                paths[2 * node_id] = (*paths[node_id], (feature, split_bin, True))
                paths[2 * node_id + 1] = (*paths[node_id], (feature, split_bin, False))
    return values


def _with_sibling_histograms(
    requests: Sequence[tuple], histograms: np.ndarray
) -> Iterator[tuple[_CandidateNode, np.ndarray]]:
    for (node, sibling, parent_histogram), histogram in zip(
        requests, histograms, strict=True
    ):
        yield node, histogram
        if sibling:
            yield sibling, parent_histogram - histogram


def _find_best_splits(
    histograms: np.ndarray, sampled_features: np.ndarray, min_rows: int
) -> list[_Split]:
    """Find each node's best split among its `sampled_features`. Ties go to the first candidate."""
    node_idx = np.arange(len(sampled_features))
    cumulative = histograms.view(complex)[
        node_idx[:, None], sampled_features, :, 0
    ].cumsum(axis=2)
    n_left = cumulative.real.reshape(len(node_idx), -1)
    left_sum = cumulative.imag.reshape(len(node_idx), -1)
    n, total = n_left[:, -1], left_sum[:, -1]
    gains = _gains(n_left.copy(), left_sum, n[:, None], total[:, None], min_rows)
    best = node_idx, gains.argmax(axis=1)
    feature_idx, split_bin = divmod(best[1], cumulative.shape[2])
    fields = (
        n,
        total,
        sampled_features[node_idx, feature_idx],
        split_bin,
        gains[best],
        n_left[best],
        left_sum[best],
    )
    return [*map(_Split, *(field.tolist() for field in fields))]


def _gains(
    n_left: np.ndarray,
    on_left: np.ndarray,
    n: np.ndarray,
    total: np.ndarray,
    min_rows: int,
) -> np.ndarray:
    """Compute each split's squared error reduction, or 0 if a child has fewer than `min_rows` rows."""
    n_right = n - n_left
    gains = np.zeros(n_left.shape)
    is_valid = np.minimum(n_left, n_right) >= min_rows
    scaled_mean_diff = n * on_left - total * n_left
    return np.divide(
        scaled_mean_diff**2, n * n_left * n_right, out=gains, where=is_valid
    )
