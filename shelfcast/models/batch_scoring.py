"""Tree-by-tree batch scoring for models that do not fit in the CPU cache.

Traversing such a model row by row causes a cache miss at almost every node. This module reads each
tree once per batch and represents the rows at a node as a bitset.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.models.tree_nodes import Tree


class _LevelwiseTree(NamedTuple):
    """A tree stored by level. `splits` holds each level's split node and split condition indices.

    `places` holds each leaf's path code: its root-to-leaf path as a binary number (0 = left,
    1 = right), padded with zeros to the depth of the tree.
    """

    splits: list[np.ndarray]
    places: np.ndarray
    values: np.ndarray


class _TraversalState(NamedTuple):
    """A batch at one tree level: a row bitset per node (`sides`) and a path code per row (`place`)."""

    sides: np.ndarray
    place: np.ndarray

    def below(self, split_nodes: np.ndarray, is_above: np.ndarray) -> _TraversalState:
        children = np.empty((2 * len(split_nodes), self.sides.shape[1]), np.uint8)
        left = self.sides.take(
            split_nodes, axis=0, out=children[: len(split_nodes)], mode="clip"
        )
        right = np.bitwise_and(left, is_above, out=children[len(split_nodes) :])
        left ^= right
        goes_right = np.unpackbits(np.bitwise_or.reduce(right), count=len(self.place))
        return _TraversalState(children, self.place + self.place + goes_right)


class VectorizedForest:
    """A tree ensemble that scores columnar batches, given as one array per feature."""

    def __init__(self, trees: Sequence[Tree]):
        internal_nodes = (
            node for tree in trees for node in tree if node.feature is not None
        )
        self._tests = sorted({node[1:3] for node in internal_nodes})
        condition_to_id = {
            condition: index for index, condition in enumerate(self._tests)
        }
        self._trees = [_to_levelwise_tree(tree, condition_to_id) for tree in trees]

    def leaf_values(self, values: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """For each tree, yield the value of the leaf that each row reaches."""
        for tree, states in self._ways(self._outcomes(values), len(values[0])):
            yield _index_by_leaf_position(tree, tree.values).take(states[-1].place)

    def leaf_positions(self, values: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """For each tree, yield each row's leaf index, with leaves ordered by ascending node number."""
        for tree, states in self._ways(self._outcomes(values), len(values[0])):
            yield _index_by_leaf_position(tree, np.arange(len(tree.places))).take(
                states[-1].place
            )

    def exchanged_sums(
        self,
        values: Sequence[np.ndarray],
        replacements: Sequence[np.ndarray],
        groups: np.ndarray,
    ) -> np.ndarray:
        """For each group, sum each row's leaf values with the group's features set to `replacements`.

        `groups` holds one boolean feature mask per group. A tree is re-traversed only for groups
        whose features it splits on, starting at the first level with such a split.
        """
        n_rows = len(values[0])
        n_conditions = len(self._tests)
        is_above = np.concatenate(
            [self._outcomes(values), self._outcomes(replacements)]
        )
        is_replaced = groups[:, [feature for feature, _ in self._tests]]
        outcome_ids = np.arange(n_conditions) + n_conditions * is_replaced
        total = np.zeros(n_rows)
        deltas = np.zeros((len(groups), n_rows))
        for tree, states in self._ways(is_above, n_rows):
            leaf_lookup = _index_by_leaf_position(tree, tree.values)
            path_codes = states[-1].place
            total += (base_scores := leaf_lookup.take(path_codes))
            is_pending = np.ones(len(groups), bool)
            for level, (_, level_conditions) in enumerate(tree.splits):
                for group in np.flatnonzero(
                    is_pending & is_replaced[:, level_conditions].any(axis=1)
                ):
                    is_pending[group], state = False, states[level]
                    for split_nodes, condition_ids in tree.splits[level:]:
                        state = state.below(
                            split_nodes,
                            is_above.take(outcome_ids[group][condition_ids], axis=0),
                        )
                    changed = (state.place != path_codes).nonzero()[0]
                    deltas[group][changed] += (
                        leaf_lookup.take(state.place[changed]) - base_scores[changed]
                    )
        return total + deltas

    def _outcomes(self, values: Sequence[np.ndarray]) -> np.ndarray:
        return np.array(
            [
                np.packbits(values[feature] > threshold)
                for feature, threshold in self._tests
            ]
        )

    def _ways(
        self, is_above: np.ndarray, n_rows: int
    ) -> Iterator[tuple[_LevelwiseTree, list[_TraversalState]]]:
        """Yield each tree with the traversal state of the batch at every level."""
        all_rows = np.full((1, (n_rows + 7) // 8), 255, np.uint8)
        for tree in self._trees:
            states = [
                _TraversalState(
                    all_rows,
                    np.zeros(n_rows, np.min_scalar_type(2 ** len(tree.splits) - 1)),
                )
            ]
            for split_nodes, condition_ids in tree.splits:
                states.append(
                    states[-1].below(split_nodes, is_above.take(condition_ids, axis=0))
                )
            yield tree, states


def make_batch_scorer(trees: Sequence[Tree]) -> Callable[..., Column]:
    """Build an Arrow UDF that takes all feature columns as doubles and sums each row's leaf values."""
    forest = VectorizedForest(trees)

    def sum_leaves(*features: pa.Array) -> pa.Array:
        values = [feature.to_numpy(zero_copy_only=False) for feature in features]
        total = np.zeros(len(values[0]))
        for tree_scores in forest.leaf_values(values):
            total += tree_scores
        return pa.array(total)

    return F.arrow_udf(sum_leaves, "double")


def _to_levelwise_tree(
    tree: Tree, condition_to_id: dict[tuple[int, float], int]
) -> _LevelwiseTree:
    splits, node_indices = [], {1: 0}
    internal_nodes = (node for node in tree if node.feature is not None)
    for _, (*nodes,) in groupby(internal_nodes, lambda node: node.number.bit_length()):
        splits.append(
            np.array(
                [
                    (node_indices[node.number], condition_to_id[node[1:3]])
                    for node in nodes
                ]
            ).T.copy()
        )
        child_ids = (
            2 * node.number + direction for direction in (0, 1) for node in nodes
        )
        node_indices = {node_id: index for index, node_id in enumerate(child_ids)}
    leaves = [node for node in tree if node.feature is None]
    depth = len(splits)
    padded_ids = np.array(
        [node.number << (depth + 1 - node.number.bit_length()) for node in leaves]
    )
    return _LevelwiseTree(
        splits, padded_ids - 2**depth, np.array([node.value for node in leaves])
    )


def _index_by_leaf_position(tree: _LevelwiseTree, leaf_data: np.ndarray) -> np.ndarray:
    lookup = np.empty(2 ** len(tree.splits), leaf_data.dtype)
    lookup[tree.places] = leaf_data
    return lookup
