"""Regression trees as plain lists of nodes, with conversion to and from MLlib.

MLlib trains the trees and scores rows, but its Python API does not expose the nodes. They are
serialized to and from the JVM as JSON, which avoids a Spark job. Nodes sent to the JVM use MLlib's
saved-model record format.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, SparkSession

JSON_MAPPER_CLASS = "com.fasterxml.jackson.databind.ObjectMapper"
REGRESSION_PACKAGE = "org.apache.spark.ml.regression"
TREE_READ_WRITE_CLASS = "org.apache.spark.ml.tree.DecisionTreeModelReadWrite"

# A per-row split gain below this threshold is only floating-point rounding error.
GAIN_TOLERANCE = 1e-10


class Node(NamedTuple):
    """A split node, or a leaf with a `value`. `n` is the number of sampled rows that reached it.

    The root is number 1. A row goes from node k to 2k if its value at index `feature` is at most
    `threshold`, and to 2k + 1 otherwise. `gain` is the split's reduction in the sum of squared
    errors.
    """

    number: int
    feature: int | None
    threshold: float | None
    n: int
    gain: float | None
    value: float | None


# Nodes sorted by ascending `number`.
Tree = list[Node]


def grow_trees(
    learner: RandomForestRegressor, rows: DataFrame, weight: float, min_gain: float
) -> list[Tree]:
    """Fit the learner's trees, scaling leaves by `weight` and pruning splits below `min_gain`."""
    spark = rows.sparkSession
    java_roots = [tree.rootNode() for tree in learner._fit_java(rows).trees()]
    root_dicts = json.loads(_create_json_mapper(spark).writeValueAsString(java_roots))
    return [_flatten_tree(root, weight, min_gain) for root in root_dicts]


class Scorer(JavaWrapper):
    """Wraps trees in an MLlib model that sums their leaf values for each row's `_features`."""

    def __init__(self, spark: SparkSession, trees: Sequence[Tree], n_features: int):
        tree_model_class = getattr(
            spark._jvm, f"{REGRESSION_PACKAGE}.DecisionTreeRegressionModel"
        )
        node_data_class = getattr(
            spark._jvm, f"{TREE_READ_WRITE_CLASS}$NodeData"
        )._java_lang_class
        parse_nodes = (
            _create_json_mapper(spark).readerForArrayOf(node_data_class).readValue
        )
        build_tree = getattr(spark._jvm, TREE_READ_WRITE_CLASS).buildTreeFromNodes
        roots = (
            build_tree(parse_nodes(json.dumps(_tree_to_records(tree))), "variance")
            for tree in trees
        )
        tree_models = [tree_model_class("tree", root, n_features) for root in roots]
        model = getattr(spark._jvm, f"{REGRESSION_PACKAGE}.GBTRegressionModel")(
            "boosted_trees",
            self._new_java_array(tree_models, tree_model_class),
            self._new_java_array([1.0] * len(trees), spark._jvm.double),
            n_features,
        )
        super().__init__(model.setFeaturesCol("_features"))

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the sum of the trees' outputs as a `prediction` column."""
        return self._call_java("transform", rows)

    def errors(self, rows: DataFrame, loss: str) -> list[float]:
        """Return the mean 'squared' or 'absolute' error against `label` after each tree."""
        return list(self._call_java("evaluateEachIteration", rows, loss))


@lru_cache(maxsize=1)
def _create_json_mapper(spark: SparkSession):
    return getattr(spark._jvm, JSON_MAPPER_CLASS)().findAndRegisterModules()


def _flatten_tree(root: dict, weight: float, min_gain: float) -> Tree:
    tree, queue = [], deque([(1, root)])
    while queue:
        number, node = queue.popleft()
        n = node["impurityStats"]["rawCount"]
        split = node.get("split")
        if split and (gain := n * node["gain"]) >= min_gain:
            tree.append(
                Node(number, split["featureIndex"], split["threshold"], n, gain, None)
            )
            queue += (2 * number, node["leftChild"]), (
                2 * number + 1,
                node["rightChild"],
            )
        else:
            tree.append(Node(number, None, None, n, None, weight * node["prediction"]))
    return tree


def _tree_to_records(tree: Tree) -> list[dict]:
    positions = {node.number: position for position, node in enumerate(tree)}
    records = []
    for position, node in enumerate(tree):
        record = {"id": position, "impurityStats": (0, 0, 0), "leftChild": -1}
        if node.feature is None:
            record["prediction"] = node.value
        else:
            record["leftChild"] = positions[2 * node.number]
            record["rightChild"] = positions[2 * node.number + 1]
            record["split"] = {
                "featureIndex": node.feature,
                "leftCategoriesOrThreshold": [node.threshold],
                "numCategories": -1,
            }
        records.append(record)
    return records
