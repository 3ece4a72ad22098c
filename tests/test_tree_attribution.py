import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.layout import Layout
from shelfcast.models.batch_scoring import VectorizedForest
from shelfcast.models.boosted import BoostedTrees
from shelfcast.models.boosting import TreeSettings
from shelfcast.models.tree_nodes import Node

ROW_LAYOUT = Layout((), "id", "y")
FEATURES = ["a", "b", "unused"]

# A tree that splits twice on one feature and has leaves at three depths, plus a single-leaf tree.
UNBALANCED_TREES = [
    [
        Node(1, 0, 0.5, 8, 1.0, None),
        Node(2, None, None, 4, None, 0.0),
        Node(3, 1, 0.5, 4, 1.0, None),
        Node(6, 0, 1.5, 2, 1.0, None),
        Node(7, None, None, 2, None, 12.0),
        Node(12, None, None, 1, None, 2.0),
        Node(13, None, None, 1, None, 6.0),
    ],
    [Node(1, None, None, 8, None, 0.25)],
]


@pytest.fixture(scope="module")
def rows(spark):
    """Training data whose target is 0 if `a` is 0, otherwise 8 if `b` is 0 and 12 if `b` is 1."""
    features_df = spark.range(800).selectExpr(
        "id", "id % 2 AS a", "id div 2 % 2 AS b", "7d AS unused"
    )
    return features_df.withColumn("y", F.expr("double(a * (8 + 4 * b))"))


@pytest.fixture(scope="module")
def model(rows):
    exact_fit = TreeSettings(
        n_estimators=2, max_depth=2, learning_rate=1, subsample=1, colsample=1
    )
    return BoostedTrees(FEATURES, exact_fit).fit(rows, ROW_LAYOUT)


def test_partial_traversal_matches_full_scoring_with_swapped_features():
    original, swapped = np.random.default_rng(0).integers(0, 3, (2, 3, 203))
    masks = np.indices((2, 2, 2)).reshape(3, -1).T > 0
    forest = VectorizedForest(UNBALANCED_TREES)
    expected = [
        sum(forest.leaf_values(np.where(mask[:, None], swapped, original)))
        for mask in masks
    ]
    np.testing.assert_array_equal(
        forest.exchanged_sums(original, swapped, masks), expected
    )
