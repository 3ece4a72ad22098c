"""Tests for training trees on binned row blocks, with the large-input path forced on small data."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.models import binned_rows, binned_trees, boosted, boosting
from shelfcast.models.binned_rows import FeatureBins, compute_quantization_step
from shelfcast.models.boosted import BoostedTrees
from shelfcast.models.tree_nodes import Node
from shelfcast.operators.evaluation import score
from tests.support import (
    assert_rows,
    collect_column,
    get_executed_plan,
    predict_exported_trees,
)
from tests.test_boosted_trees import (
    FEATURES,
    ROW_LAYOUT,
    TINY_SETTINGS,
    reference_tree_predictions,
    make_synthetic_data,
)

STAGED_SETTINGS = replace(
    TINY_SETTINGS, n_estimators=8, max_depth=2, learning_rate=0.25, colsample=0.75
)


@pytest.fixture(autouse=True)
def in_small_blocks(monkeypatch):
    monkeypatch.setattr(boosting, "BINNED_FROM_ROWS", 1)
    monkeypatch.setattr(binned_rows, "BLOCK_ROWS", 1000)
    monkeypatch.delattr(boosting, "grow_trees")


@pytest.fixture(scope="module")
def train(spark):
    return spark.createDataFrame(make_synthetic_data(3000, 1))


@pytest.mark.parametrize("limits", [{}, {"min_child_weight": 500}, {"gamma": 200}])
def test_trees_and_importance_match_brute_force_search(spark, limits):
    rng = np.random.default_rng(0)
    x = rng.integers(0, 8, (4, 3000))
    y = x[0] * (x[1] > 3) + rng.normal(size=3000)
    settings = replace(
        TINY_SETTINGS, n_estimators=5, learning_rate=0.3, subsample=1, **limits
    )
    expected = np.full(len(y), y.mean())
    gains = np.zeros(4)
    for n_trees in (3, 2):
        residuals = y - expected
        for _ in range(n_trees):
            expected += 0.3 * reference_tree_predictions(
                x, residuals, settings, settings.max_depth, gains
            )
    df = spark.createDataFrame(
        pd.DataFrame(x.T, columns=FEATURES).assign(id=range(len(y)), y=y)
    )
    model = BoostedTrees(FEATURES, settings).fit(df, ROW_LAYOUT)
    np.testing.assert_allclose(
        collect_column(model.predict(df), "prediction", "id"), expected, atol=1e-9
    )
    expected_importance = zip(FEATURES, (gains / gains.sum()).tolist(), strict=True)
    assert_rows(model.importance(spark).drop("rank"), list(expected_importance))


def test_histograms_use_per_node_samples_regardless_of_partitioning(train):
    df = boosting.prepare_training_data(train, None, ROW_LAYOUT, FEATURES).rows
    bins = FeatureBins.of(df, 3000, 300, 0)
    blocks_df = bins.pack(df, 3000, 1, 0).checkpoint()
    paths = [(), ((0, 270, True),), ((0, 270, True), (1, 99, False)), ((2, 5, False),)]
    nodes = [
        (path, sample_start) for path in paths for sample_start in (0.125, 0.5, 0.875)
    ][:-2]
    expected = np.zeros((len(nodes), 4, 300, 2))
    for _, binned_features, residuals in bins._unpack(blocks_df.toArrow().to_batches()):
        for histogram, (path, sample_start) in zip(expected, nodes, strict=True):
            mask = np.roll(np.arange(1000) < 750, int(1000 * sample_start))
            for feature, split_bin, is_left in path:
                mask &= (binned_features[feature] <= split_bin) == is_left
            for totals, values in zip(histogram, binned_features[:, mask], strict=True):
                totals[:, 0] += np.bincount(values, minlength=300)
                totals[:, 1] += np.bincount(values, residuals[mask], 300)
    quantization_step = compute_quantization_step(blocks_df)
    actual = bins.histograms(blocks_df, nodes, 0.75, quantization_step)
    np.testing.assert_allclose(actual, expected, atol=1e-6)
    assert actual[0, 0, :, 0].sum() == 2250
    assert (
        bins.histograms(blocks_df.coalesce(2), nodes, 0.75, quantization_step) == actual
    ).all()


def test_multiple_passes_per_level_match_single_pass(train, monkeypatch):
    settings = replace(STAGED_SETTINGS, n_estimators=2, max_depth=3, colsample=1)
    single_pass_trees = (
        BoostedTrees(FEATURES, settings).fit(train, ROW_LAYOUT).ensemble.trees
    )
    monkeypatch.setattr(binned_trees, "PASS_BYTES", 3 * 16 * 4 * 32)
    assert (
        BoostedTrees(FEATURES, settings).fit(train, ROW_LAYOUT).ensemble.trees
        == single_pass_trees
    )
    assert (
        single_pass_trees[0] != single_pass_trees[1]
        and abs(single_pass_trees[0][0].n - 2400) <= 3
    )


def test_resuming_and_validation_do_not_change_trees(spark, train):
    validation_df = spark.createDataFrame(make_synthetic_data(500, 2))
    validated_model = BoostedTrees(FEATURES, STAGED_SETTINGS).fit(
        train, ROW_LAYOUT, validation_df
    )
    partial_model = BoostedTrees(FEATURES, replace(STAGED_SETTINGS, n_estimators=5))
    resumed_model = partial_model.fit(train.repartition(3), ROW_LAYOUT).extend(
        train, ROW_LAYOUT, 8
    )
    assert resumed_model.ensemble.trees == validated_model.ensemble.trees
    rmse = score(validated_model.predict(validation_df), "y").first().rmse
    assert validated_model.stopping.best_rmse == pytest.approx(rmse) and rmse < 1.5


def test_extend_fits_residuals_of_existing_trees_on_new_data(spark, train):
    settings = replace(
        TINY_SETTINGS, n_estimators=1, max_depth=2, learning_rate=1, subsample=1
    )
    new_df = spark.createDataFrame(make_synthetic_data(500, 3)).withColumn(
        "y", F.col("y") + 2
    )
    model = (
        BoostedTrees(FEATURES, settings)
        .fit(train, ROW_LAYOUT)
        .extend(new_df, ROW_LAYOUT, 2)
    )
    mean_residual = (
        model.predict(new_df).agg(F.avg(F.col("y") - F.col("prediction"))).first()[0]
    )
    assert mean_residual == pytest.approx(0, abs=1e-9)


def test_constant_and_infinite_targets(train):
    model = BoostedTrees(FEATURES, STAGED_SETTINGS).fit(
        train.withColumn("y", F.lit(2.0)), ROW_LAYOUT
    )
    assert {(len(tree), tree[0].value) for tree in model.ensemble.trees} == {(1, 0)}
    with pytest.raises(ValueError, match="infinite"):
        model.fit(
            train.withColumn("y", F.expr("if(id = 7, double('inf'), y)")), ROW_LAYOUT
        )


def test_large_model_batch_scoring_matches_row_wise_scoring(train, monkeypatch):
    settings = replace(STAGED_SETTINGS, n_estimators=3, max_depth=10, gamma=0.5)
    model = BoostedTrees(FEATURES, settings).fit(train, ROW_LAYOUT)
    root = model.ensemble.trees[0][0]
    model.ensemble.trees.append([Node(1, None, None, 1, None, 0.5)])
    edge_case_col = F.when(F.col("id") == 1, root.threshold).when(
        F.col("id") > 1, F.col("strong")
    )
    df = train.withColumn(FEATURES[root.feature], edge_case_col)
    row_predictions = collect_column(model.predict(df), "prediction", "id")
    monkeypatch.setattr(boosted, "MAX_NODES_BY_ROW", 0)
    batch_predictions = collect_column(model.predict(df), "prediction", "id")
    assert "ArrowEvalPython" in get_executed_plan(model.predict(df))
    assert batch_predictions[0] is None and batch_predictions[1:] == pytest.approx(
        row_predictions[1:], abs=1e-12
    )


def test_blocks_are_cached_per_stage_and_then_unpersisted(train, monkeypatch):
    stages = []

    def spy_grow_stage(blocks_df, *args):
        stages.append((blocks_df, get_executed_plan(blocks_df.select("block"))))
        return binned_trees.grow_stage(blocks_df, *args)

    monkeypatch.setattr(boosting, "grow_stage", spy_grow_stage)
    BoostedTrees(FEATURES, STAGED_SETTINGS).fit(train, ROW_LAYOUT)
    assert ["InMemoryTableScan" in plan for _, plan in stages] == [True, True]
    assert not any(blocks_df.storageLevel.useMemory for blocks_df, _ in stages)


def test_small_histograms_skip_shuffle_and_match_shuffled_aggregation(
    spark, train, monkeypatch
):
    training_df = boosting.prepare_training_data(train, None, ROW_LAYOUT, FEATURES).rows
    bins = FeatureBins.of(training_df, 3000, 32, 0)
    blocks_df = bins.pack(training_df, 3000, 1, 0).repartition(3).checkpoint()
    nodes = [
        (((0, split_bin, True), (1, 29, is_left)), 0.5)
        for split_bin in range(20)
        for is_left in (0, 1)
    ]
    quantization_step = compute_quantization_step(blocks_df)
    collected_dfs = []
    to_arrow = type(blocks_df).toArrow
    monkeypatch.setattr(
        type(blocks_df), "toArrow", lambda df: collected_dfs.append(df) or to_arrow(df)
    )
    expected = bins.histograms(blocks_df, nodes, 0.75, quantization_step)
    monkeypatch.setattr(binned_rows, "MAX_FETCHED_BYTES", 0)
    np.testing.assert_array_equal(
        bins.histograms(blocks_df, nodes, 0.75, quantization_step), expected
    )
    assert ["Exchange" in get_executed_plan(df) for df in collected_dfs] == [
        False,
        True,
    ]
    n_bytes = collected_dfs[1].agg(F.sum(F.length("totals"))).first()[0]
    assert n_bytes == 16 * np.count_nonzero(expected[..., 0]) < expected.nbytes


def test_batched_node_splits_match_individual_splits(train, monkeypatch):
    settings = replace(STAGED_SETTINGS, n_estimators=4, max_depth=4)
    batch_sizes = []
    original_gains = binned_trees._gains
    monkeypatch.setattr(
        binned_trees,
        "_gains",
        lambda *args: batch_sizes.append(len(args[0])) or original_gains(*args),
    )
    batched_trees = (
        BoostedTrees(FEATURES, settings).fit(train, ROW_LAYOUT).ensemble.trees
    )
    assert batch_sizes == [4, 8, 16, 16, 16]
    monkeypatch.setattr(binned_trees, "NODES_AT_ONCE", 1)
    assert (
        BoostedTrees(FEATURES, settings).fit(train, ROW_LAYOUT).ensemble.trees
        == batched_trees
    )


def test_validation_curve_is_computed_from_cached_blocks(spark, train, monkeypatch):
    settings = replace(STAGED_SETTINGS, n_estimators=11, trees_per_stage=2)
    validation_pdf = make_synthetic_data(1500, 2)
    validation_pdf.loc[0, "strong"] = np.inf
    checkpointed_dfs = []
    checkpoint = boosting.checkpoint
    monkeypatch.setattr(
        boosting, "checkpoint", lambda df: checkpointed_dfs.append(df) or checkpoint(df)
    )
    monkeypatch.delattr(boosting, "Scorer")
    model = BoostedTrees(FEATURES, settings).fit(
        train, ROW_LAYOUT, spark.createDataFrame(validation_pdf)
    )
    trees_pdf = model.export(spark).toArrow().to_pandas()
    errors = [
        predict_exported_trees(trees_pdf[:n], validation_pdf) - validation_pdf["y"]
        for n in range(1, 12)
    ]
    expected = np.sqrt(np.square(errors).mean(axis=1))
    np.testing.assert_allclose(model.stopping.validation_curve, expected, rtol=1e-12)
    assert sum("bins" in df.columns for df in checkpointed_dfs) == 4
