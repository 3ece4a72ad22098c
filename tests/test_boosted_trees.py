from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.errors import NotFittedError
from shelfcast.layout import Layout
from shelfcast.models import boosted, boosting
from shelfcast.models.boosted import SEARCH_SPACE, BoostedTrees
from shelfcast.models.boosting import Booster, TreeSettings
from shelfcast.models.search import sample_trials, select_best_settings
from shelfcast.operators.backtest import backtest
from shelfcast.operators.evaluation import score
from shelfcast.operators.features import add_calendar, add_features
from shelfcast.operators.folds import WalkForward
from tests.support import (
    SERIES_LAYOUT,
    assert_rows,
    collect_column,
    get_executed_plan,
    make_series_df,
    predict_exported_trees,
)

ROW_LAYOUT = Layout((), "id", "y")
FEATURES = ["strong", "weak", "noise", "constant"]
FAST_SETTINGS = TreeSettings(
    n_estimators=120, max_depth=3, learning_rate=0.05, trees_per_stage=10
)
TINY_SETTINGS = TreeSettings(
    n_estimators=4, max_depth=3, learning_rate=0.8, colsample=1
)


def make_synthetic_data(n_rows, seed):
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(rng.random((n_rows, 3)), columns=FEATURES[:3]).assign(
        constant=1.0
    )
    signal = 10 * pdf["strong"] + 3 * (pdf["weak"] > 0.5) * pdf["strong"]
    return pdf.assign(id=np.arange(n_rows), y=signal + rng.normal(0, 0.5, n_rows))


def reference_tree_predictions(x, residuals, settings, depth, gains):
    """Fit a tree by exhaustive split search and return each row's leaf value.

    Accumulates the split gain of each feature into `gains` in place.
    """

    def compute_gain(left_mask):
        children = (residuals[left_mask], residuals[~left_mask])
        return residuals.var() * len(residuals) - sum(
            child.var() * len(child) for child in children
        )

    splits = [
        (i, values <= threshold)
        for i, values in enumerate(x)
        for threshold in np.unique(values)
    ]
    min_rows = settings.min_child_weight
    splits = [
        (i, left_mask)
        for i, left_mask in splits
        if min_rows <= left_mask.sum() <= len(left_mask) - min_rows
    ]
    values = np.full(len(residuals), residuals.mean())
    if depth and splits:
        feature, best_mask = max(splits, key=lambda split: compute_gain(split[1]))
        if compute_gain(best_mask) >= settings.gamma:
            gains[feature] += compute_gain(best_mask)
            for child_mask in (best_mask, ~best_mask):
                child_data = x[:, child_mask], residuals[child_mask]
                values[child_mask] = reference_tree_predictions(
                    *child_data, settings, depth - 1, gains
                )
    return values


@pytest.mark.parametrize(
    ("limits", "stages"),
    [
        ({"trees_per_stage": 1}, [1, 1, 1]),
        ({}, [3, 3, 2]),
        ({"min_child_weight": 4000}, [3, 3, 2]),
        ({"gamma": 1500}, [3, 3, 2]),
    ],
)
def test_trees_and_importance_match_brute_force_search_over_all_rows(
    spark, limits, stages
):
    rng = np.random.default_rng(0)
    x = rng.integers(0, 8, (4, 25_000))
    y = x[0] * (x[1] > 3) + rng.normal(size=25_000)
    settings = replace(
        TINY_SETTINGS,
        n_estimators=sum(stages),
        learning_rate=0.3,
        subsample=1,
        **limits,
    )
    expected = np.full(len(y), y.mean())
    gains = np.zeros(4)
    for n_trees in stages:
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


def test_gamma_applies_to_total_gain_of_small_nodes(spark):
    df = spark.range(1000).selectExpr(
        "id",
        "int(id < 20) AS rare",
        "id % 2 AS odd",
        "if(id < 20, 50 + id % 2 * 0.4d, 0) AS y",
    )
    settings = replace(TINY_SETTINGS, n_estimators=1, learning_rate=1, subsample=1)
    for gamma, expected in [(0.79, [50, 50.4]), (0.81, [50.2, 50.2])]:
        model = BoostedTrees(["rare", "odd"], replace(settings, gamma=gamma)).fit(
            df, ROW_LAYOUT
        )
        assert collect_column(
            model.predict(df.where("id < 2")), "prediction"
        ) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("n_rows", "step", "limits", "expected"),
    [
        (511, 10, {"min_child_weight": 200}, [0, 10]),
        (512, 10, {"min_child_weight": 200}, [0, 10]),
        (2048, 10, {"min_child_weight": 200}, [0, 10]),
        (398, 10, {"min_child_weight": 200}, [5, 5]),
        (2048, 0.2, {"gamma": 5}, [0, 0.2]),
        (2048, 0.2, {"gamma": 20.4}, [0, 0.2]),
        (2048, 0.2, {"gamma": 20.5}, [0.1, 0.1]),
    ],
)
def test_split_constraints_are_consistent_across_dataset_sizes(
    spark, n_rows, step, limits, expected
):
    df = spark.range(n_rows).selectExpr(
        "id", "id % 2 AS x", f"double(id % 2 * {step}) AS y"
    )
    settings = TreeSettings(
        n_estimators=2, max_depth=1, learning_rate=1, subsample=1, **limits
    )
    predictions_df = (
        BoostedTrees(["x"], settings).fit(df, ROW_LAYOUT).predict(df.where("id < 2"))
    )
    assert collect_column(predictions_df, "prediction", "id") == pytest.approx(expected)


@pytest.fixture(scope="module")
def train(spark):
    return spark.createDataFrame(make_synthetic_data(6000, 1))


@pytest.fixture(scope="module")
def held_out(spark):
    return spark.createDataFrame(make_synthetic_data(1000, 2))


@pytest.fixture(scope="module")
def model(train):
    return BoostedTrees(FEATURES, FAST_SETTINGS).fit(train, ROW_LAYOUT)


def test_learns_synthetic_signal_and_predicts_without_python_udfs(model, held_out):
    assert len(model.ensemble.trees) == FAST_SETTINGS.n_estimators
    assert score(model.predict(held_out), "y").first().rmse < 0.65
    assert "Python" not in get_executed_plan(model.predict(held_out))


def test_model_is_unchanged_by_row_order_and_save_load(model, train, held_out, output):
    shuffled_df = train.repartition(5).sortWithinPartitions("noise")
    BoostedTrees(FEATURES, FAST_SETTINGS).fit(shuffled_df, ROW_LAYOUT).save(
        output.table("m")
    )
    loaded_model = BoostedTrees.load(output.table("m"))
    assert (loaded_model.features, loaded_model.settings) == (FEATURES, FAST_SETTINGS)
    expected = collect_column(model.predict(held_out), "prediction", "id")
    assert (
        collect_column(
            loaded_model.predict(held_out.repartition(3)), "prediction", "id"
        )
        == expected
    )


def test_feature_importance_is_ranked_and_normalized(spark, model):
    ranked_rows = model.importance(spark).orderBy("rank").collect()
    assert [row.feature for row in ranked_rows] == FEATURES
    assert sum(row.importance for row in ranked_rows) == pytest.approx(1)
    assert ranked_rows[-1].importance == 0


def test_constant_target_produces_no_splits(spark, train):
    model = BoostedTrees(FEATURES, TINY_SETTINGS).fit(
        train.withColumn("y", F.lit(0.1)), ROW_LAYOUT
    )
    assert collect_column(model.importance(spark), "importance") == [0] * 4
    null_feature_df = train.where("id < 2").withColumn(
        "weak", F.when(F.col("id") == 0, 0.5)
    )
    assert collect_column(model.predict(null_feature_df), "prediction", "id") == [
        pytest.approx(0.1),
        None,
    ]


def test_exported_trees_reproduce_model_predictions(spark, model, held_out):
    trees_pdf = model.export(spark).toArrow().to_pandas()
    assert list(trees_pdf["tree"]) == list(range(FAST_SETTINGS.n_estimators))
    predictions_pdf = model.predict(held_out).toArrow().to_pandas()
    np.testing.assert_allclose(
        predict_exported_trees(trees_pdf, predictions_pdf),
        predictions_pdf["prediction"],
        atol=1e-9,
    )
    sample_fractions = trees_pdf["n"].str[0] / 6000
    assert (
        sample_fractions.between(0.77, 0.83).all() and sample_fractions.nunique() > 20
    )


def test_default_fit_runs_bounded_number_of_spark_jobs(spark, train):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "default-fit")
    model = BoostedTrees(FEATURES).fit(train.where("id < 200"), ROW_LAYOUT)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(model.ensemble.trees) == 1000
    assert 120 <= len(sc.statusTracker().getJobIdsForGroup("default-fit")) <= 250


@pytest.fixture
def grown(monkeypatch):
    """Record the number of trees in each forest trained by MLlib."""
    forest_sizes, grow_trees = [], boosting.grow_trees

    def spy_grow_trees(forest, *args):
        forest_sizes.append(forest.getNumTrees())
        return grow_trees(forest, *args)

    monkeypatch.setattr(boosting, "grow_trees", spy_grow_trees)
    return forest_sizes


def test_resuming_saved_model_matches_uninterrupted_fit(model, train, output, grown):
    BoostedTrees(FEATURES, replace(FAST_SETTINGS, n_estimators=25)).fit(
        train, ROW_LAYOUT
    ).save(output.table("m"))
    resumed_model = BoostedTrees.load(output.table("m")).extend(train, ROW_LAYOUT, 40)
    assert resumed_model.ensemble.trees == model.ensemble.trees[:40]
    assert grown == [10, 10, 5, 10, 10] and resumed_model.settings.n_estimators == 40
    with pytest.raises(ValueError, match="already has 40"):
        resumed_model.extend(train, ROW_LAYOUT, 39)


def test_resuming_checkpoints_residuals_once_for_all_previous_stages(
    model, train, monkeypatch
):
    training_data = boosting.prepare_training_data(train, None, ROW_LAYOUT, FEATURES)
    checkpointed_dfs = []
    monkeypatch.setattr(
        boosting, "checkpoint", lambda df: checkpointed_dfs.append(df) or df
    )
    resumed_booster = Booster(
        training_data, FAST_SETTINGS, model.ensemble.base, model.ensemble.trees[:110]
    )
    resumed_booster.grow_to(120)
    assert len(checkpointed_dfs) == 1 and resumed_booster.trees == model.ensemble.trees


def test_forest_count_for_deep_stages_is_capped_by_partition_count():
    deep_settings = TreeSettings(max_depth=10)
    assert [deep_settings.n_forests(n_partitions) for n_partitions in (1, 3, 1000)] == [
        1,
        3,
        4,
    ]
    assert (
        TreeSettings().n_forests(1000)
        == replace(deep_settings, trees_per_stage=1).n_forests(1000)
        == 1
    )


def test_parallel_forests_train_on_all_rows_and_resume_deterministically(
    train, monkeypatch, grown
):
    monkeypatch.setattr(boosting, "SMALL_PARTITION_ROWS", 1200)
    monkeypatch.setattr(boosting, "FOREST_LEAVES", 25)
    training_data = boosting.prepare_training_data(train, None, ROW_LAYOUT, FEATURES)
    coalesced_df = training_data.merged(3)
    assert (training_data.n_partitions, coalesced_df.rdd.getNumPartitions()) == (5, 2)
    assert coalesced_df.collect() == training_data.rows.collect()

    fresh_booster, resumed_booster = (
        Booster(training_data, replace(FAST_SETTINGS, subsample=1)) for _ in range(2)
    )
    fresh_booster.grow_to(15)
    assert sorted(grown) == [1, 2, 4, 4, 4] and {
        tree[0].n for tree in fresh_booster.trees
    } == {6000}
    grown.clear()
    for n_trees in (6, 15):
        resumed_booster.grow_to(n_trees)
    assert resumed_booster.trees == fresh_booster.trees and sum(grown) == 17


def test_extend_keeps_only_trees_that_reduce_validation_error(
    model, train, held_out, output, grown
):
    model.save(output.table("m"))
    drifted_train_df, drifted_validation_df = (
        df.withColumn("y", F.col("y") + 2) for df in (train, held_out)
    )
    unchanged_model = BoostedTrees.load(output.table("m")).extend(
        drifted_train_df, ROW_LAYOUT, 150, held_out, patience=4
    )
    assert unchanged_model.ensemble.trees == model.ensemble.trees and grown == [4]
    assert (
        unchanged_model.stopping.best_round,
        unchanged_model.stopping.rounds_run,
    ) == (120, 124)
    baseline_rmse = score(model.predict(held_out), "y").first().rmse
    assert unchanged_model.stopping.best_rmse == pytest.approx(baseline_rmse)

    adapted_model = unchanged_model.extend(
        drifted_train_df, ROW_LAYOUT, 150, drifted_validation_df, patience=10
    )
    assert adapted_model.ensemble.trees[:120] == model.ensemble.trees
    assert (
        adapted_model.stopping.best_round == 150
        and len(adapted_model.stopping.validation_curve) == 30
    )
    adapted_rmse = score(adapted_model.predict(drifted_validation_df), "y").first().rmse
    assert (
        adapted_model.stopping.best_rmse == pytest.approx(adapted_rmse)
        and adapted_rmse < 0.7
    )


@pytest.mark.parametrize(
    ("curve", "best", "forests"),
    [
        ([3, 2, 2, 2, 1], 2, [3, 1]),
        ([3, 2, 2, 1, 1], 4, [3, 1, 1]),
        ([1, 1, 1, 0, 0], 1, [3]),
    ],
)
def test_early_stopping_respects_patience(
    train, monkeypatch, grown, curve, best, forests
):
    monkeypatch.setattr(
        Booster, "stage_errors", lambda booster, loss: curve[: len(booster.trees)]
    )
    model = BoostedTrees(FEATURES, replace(FAST_SETTINGS, n_estimators=5))
    df = train.where("id < 9")
    stopping = model.fit(df, ROW_LAYOUT, df, patience=2).stopping
    assert (stopping.best_round, stopping.rounds_run, grown) == (
        best,
        sum(forests),
        forests,
    )


def test_early_stopping_keeps_best_round_and_trains_no_extra_trees(
    train, held_out, output, grown
):
    reference_model = BoostedTrees(
        FEATURES, replace(FAST_SETTINGS, n_estimators=20)
    ).fit(train, ROW_LAYOUT)
    validation_df = reference_model.predict(held_out).withColumn(
        "y", F.col("prediction")
    )
    grown.clear()
    stopped_model = BoostedTrees(FEATURES, FAST_SETTINGS).fit(
        train, ROW_LAYOUT, validation_df, patience=14
    )
    stopping = stopped_model.stopping
    assert (stopping.best_round, stopping.rounds_run, grown) == (
        20,
        34,
        [10, 10, 10, 4],
    )
    assert stopping.best_rmse == min(stopping.validation_curve) == pytest.approx(0)
    stopped_model.save(output.table("m"))
    assert (
        BoostedTrees.load(output.table("m")).ensemble.trees
        == reference_model.ensemble.trees
    )

    trees_pdf, validation_pdf = (
        df.toArrow().to_pandas() for df in (output.read("m"), validation_df)
    )
    for n_trees in (1, 7, 13):
        errors = (
            predict_exported_trees(
                trees_pdf[trees_pdf["tree"] < n_trees], validation_pdf
            )
            - validation_pdf["y"]
        )
        assert stopping.validation_curve[n_trees - 1] == pytest.approx(
            np.sqrt((errors**2).mean())
        )


@pytest.mark.parametrize("trials_per_fit", [1, 3])
def test_sampled_trials_cover_search_space(trials_per_fit):
    trials_pdf = pd.DataFrame(
        sample_trials(SEARCH_SPACE, 30, group_size=trials_per_fit)
    )
    bounds = np.geomspace(100, 2000, 31).round()
    assert (
        trials_pdf["n_estimators"].sort_values().between(bounds[:-1], bounds[1:]).all()
    )
    assert sorted(trials_pdf["max_depth"]) == sorted(3 * [*range(3, 13)])
    assert sorted(trials_pdf["min_child_weight"]) == sorted(3 * [*range(1, 11)])
    deciles = np.digitize(trials_pdf["learning_rate"], np.geomspace(0.001, 0.1, 11))
    assert (
        sorted(deciles) == sorted(3 * [*range(1, 11)])
        and not trials_pdf.duplicated().any()
    )
    assert (
        len(trials_pdf.drop(columns="n_estimators").drop_duplicates())
        == 30 / trials_per_fit
    )


def test_trial_score_matches_refit_with_same_settings(train, held_out, monkeypatch):
    monkeypatch.setitem(
        SEARCH_SPACE, "n_estimators", lambda quantile: 1 + 3 * int(4 * quantile)
    )
    monkeypatch.setitem(SEARCH_SPACE, "max_depth", lambda quantile: 2)
    settings = TreeSettings(trees_per_stage=4)
    trials_df = BoostedTrees(FEATURES, settings).tune(
        train, held_out, ROW_LAYOUT, 4, trials_per_fit=2
    )
    row_counts_df = trials_df.select("trial", "n_train", "n_validation")
    assert_rows(row_counts_df, [(n, 6000, 1000) for n in range(4)])
    for mae, params in trials_df.select("mae", F.struct(*SEARCH_SPACE)).collect():
        refitted_model = BoostedTrees(
            FEATURES, replace(settings, **params.asDict())
        ).fit(train, ROW_LAYOUT)
        assert score(
            refitted_model.predict(held_out), "y"
        ).first().mae == pytest.approx(mae, 1e-12)
    assert (
        select_best_settings(trials_df, SEARCH_SPACE).first()
        == trials_df.sort("mae").select(*SEARCH_SPACE).first()
    )


def test_interrupted_search_reruns_only_unfinished_fits(
    train, held_out, output, monkeypatch
):
    monkeypatch.setitem(
        SEARCH_SPACE, "n_estimators", lambda quantile: 1 + int(3 * quantile)
    )
    monkeypatch.setitem(SEARCH_SPACE, "max_depth", lambda quantile: 2)
    errors_by_size = boosted._errors_by_size
    started_sizes = []
    failing_sizes = {2}

    def flaky_errors_by_size(training_data, trial_settings):
        started_sizes.append(trial_settings[-1].n_estimators)
        if trial_settings[-1].n_estimators in failing_sizes:
            raise InterruptedError
        return errors_by_size(training_data, trial_settings)

    def run_search(validation_df, journal):
        started_sizes.clear()
        return (
            BoostedTrees(FEATURES)
            .tune(train, validation_df, ROW_LAYOUT, 3, 1, journal)
            .collect()
        )

    monkeypatch.setattr(boosted, "_errors_by_size", flaky_errors_by_size)
    journal = output.table("journal")
    with pytest.raises(InterruptedError):
        run_search(held_out, journal)
    failing_sizes.clear()
    resumed_trials = run_search(held_out, journal)
    assert started_sizes == [2] and resumed_trials == run_search(held_out, None)
    run_search(held_out.withColumn("weak", F.expr("if(id = 7, 0, weak)")), journal)
    assert sorted(started_sizes) == [1, 2, 3]


def test_failed_pooled_fold_does_not_affect_other_folds(spark):
    df = add_calendar(
        make_series_df(spark, a=[None, None, 4, 4, 4, 4], b=[None] * 5), "date"
    )
    split_df = WalkForward(2, 2, 1, 2).split_shared(df, "date")
    result = backtest(
        split_df, SERIES_LAYOUT, BoostedTrees(["day_of_week"], TINY_SETTINGS)
    )
    assert_rows(result.failures.select("sku", "fold"), [("a", 0), ("b", 0)])
    assert_rows(result.predictions.select("fold", "prediction"), [(1, 4.0), (1, 4.0)])


def test_model_retains_last_fit_after_backtest(spark):
    df = add_calendar(make_series_df(spark, a=[9, 1, 1, 1, 1, 1, 9] * 12), "date")
    model = BoostedTrees(["month", "is_weekend"], TINY_SETTINGS)
    result = backtest(
        WalkForward(2, 56, 14, 14).split(df, SERIES_LAYOUT), SERIES_LAYOUT, model
    )
    assert result.overall().first().mae < 0.05
    assert collect_column(
        model.importance(spark).where("importance > 0.99"), "feature"
    ) == ["is_weekend"]


def test_invalid_usage_raises(train, output):
    with pytest.raises(NotFittedError):
        BoostedTrees(FEATURES).predict(train)
    with pytest.raises(NotFittedError):
        BoostedTrees.load(output.table("absent"))
    with pytest.raises(ValueError, match="subsample"):
        TreeSettings(subsample=0)
    with pytest.raises(ValueError, match="no rows"):
        BoostedTrees(FEATURES).fit(train, ROW_LAYOUT, validation=train.where("id < 0"))
    with pytest.raises(ValueError, match="cannot honour"):
        TreeSettings(reg_lambda=1)
