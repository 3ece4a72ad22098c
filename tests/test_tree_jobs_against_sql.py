"""Tree model jobs match reference SQL queries run against the persisted model table."""

import numpy as np
import pytest

from shelfcast.models import boosting
from shelfcast.models.boosting import TreeSettings
from shelfcast.plans import features, trees, trees_sql
from shelfcast.settings import Settings
from shelfcast.sources.stored import TableFolder
from tests.support import assert_same_table, run_sql

# Keep the model small because the reference SQL traverses every tree for every row.
SETTINGS = Settings(trees=TreeSettings(30, learning_rate=0.1, trees_per_stage=10))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return TableFolder(spark, str(tmp_path_factory.mktemp("trees")))


@pytest.fixture(scope="module")
def run(spark, larger_sample_dir, folder):
    return lambda job: job(spark, larger_sample_dir, folder.path, settings=SETTINGS)


@pytest.fixture(scope="module")
def scores(run):
    return run(trees.gbt_score).toArrow()


@pytest.fixture(scope="module")
def restate(spark, larger_sample_dir, folder, scores):
    matrix_df = features.model_matrix(spark, larger_sample_dir)
    model_df = folder.read("tree_model")
    tables = {"model_matrix": matrix_df.toArrow(), "tree_model": model_df.toArrow()}
    return lambda query: run_sql(query, larger_sample_dir, **tables)


@pytest.fixture
def without_training(scores, monkeypatch):
    monkeypatch.delattr(boosting, "grow_trees")


def test_predictions_match_sql(scores, restate):
    assert_same_table(scores, restate(trees_sql.TEST_PREDICTIONS))


def test_gain_importance_matches_sql(run, restate):
    assert_same_table(run(trees.gbt_importance), restate(trees_sql.GAIN_IMPORTANCE))


def test_feature_contributions_match_sql(run, scores, restate, without_training):
    explanations = run(trees.gbt_explanations).toArrow()
    assert_same_table(explanations.select(scores.column_names), scores)
    key_cols = scores.column_names[:3]
    feature_names = SETTINGS.features.names
    result_pdf = explanations.to_pandas().set_index(key_cols)
    contributions_pdf = restate(trees_sql.PATH_CONTRIBUTIONS).to_pandas()
    expected = contributions_pdf.pivot(
        index=key_cols, columns="feature", values="contribution"
    )
    expected = expected.reindex(index=result_pdf.index, columns=feature_names).fillna(0)
    actual = [
        [item["contribution"] for item in items]
        for items in result_pdf["contributions"]
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-9)
    np.testing.assert_allclose(
        result_pdf["expected"] + np.sum(actual, 1), result_pdf["prediction"], atol=1e-9
    )
    assert [
        item["feature"] for item in result_pdf["contributions"].iloc[0]
    ] == feature_names
    assert list(result_pdf["main_feature"]) == list(expected.abs().idxmax(axis=1))


def test_prediction_intervals_match_sql(run, restate, without_training):
    intervals = run(trees.gbt_prediction_bands).toArrow()
    assert_same_table(intervals, restate(trees_sql.PREDICTION_INTERVALS))
    assert np.mean(intervals["is_covered"]) == pytest.approx(0.8, abs=0.06)


def test_permutation_importance_ranks_recent_sales_highest(run, without_training):
    ranked = run(trees.gbt_permutation_importance).orderBy("rank").collect()
    assert sorted(row.feature for row in ranked) == sorted(SETTINGS.features.names)
    assert (
        ranked[0].feature.startswith(("lag", "rolling", "ema"))
        and ranked[0].mae_increase > 1
    )
