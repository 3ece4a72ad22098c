"""Tests for the model training jobs, evaluated on held-out dates.

Jobs run with their default settings, except that a dozen 1,000-tree fits plus the hyperparameter
search take over ten minutes. Unless TEST_ALL_TREES is set, only the export and early stopping jobs
keep those defaults; the rest use fewer trees and a higher learning rate, with the same thresholds.
"""

import os
from datetime import timedelta
from inspect import signature

import numpy as np
import pandas as pd
import pytest
from shelfcast.models.boosting import TreeSettings
from shelfcast.plans import features, seasonal, trees
from shelfcast.plans.inputs_sql import CLEAN_LINES, DAILY_DEMAND
from shelfcast.plans.maintenance_sql import MERGED_HISTORY
from shelfcast.settings import Settings
from shelfcast.sources.stored import TableFolder
from tests.support import collect_column, run_sql

KEYS = ["store", "item_nbr"]
USE_ALL_TREES = "TEST_ALL_TREES" in os.environ
REDUCED_TREE_SETTINGS = TreeSettings(100, learning_rate=0.04, trees_per_stage=10)
SETTINGS = Settings() if USE_ALL_TREES else Settings(trees=REDUCED_TREE_SETTINGS)
FULL_SIZE_JOBS = [trees.gbt_model_export, trees.gbt_early_stopping]


@pytest.fixture(scope="module")
def sales(larger_sample_dir):
    merged = run_sql(MERGED_HISTORY, larger_sample_dir).to_pandas()
    return merged.dropna(subset="sales").sort_values("sale_date")


@pytest.fixture(scope="module")
def series(sales):
    """Return the history statistics used by baseline forecasts for each store-item series."""

    def train_mean(values):
        return values.iloc[: 4 * len(values) // 5].mean()

    history = sales.query("batch_no == 0").groupby(KEYS)["sales"]
    return history.agg(
        n="size", level="mean", early_level=train_mean, latest="last"
    ).reset_index()


@pytest.fixture(scope="module")
def daily(larger_sample_dir):
    return run_sql(DAILY_DEMAND, larger_sample_dir).to_pandas().sort_values("date")


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return the output root, which holds one folder of stored tables per job."""
    return TableFolder(spark, str(tmp_path_factory.mktemp("outputs")))


def compute_error_ratio(pdf, actual_col, prediction_col, baseline_col):
    mae = pdf[[prediction_col, baseline_col]].sub(pdf[actual_col], axis=0).abs().mean()
    return mae[prediction_col] / mae[baseline_col]


def test_gbt_fit_uses_best_tuned_hyperparameters(
    spark, larger_sample_dir, output, request
):
    if not USE_ALL_TREES:
        request.getfixturevalue("short_trials")
    trials = trees.gbt_tune(spark, larger_sample_dir, output.path)
    assert collect_column(trials, "trial") == list(range(30))
    assert collect_column(trials, "is_best", "mae", "trial") == [True] + [False] * 29
    refit_metrics = trees.gbt_fit(spark, larger_sample_dir, output.path)
    validation_metrics = refit_metrics.where("split = 'validation'").first()
    assert validation_metrics.mae == pytest.approx(min(collect_column(trials, "mae")))
    assert validation_metrics.mae <= 0.85 * validation_metrics.baseline_mae


def get_prior_week_sales(pdf, history):
    by_key = {
        key: group.set_index("sale_date")["sales"]
        for key, group in history.groupby(KEYS)
    }
    return [
        by_key[row.store, row.item_nbr].loc[: row.date - timedelta(days=7)].iloc[-1]
        for row in pdf.itertuples()
    ]
