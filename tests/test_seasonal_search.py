"""Tests that hyperparameter trials batched per series score the same as standalone fits."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.models import seasonal_solver
from shelfcast.models.seasonal_solver import MODES, SeasonalSettings, fit_curve
from shelfcast.models.seasonal_sums import MODEL_FORMS
from shelfcast.models.seasonal_trend import SEARCH_SPACE, SeasonalTrend
from shelfcast.operators.evaluation import score
from tests.support import (
    SERIES_LAYOUT,
    assert_rows,
    day,
    get_executed_plan,
    make_series_df,
)


def test_trial_mae_matches_standalone_fit(spark, table):
    values = np.random.default_rng(0).poisson(
        20 + np.arange(100) % 7 * 3 + np.arange(100) / 5
    )
    history = make_series_df(spark, a=values).withColumn(
        "price", F.dayofmonth("date") % 4
    )
    holiday_rows = [(day(n), "fair") for n in (10, 50, 90)] + [
        (day(85), "only held out")
    ]
    exog_args = table(holiday_rows, "holiday_date date, holiday_type string"), ["price"]
    trials = SeasonalTrend(SeasonalSettings(), *exog_args).tune(
        history, SERIES_LAYOUT, n_trials=4
    )
    is_train = F.col("date") < day(80)
    for mae, params in trials.select("mae", F.struct(*SEARCH_SPACE)).collect():
        model = SeasonalTrend(SeasonalSettings(**params.asDict()), *exog_args)
        predictions = model.fit(history.filter(is_train), SERIES_LAYOUT).predict(
            history.filter(~is_train)
        )
        assert score(predictions, "y").first().mae == pytest.approx(mae, 1e-8)


def test_tuning_does_not_explode_or_join_series(spark):
    history = make_series_df(
        spark, flat=[3] * 10, broken=[math.inf, *range(9)], single=[1]
    )
    trials = SeasonalTrend().tune(history, SERIES_LAYOUT, n_trials=2)
    plan = get_executed_plan(trials).split("== Initial Plan ==")[0]
    assert "Join" not in plan and "Generate" not in plan.partition("MapInArrow")[2]
    expected = [("flat", 8, 2, 0.0), ("broken", 8, 0, None)]
    assert_rows(trials.select("sku", "n_train", "n_validation", "mae"), 2 * expected)


@pytest.mark.parametrize("n_waves", [0, 3])
@pytest.mark.parametrize("mode", MODES)
def test_sufficient_statistics_match_direct_computation(mode, n_waves):
    rng = np.random.default_rng(1)
    time = np.sort(rng.random(50))
    values = rng.random(50)
    trend_basis = np.column_stack(
        [np.ones(50), np.maximum(time[:, None] - time[[0, 9, 30]], 0)]
    )
    seasonal_basis = rng.normal(size=(50, n_waves))
    coefs = rng.normal(size=4 + n_waves)
    trend = trend_basis @ coefs[:4]
    effect = seasonal_basis @ coefs[4:]
    if mode == "additive":
        residuals = values - trend - effect
        jacobian_t = np.vstack([trend_basis.T, seasonal_basis.T])
    else:
        residuals = values - trend * (1 + effect)
        jacobian_t = np.vstack([trend_basis.T * (1 + effect), seasonal_basis.T * trend])
    stats = [
        stat[None]
        for stat in MODEL_FORMS[mode].sums(trend_basis, seasonal_basis, values)
    ]
    [normal_matrix], [rhs] = MODEL_FORMS[mode].equations(coefs[None], *stats)
    np.testing.assert_allclose(normal_matrix, jacobian_t @ jacobian_t.T, atol=1e-10)
    np.testing.assert_allclose(rhs, jacobian_t @ residuals, atol=1e-10)
    explained_ss = MODEL_FORMS[mode].explained(coefs[None, None], *stats)
    np.testing.assert_allclose(
        explained_ss, [[values @ values - residuals @ residuals]]
    )


@pytest.mark.parametrize("mode", MODES)
def test_batched_solve_matches_individual_fits_and_isolates_failures(mode, monkeypatch):
    rng = np.random.default_rng(2)
    settings = SeasonalSettings(seasonality_mode=mode)
    series = [rng.poisson(20, n) * 1.0 for n in (100, 333, 5, 150)]
    series += [np.full(99, 3.0), np.full(99, math.inf)]
    fit_args = [
        (np.arange(len(y)) * 1.0, y, np.empty((len(y), 0)), settings) for y in series
    ]
    expected = [fit_curve(*args) for args in fit_args[:-1]]
    batch_sizes = []
    solve = np.linalg.solve
    monkeypatch.setattr(
        np.linalg, "solve", lambda a, b: batch_sizes.append(len(a)) or solve(a, b)
    )
    *batched, failure = seasonal_solver.solve_problems(
        seasonal_solver.curve_problem, *zip(*fit_args)
    )
    np.testing.assert_equal(batched, expected)
    assert max(batch_sizes) == 3 and "infinite" in str(failure)
