from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.errors import NotFittedError
from shelfcast.functions.dates import nth_date_after
from shelfcast.layout import Layout
from shelfcast.models.search import select_best_settings
from shelfcast.models.seasonal_solver import SeasonalSettings, fit_curve
from shelfcast.models.seasonal_trend import SEARCH_SPACE, SeasonalTrend
from shelfcast.operators.backtest import backtest
from shelfcast.operators.evaluation import score
from shelfcast.operators.folds import WalkForward
from tests.support import (
    NAN,
    SERIES_LAYOUT,
    assert_rows,
    assert_same_table,
    collect_column,
    day,
    make_series_df,
)

T = np.arange(760)
TREND = 100 + 0.2 * T - 0.3 * np.maximum(T - 350, 0)
WEEKLY = np.array([-0.3, 0.1, 0.05, 0.0, 0.1, 0.25, -0.2])[T % 7]
YEARLY = 0.2 * np.sin(2 * np.pi * T / 365.25)
NOISE = np.random.default_rng(0).normal(0, 2, len(T))
SYNTHETIC_SERIES = TREND * (1 + WEEKLY + YEARLY) + NOISE


def in_order(df):
    return df.orderBy("date").toArrow().to_pandas()


@pytest.mark.parametrize(("mode", "unit"), [("multiplicative", 1), ("additive", 100)])
def test_recovers_synthetic_trend_and_seasonality(spark, mode, unit):
    values = (
        SYNTHETIC_SERIES
        if mode == "multiplicative"
        else TREND + unit * (WEEKLY + YEARLY) + NOISE
    )
    history = make_series_df(spark, a=values)
    model = SeasonalTrend(SeasonalSettings(seasonality_mode=mode)).fit(
        history, SERIES_LAYOUT
    )
    result = in_order(model.predict(history))
    np.testing.assert_allclose(result["trend"], TREND, rtol=0.03)
    np.testing.assert_allclose(result["weekly"] / unit, WEEKLY, atol=0.01)
    np.testing.assert_allclose(result["yearly"] / unit, YEARLY, atol=0.03)
    assert result["weekly"].nunique() == 7
    assert (np.abs(np.diff(result["trend"], 2)) > 1e-9).sum() <= 25
    assert np.std(result["prediction"] - values) < 2.1


def test_forecast_and_prediction_interval_on_holdout(spark):
    model = SeasonalTrend().fit(
        make_series_df(spark, a=SYNTHETIC_SERIES[:730]), SERIES_LAYOUT
    )
    result = in_order(model.forecast(30))
    actuals = SYNTHETIC_SERIES[730:]
    assert list(result["date"]) == [day(n) for n in range(730, 760)]
    assert np.abs(result["forecast"] - actuals).mean() < 2.5
    covered = (result["forecast_lower"] <= actuals) & (
        actuals <= result["forecast_upper"]
    )
    assert 0.6 <= covered.mean() < 1
    interval_width = result["forecast_upper"] - result["forecast_lower"]
    assert 0 < interval_width[0] < interval_width[28]


def test_handles_edge_case_series(spark):
    history = make_series_df(
        spark,
        constant=[7] * 20,
        zero=[0] * 20,
        negative=-SYNTHETIC_SERIES[:20],
        spike=[0] * 19 + [10**9],
        balanced=[-1, 1] * 10,
        short=[1, None, NAN],
        unread=[None],
        infinite=[1, 2, float("inf")],
    )
    model = SeasonalTrend(min_history=2).fit(history, SERIES_LAYOUT)
    skipped = [
        ("short", 1, "too_short"),
        ("unread", 0, "too_short"),
        ("infinite", 3, "failed"),
    ]
    assert_rows(model.skipped.drop("error"), skipped)
    result = in_order(model.forecast(3)).set_index("sku").filter(like="forecast")
    assert len(result) == 15 and np.isfinite(result).all(axis=None)
    assert (result.loc["constant"] == 7).all(axis=None) and (
        result.loc["zero"] == 0
    ).all(axis=None)


@pytest.mark.parametrize("n", [1, 2, 3, 10])
def test_fits_very_short_series(n):
    curve = fit_curve(
        np.arange(float(n)), SYNTHETIC_SERIES[:n], np.empty((n, 0)), SeasonalSettings()
    )
    assert all(np.isfinite(component).all() for component in curve.values())


def test_seasonality_can_be_disabled_or_require_min_cycles():
    def count_terms(**settings):
        days = np.arange(360.0)
        no_effects = np.empty((360, 0))
        curve = fit_curve(
            days, SYNTHETIC_SERIES[:360], no_effects, SeasonalSettings(**settings)
        )
        return [len(curve[name]) for name in ("weekly", "yearly", "changepoints")]

    assert count_terms(yearly_order=10) == [6, 20, 25]
    assert count_terms(yearly_order=10, weekly_seasonality=False, n_changepoints=0) == [
        0,
        20,
        0,
    ]
    assert count_terms(min_cycles=1) == [6, 0, 25]


def test_all_series_use_configured_yearly_order(spark):
    history = make_series_df(
        spark, short=SYNTHETIC_SERIES[:90], long=SYNTHETIC_SERIES[:700]
    )
    models = SeasonalTrend().fit(history, SERIES_LAYOUT).models
    orders = models.selectExpr(
        "size(curve.yearly) / 2", "double(settings.yearly_order)"
    )
    assert_rows(orders, [(float(SeasonalSettings.yearly_order),) * 2] * 2)


def test_limiting_yearly_order_stabilizes_short_history_forecasts(spark):
    history = make_series_df(
        spark, **{str(n): SYNTHETIC_SERIES[:n] for n in (90, 200, 300)}
    )
    terms = F.size("curve.yearly").alias("terms")
    model = SeasonalTrend(SeasonalSettings(yearly_order=10, limit_yearly_order=True))
    model.fit(history, SERIES_LAYOUT)
    assert collect_column(model.models.select(terms), "terms") == [2, 2, 4]
    for row in model.forecast(14).collect():
        assert row.forecast == pytest.approx(
            SYNTHETIC_SERIES[(row.date - day(0)).days], rel=0.1
        )


def test_forecasts_single_hourly_series(table):
    hours = np.arange(24 * 14)
    values = 50 + 10 * np.sin(2 * np.pi * hours / 24)
    start = datetime(2023, 3, 1)
    rows = [
        (start + timedelta(hours=int(hour)), value)
        for hour, value in zip(hours, values)
    ]
    settings = SeasonalSettings(yearly_seasonality=False, daily_seasonality=True)
    history = table(rows, "date timestamp_ntz, y double")
    model = SeasonalTrend(settings).fit(history, Layout((), "date", "y"))
    result = in_order(model.forecast(24, "hour"))
    assert result["date"][0] == datetime(2023, 3, 15)
    np.testing.assert_allclose(result["forecast"], values[:24], rtol=0.01)


def test_weekly_and_monthly_forecast_frequencies(spark):
    model = SeasonalTrend().fit(make_series_df(spark, a=[1] * 31), SERIES_LAYOUT)
    assert collect_column(model.forecast(2, "week"), "date") == [
        date(2023, 2, 7),
        date(2023, 2, 14),
    ]
    assert collect_column(model.forecast(2, "month"), "date") == [
        date(2023, 2, 28),
        date(2023, 3, 31),
    ]


def test_calendar_frequencies_match_pandas_offsets(spark):
    offsets = {
        "business_day": "B",
        "weekly": "W-WED",
        "month_start": "MS",
        "month_end": "ME",
    }
    offsets |= {
        "quarter_start": "QS",
        "quarter_end": "QE",
        "year_start": "YS",
        "year_end": "YE",
    }
    origins = make_series_df(spark, a=dict.fromkeys(range(355, 460), 0))
    steps = origins.withColumn("step", F.explode(F.lit([1, 2, 5, 6, 12])))
    dates = [
        nth_date_after(F.col("date"), F.col("step"), name, "wednesday")
        for name in offsets
    ]
    for origin, step, *actual in steps.select("date", "step", *dates).collect():
        start = origin + timedelta(days=1)
        ranges = (
            pd.date_range(start, periods=step, freq=freq) for freq in offsets.values()
        )
        assert actual == [date_range[-1].date() for date_range in ranges]


def test_holiday_effects(spark, table, output):
    is_fair, is_rest = T % 45 == 10, T % 61 == 5
    calendar = [(day(n), "fair") for n in T[is_fair]] * 2 + [
        (day(n), "rest") for n in T[is_rest]
    ]
    calendar += [(day(730), "new"), (day(740), "new"), (day(741), None), (None, "fair")]
    holidays = table(calendar, "holiday_date date, holiday_type string")
    df = make_series_df(
        spark, a=SYNTHETIC_SERIES + TREND * (0.5 * is_fair - 0.3 * is_rest)
    )
    is_train = F.col("date") < day(730)
    SeasonalTrend(holidays=holidays).fit(df.where(is_train), SERIES_LAYOUT).save(
        output.table("m")
    )

    result = in_order(
        SeasonalTrend.load(output.table("m"), holidays).predict(df.where(~is_train))
    )
    assert dict(result["n_holidays"][result["n_holidays"] > 0]) == {0: 2, 7: 1, 10: 1}
    relative_effects = (result["holiday_effect"] / result["trend"])[
        result["holiday_effect"] != 0
    ]
    assert dict(relative_effects) == pytest.approx({0: 0.5, 7: -0.3}, abs=0.03)
    with pytest.raises(ValueError, match="holiday"):
        SeasonalTrend.load(output.table("m"))


def test_regressors(spark, table):
    offers = np.random.default_rng(1).integers(0, 2, len(T))
    schema = "sku string, date date, offer int, price double, y double"
    rows = [
        ("a", day(n), offers[n], 0.1, SYNTHETIC_SERIES[n] + 0.4 * TREND[n] * offers[n])
        for n in T
    ]
    model = SeasonalTrend(regressors=["offer", "price", "not_a_column"], min_history=5)
    model.fit(table([*rows, ("brief", day(0), 1, 1.0, 1.0)], schema), SERIES_LAYOUT)

    scenarios = [("a", 0, 0.1), ("a", 1, 0.1), ("a", 1, 99.0)]
    scenarios += [("a", 1, NAN), ("brief", 1, 1.0), ("z", 1, 1.0)]
    future = table(
        [(sku, day(760), offer, price, None) for sku, offer, price in scenarios], schema
    )
    no_offer, with_offer, higher_price = (
        model.predict(future).orderBy("offer", "price").collect()
    )
    lift = with_offer.prediction - no_offer.prediction
    assert lift == pytest.approx(0.4 * TREND[-1], rel=0.05)
    assert with_offer.regressor_effect == pytest.approx(lift * (1 - offers.mean()))
    assert higher_price.prediction == with_offer.prediction
    reasons = [("a", "missing_regressor"), ("brief", "too_short"), ("z", "no_history")]
    assert_rows(model.unpredictable(future).select("sku", "reason"), reasons)
    with pytest.raises(ValueError, match="offer"):
        model.forecast(3)


def test_save_and_load_preserves_forecasts(spark, output):
    history = make_series_df(spark, a=SYNTHETIC_SERIES[:200])
    model = SeasonalTrend(SeasonalSettings(seasonality_mode="additive")).fit(
        history, SERIES_LAYOUT
    )
    model.save(output.table("m"))
    assert_same_table(
        SeasonalTrend.load(output.table("m")).forecast(5), model.forecast(5)
    )


def test_fold_depends_only_on_its_own_training_rows(spark):
    base = SYNTHETIC_SERIES[:104]
    df = make_series_df(
        spark,
        a=base,
        doubled=2 * base,
        other_future=[*base[:90], *[0] * 14],
        spoilt=[float("inf"), *base[1:]],
    )
    result = backtest(
        WalkForward(1, 90, 14, 30).split(df, SERIES_LAYOUT),
        SERIES_LAYOUT,
        SeasonalTrend(),
    )
    by_sku = in_order(result.predictions).pivot(
        index="date", columns="sku", values="prediction"
    )
    assert list(by_sku) == ["a", "doubled", "other_future"] and len(by_sku) == 14
    np.testing.assert_allclose(by_sku["doubled"], 2 * by_sku["a"], rtol=1e-12)
    np.testing.assert_array_equal(by_sku["other_future"], by_sku["a"])
    assert collect_column(result.failures, "sku") == ["spoilt"]


def test_refit_with_best_settings_reproduces_trial_mae(spark, output):
    history = make_series_df(spark, a=SYNTHETIC_SERIES, tied=[3] * 10, short=[1, 2])
    trials = output.write(
        "trials", SeasonalTrend(min_history=10).tune(history, SERIES_LAYOUT, n_trials=6)
    )
    assert trials.count() == 12 and trials.select(*SEARCH_SPACE).distinct().count() == 6
    best = {row.sku: row for row in trials.where("is_best").collect()}
    assert best["tied"].trial == 0
    assert (best["a"].n_train, best["a"].n_validation) == (608, 152)
    assert best["a"].mae == min(collect_column(trials.where("sku = 'a'"), "mae"))

    is_train = F.col("date") < day(608)
    tuned = select_best_settings(trials, SEARCH_SPACE, ["sku"])
    model = SeasonalTrend().fit(history.where(is_train), SERIES_LAYOUT, tuned)
    mae = score(model.predict(history.where(~is_train)), "y").first().mae
    assert mae == pytest.approx(best["a"].mae)
    assert (
        model.models.where("sku = 'short'").first().settings.changepoint_prior_scale
        == 0.05
    )


def test_unfitted_model_or_invalid_mode_raises(spark, output):
    with pytest.raises(NotFittedError):
        SeasonalTrend().forecast(1)
    with pytest.raises(NotFittedError):
        SeasonalTrend().predict(make_series_df(spark, a=[1]))
    with pytest.raises(NotFittedError):
        SeasonalTrend.load(output.table("absent"))
    with pytest.raises(ValueError, match="mode"):
        SeasonalSettings(seasonality_mode="both")
