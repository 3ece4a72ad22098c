"""Hand-computed tests for stock plans, intermittent demand, hourly series and model maintenance."""

from datetime import datetime

import numpy as np
import pytest

from shelfcast.layout import COUNTRY_HOURLY_LAYOUT
from shelfcast.models.boosting import TreeSettings
from shelfcast.models.intermittent import IntermittentRates
from shelfcast.operators.demand import hourly_demand
from shelfcast.operators.features import FeatureSpec
from shelfcast.operators.inventory import StockPolicy, plan_stock
from shelfcast.plans import planning, trees
from shelfcast.settings import Settings
from tests.support import (
    SERIES_LAYOUT,
    assert_rows,
    collect_column,
    day,
    get_executed_plan,
    make_series_df,
    write_tables,
)


@pytest.mark.parametrize(("lead_time", "percent"), [(1, 50), (3, 70), (10, 100)])
def test_stock_plans_match_brute_force_reference(spark, lead_time, percent):
    rng = np.random.default_rng(lead_time)
    policy = StockPolicy(lead_time, percent / 100)
    n_warmup = lead_time + policy.look_back
    units_by_sku = {
        f"sku{n}": rng.poisson(0.6, n) * 5 for n in (1, n_warmup, n_warmup + 1, 60)
    }
    sparse, expected = {}, []

    def compute_safety_stock(errors):
        return min(
            s for s in range(999) if 100 * (errors <= s).sum() >= percent * len(errors)
        )

    for sku, units in units_by_sku.items():
        sparse[sku] = {
            n - len(units): value for n, value in enumerate(units) if value or not n
        }
        lead_demand = np.array(
            [units[n - lead_time : n].sum() for n in range(lead_time, len(units) + 1)]
        )
        errors = lead_demand[policy.look_back :] - lead_demand[: -policy.look_back]
        plan = [None] * 4
        if len(errors) >= 2:
            train, holdout = np.split(errors, [4 * len(errors) // 5])
            safety_stock = compute_safety_stock(errors)
            plan = [
                safety_stock,
                lead_demand[-1],
                safety_stock + lead_demand[-1],
                float((holdout <= compute_safety_stock(train)).mean()),
            ]
        expected.append((sku, len(units), (units == 0).sum(), len(errors), *plan))
    result = plan_stock(make_series_df(spark, **sparse), SERIES_LAYOUT, policy)
    assert_rows(result, expected)
    assert "Python" not in get_executed_plan(result)


def test_croston_and_tsb_intermittent_demand_rates(spark):
    daily = make_series_df(
        spark, a={0: 0, 1: 4, 5: 2, 9: 6}, late={9: 3}, idle={2: 0, 20: None}
    )
    rates = IntermittentRates(smoothing=0.5, held_out=2).forecast(daily, SERIES_LAYOUT)
    # The trading days are 0, 1, 2, 5, 9 and 20, so the series `a` is 4, 0, 2, 6, 0.
    croston, tsb = 2.75 / 2, 2.75 * 17 / 24
    assert_rows(
        rates.drop("forecast"),
        [
            (
                "a",
                "croston",
                4.5,
                1 / 1.375,
                3.0,
                np.hypot(6 - croston, croston) / 2**0.5,
            ),
            ("a", "tsb", 4.5, 0.425, 3.0, np.hypot(6 - tsb, tsb) / 2**0.5),
            ("late", "croston", 3.0, 0.5, None, None),
            ("late", "tsb", 3.0, 0.375, None, None),
        ],
    )
    assert rates.filter("forecast != size * probability").isEmpty()


def test_invalid_policy_or_smoothing_raises():
    for invalid_kwargs in (
        {"lead_time": 0},
        {"service_level": 0},
        {"service_level": 95},
    ):
        with pytest.raises(ValueError):
            StockPolicy(**invalid_kwargs)
    with pytest.raises(ValueError):
        IntermittentRates(smoothing=0)


def test_hourly_demand_uses_wall_clock_hours_across_dst_gap(table):
    times = [(1, 59), (2, 0), (2, 30), (4, 10)]
    rows = [("North", datetime(2023, 3, 12, *time), 2) for time in times]
    rows += [("north", datetime(2023, 3, 12, 5), 1), (None, datetime(2024, 1, 1), 1)]
    rows += [("South", None, 1)]
    lines = table(rows, "country string, invoicedate timestamp_ntz, quantity bigint")
    units_by_hour = {1: 2, 2: 4, 3: 0, 4: 2, 5: 0}
    assert_rows(
        hourly_demand(lines, COUNTRY_HOURLY_LAYOUT, min_hours=2),
        [
            ("North", datetime(2023, 3, 12, hour), units)
            for hour, units in units_by_hour.items()
        ],
    )


def test_holdout_evaluation_reuses_features_without_leakage(
    spark, tmp_path, output, writes
):
    spec = FeatureSpec(lags=(1,), windows=(3,), ema_spans=(3,), calendar=False)
    settings = Settings(
        models=["boosted_trees"], features=spec, trees=TreeSettings(2, 2, 0.5)
    )
    rows = [(1, 1, day(n), n + n % 3, 1.0, 0, 0, "tea") for n in range(30)]
    full_dir = write_tables(tmp_path / "whole", store_days=rows)
    planning.best_model_forecast(spark, full_dir, output.path, 2, settings)
    assert sum("lag_1" in df.columns for df in writes) == 1

    train_dir = write_tables(tmp_path / "earlier", store_days=rows[:-2])
    reference_df = trees.gbt_recursive_forecast(
        spark, train_dir, horizon=2, settings=settings
    )
    holdout_df = output.read("held_out_forecasts").filter("model = 'boosted_trees'")
    expected = collect_column(reference_df, "forecast", "date")
    assert (
        len(expected) == 2
        and collect_column(holdout_df, "forecast", "date") == expected
    )
