"""Naive baseline forecasts and their backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.layout import PRODUCT_DEMAND, STORE_SALES, TOTAL_DEMAND_LAYOUT
from shelfcast.models.naive import SeasonalNaive, carry_forward
from shelfcast.operators.asof import add_earlier_value
from shelfcast.operators.backtest import BacktestResult, backtest
from shelfcast.operators.demand import aggregate_total_demand
from shelfcast.operators.incremental import earliest_wins
from shelfcast.operators.ranking import top_series
from shelfcast.plans import inputs
from shelfcast.settings import Settings
from shelfcast.sources.stored import TableFolder
from shelfcast.sources.tables import read_table

DAYS_PER_WEEK = 7


def prediction_run(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    """Carry each product's latest demand and revenue forward over the forecast horizon."""
    column_mapping = {"prediction": "daily_demand", "revenue_prediction": "revenue"}
    return carry_forward(
        inputs.daily(spark, data_dir), PRODUCT_DEMAND, horizon, column_mapping
    )


def asof_lookup(spark: SparkSession, data_dir: str, days: int = 365) -> DataFrame:
    """Add each store series' sales from `days` days earlier, or the nearest date before that."""
    return add_earlier_value(
        inputs.read_store_sales(spark, data_dir), STORE_SALES, days, "prior_sales"
    )


def naive_forecast(
    spark: SparkSession, data_dir: str, period: int = DAYS_PER_WEEK, horizon: int = 30
) -> DataFrame:
    """Forecast each product's demand with a seasonal naive model, weekly by default."""
    daily = inputs.daily(spark, data_dir)
    return SeasonalNaive(period).fit(daily, PRODUCT_DEMAND).forecast(horizon)


def naive_score(
    spark: SparkSession, data_dir: str, period: int = DAYS_PER_WEEK
) -> DataFrame:
    """Predict sales for incoming updates, both with and without merging them into the history."""
    updates = earliest_wins(
        read_table(spark, data_dir, "store_day_updates"), STORE_SALES
    )
    history = read_table(spark, data_dir, "store_days")
    return SeasonalNaive(period).fit(history, STORE_SALES).predict(updates)


def sku_naive_accuracy(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return per-product error metrics from a walk-forward backtest of the seasonal naive model."""
    split = settings.folds.split(inputs.daily(spark, data_dir), PRODUCT_DEMAND)
    return backtest(
        split, PRODUCT_DEMAND, SeasonalNaive(settings.naive_period)
    ).by_series()


def best_sellers_baseline(
    daily: DataFrame, settings: Settings = Settings()
) -> BacktestResult:
    """Backtest the seasonal naive baseline on the total demand of the best sellers."""
    total_demand = aggregate_total_demand(
        top_series(daily, PRODUCT_DEMAND, settings.n_best_sellers)
    )
    split = settings.folds.split(total_demand, TOTAL_DEMAND_LAYOUT)
    return backtest(split, TOTAL_DEMAND_LAYOUT, SeasonalNaive(settings.naive_period))


def naive_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Backtest the main job's baseline, write its predictions and actuals, and return metrics."""
    result = best_sellers_baseline(inputs.stage_daily_units(spark, data_dir), settings)
    scores = result.stored(TableFolder(spark, output_dir)).overall()
    return scores.select(F.lit(SeasonalNaive.name).alias("model"), "*")
