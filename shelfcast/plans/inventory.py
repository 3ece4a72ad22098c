"""Inventory planning for all products, including those with too few sales to train a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.layout import PRODUCT_DEMAND
from shelfcast.operators.inventory import plan_stock
from shelfcast.plans import inputs
from shelfcast.settings import Settings
from shelfcast.sources.stored import TableFolder


def safety_stock_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write each product's safety stock, reorder point and backtested service level."""
    plan = plan_stock(
        inputs.stage_daily_units(spark, data_dir), PRODUCT_DEMAND, settings.stock
    )
    return TableFolder(spark, output_dir).write("stock_plan", plan)


def intermittent_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write each product's Croston and TSB forecasts (units per trading day) and error metrics."""
    rates = settings.intermittent.forecast(
        inputs.stage_daily_units(spark, data_dir), PRODUCT_DEMAND
    )
    return TableFolder(spark, output_dir).write("demand_rates", rates)
