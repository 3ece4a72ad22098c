"""Shared readers and views of the input tables, used by most jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.layout import PRODUCT_DEMAND, STORE_SALES
from shelfcast.operators.cleaning import clean_lines
from shelfcast.operators.demand import daily_demand
from shelfcast.operators.frames import replace_nans_with_nulls, drop_missing
from shelfcast.sources.storage import materialize
from shelfcast.sources.tables import read_table


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lines(raw_lines(spark, data_dir))


def daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand aggregated by product and day."""
    return daily_demand(clean(spark, data_dir))


def stage_daily_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize units per product and day for jobs that read them several times."""
    return materialize(daily(spark, data_dir).select(*PRODUCT_DEMAND.columns))


def read_store_sales(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Return one row per store, item and day, with sales and any `extra_columns`.

    Rows are deduplicated within each task first, so no series reaches a window or a model with
    more rows than it has days.
    """
    sales_df = read_table(spark, data_dir, "store_days").select(
        *STORE_SALES.columns, *extra_columns
    )
    return replace_nans_with_nulls(sales_df).distinct()


def read_observed_sales(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Like `read_store_sales`, but drop rows with missing sales."""
    return drop_missing(read_store_sales(spark, data_dir, *extra_columns), "sales")
