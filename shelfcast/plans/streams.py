"""Streaming jobs that process all available input and then stop.

When rerun with the same `output_dir`, a job reads only the files added since its last run. To
run one continuously, start it from `shelfcast.streaming` with a trigger interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.layout import STORE_SALES
from shelfcast.operators.incremental import DemandTable
from shelfcast.plans.evaluation import latest_forecasts
from shelfcast.sources.storage import materialize
from shelfcast.sources.stored import TableFolder
from shelfcast.sources.tables import stream_table
from shelfcast.streaming import invoices, tills


def stream_workbook_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each uploaded workbook once and return the log of loaded and corrupt files."""
    output = TableFolder(spark, output_dir)
    invoices.load_uploads(
        stream_table(spark, data_dir, "workbooks"), output
    ).awaitTermination()
    return output.read("workbook_ledger").drop("error")


def stream_clean_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and deduplicate incoming invoice lines and write them to a table."""
    output = TableFolder(spark, output_dir)
    invoices.clean_feed(
        stream_table(spark, data_dir, "line_feed"), output
    ).awaitTermination()
    return invoices.read_clean_feed(output)


def stream_feed_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count rule violations, unparseable dates and late-arriving rows per arrival date."""
    output = TableFolder(spark, output_dir)
    invoices.monitor_feed(
        stream_table(spark, data_dir, "line_feed"), output
    ).awaitTermination()
    return output.read("feed_quality")


def stream_daily_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily demand per product from raw invoice lines."""
    output = TableFolder(spark, output_dir)
    lines = stream_table(spark, data_dir, "invoice_lines")
    invoices.maintain_demand(lines, output).awaitTermination()
    return DemandTable(output).read()


def stream_next_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the features needed to score the next day of each store series."""
    output = TableFolder(spark, output_dir)
    sales = stream_table(spark, data_dir, "store_days")
    tills.maintain_next_features(sales, STORE_SALES, output).awaitTermination()
    return output.read("next_features")


def stream_forecast_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each model's weekly forecast error metrics from actual store sales."""
    output = TableFolder(spark, output_dir)
    sales = stream_table(spark, data_dir, "store_days")
    forecasts = latest_forecasts(spark, data_dir).withColumnRenamed(
        "forecast_date", "sale_date"
    )
    tills.monitor_errors(
        sales, materialize(forecasts), STORE_SALES, output
    ).awaitTermination()
    return output.read("forecast_errors")
