"""Data quality checks and profiling for the invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.fields import LINE_FIELDS
from shelfcast.operators import outliers, profiles, quality
from shelfcast.plans import inputs
from shelfcast.sources.stored import TableFolder
from shelfcast.sources.tables import literal_table

DUPLICATE_SUBSETS = {
    "all": LINE_FIELDS,
    "invoice_sku": ["invoice", "stockcode"],
    "invoice_sku_amount": ["invoice", "stockcode", "quantity", "price"],
}


def quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw lines' shape, null, duplicate and quantity metrics as a table and as text."""
    metrics = quality.report(inputs.raw_lines(spark, data_dir))
    return write_quality_report(metrics, TableFolder(spark, output_dir))


def write_quality_report(metrics: DataFrame, output: TableFolder) -> DataFrame:
    """Write the raw lines' quality metrics as a table and as text, and return the stored table."""
    metrics = output.write("quality_report", metrics)
    text = quality.format_report(metrics, "the raw invoice lines")
    output.write(
        "quality_report_text", literal_table(output.spark, [(text,)], "text string")
    )
    return metrics


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw columns that have missing values, in descending order of missing count."""
    return quality.summarize_missing_values(inputs.raw_lines(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate raw lines, on all columns and on two candidate keys."""
    return quality.count_duplicates(
        inputs.raw_lines(spark, data_dir), DUPLICATE_SUBSETS
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw column's data type, exact distinct count and missing-value statistics."""
    return quality.profile_columns(inputs.raw_lines(spark, data_dir)).drop("n_rows")


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw lines that violate each business rule, and report the date range in days."""
    return quality.check_rules(inputs.raw_lines(spark, data_dir))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the clean lines with counts of products, customers, countries and trading days."""
    return profiles.summarize_lines(inputs.clean(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw columns in one scan that shuffles only sketches."""
    profile = quality.profile_columns(
        inputs.raw_lines(spark, data_dir), approximate=True
    )
    approx_nunique = F.col("nunique").alias("approx_nunique")
    return profile.select("column_name", "n_rows", "null_count", approx_nunique)


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles and outlier fences of quantity, price and revenue per clean line."""
    quantity = F.col("quantity")
    price = F.col("price")
    measures = {"quantity": quantity, "price": price, "revenue": quantity * price}
    return outliers.estimate_fences(inputs.clean(spark, data_dir), measures)


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the active products, customers and invoices per day, per month and overall."""
    return profiles.estimate_activity(inputs.clean(spark, data_dir))
