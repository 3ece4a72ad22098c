"""Jobs for cleaning invoice lines and handling outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.layout import STORE_SALES
from shelfcast.operators import cleaning, outliers
from shelfcast.operators.demand import capped_demand
from shelfcast.plans import inputs
from shelfcast.sources.stored import TableFolder

LINE_KEY_COLUMNS = ("invoice", "stockcode", "invoicedate")


def clean_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the invoice lines and write the result.

    Removes duplicates, cancellations, returns and invalid amounts, and fills missing values.
    """
    return TableFolder(spark, output_dir).write(
        "clean_lines", inputs.clean(spark, data_dir)
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines removed by each cleaning rule and the missing values filled."""
    return cleaning.audit_cleaning(inputs.raw_lines(spark, data_dir))


def rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the lines removed by cleaning, each with its rejection reason."""
    rejected_df = cleaning.get_rejected_lines(inputs.raw_lines(spark, data_dir))
    return TableFolder(spark, output_dir).write("rejected_lines", rejected_df)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw lines without applying the other cleaning rules."""
    return _read_standardized_lines(spark, data_dir).distinct()


def drop_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop only the raw lines that belong to cancelled invoices."""
    return cleaning.drop_invalid(
        _read_standardized_lines(spark, data_dir), ["cancelled"]
    )


def drop_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop only the raw lines with a negative quantity."""
    return cleaning.drop_invalid(_read_standardized_lines(spark, data_dir), ["return"])


def drop_bad_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop only the raw lines with a zero or negative price."""
    return cleaning.drop_invalid(
        _read_standardized_lines(spark, data_dir), ["invalid_price"]
    )


def drop_bad_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop only the raw lines with a zero or negative quantity."""
    return cleaning.drop_invalid(
        _read_standardized_lines(spark, data_dir), ["invalid_quantity"]
    )


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in the raw lines without dropping any rows."""
    return cleaning.fill_missing(_read_standardized_lines(spark, data_dir))


def outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the clean lines whose quantity lies outside the global IQR fences."""
    lines = inputs.clean(spark, data_dir).select(*LINE_KEY_COLUMNS, "quantity")
    return outliers.flag_iqr(lines, "quantity")


def outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily store sales more than three standard deviations from their series mean."""
    sales_df = inputs.read_store_sales(spark, data_dir)
    return outliers.flag_zscore(sales_df, "sales", by=STORE_SALES.keys, bounded=True)


def cap_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap each store series at its own IQR fences so that spikes do not distort models."""
    sales_df = inputs.read_store_sales(spark, data_dir)
    return outliers.cap_outliers(
        sales_df, "sales", "iqr", by=STORE_SALES.keys, bounded=True
    )


def cap_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap the prices of clean lines to within 1.5 standard deviations of the global mean."""
    lines = inputs.clean(spark, data_dir).select(*LINE_KEY_COLUMNS, "price")
    return outliers.cap_outliers(lines, "price", "zscore")


def capped_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily demand with quantities capped so that one-off bulk orders do not dominate."""
    return capped_demand(inputs.clean(spark, data_dir))


def _read_standardized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.standardize(inputs.raw_lines(spark, data_dir))
