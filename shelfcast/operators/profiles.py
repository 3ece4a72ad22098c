"""Descriptive sales statistics: volume, seasonality, and promotion and holiday effects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.sketches import distinct_sketch
from shelfcast.layout import TOTAL_DEMAND_LAYOUT, Layout
from shelfcast.operators.frames import stack, drop_missing


def summarize_lines(lines_df: DataFrame) -> DataFrame:
    """Return one row with line, SKU, customer, country and day counts, plus the time range."""
    return lines_df.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("stockcode").alias("n_skus"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.count_distinct("country").alias("n_countries"),
        F.count_distinct(F.col("invoicedate").cast("date")).alias("n_days"),
        F.min("invoicedate").alias("first_time"),
        F.max("invoicedate").alias("last_time"),
    )


def estimate_activity(lines_df: DataFrame) -> DataFrame:
    """Estimate distinct SKU, customer and invoice counts per day, per month and overall.

    HyperLogLog sketches are built once per day, then merged for the coarser grains.
    """
    source_cols = {
        "n_skus": "stockcode",
        "n_customers": "customer_id",
        "n_invoices": "invoice",
    }
    daily_sketches_df = (
        drop_missing(lines_df, "invoicedate")
        .groupBy(F.col("invoicedate").cast("date").alias("date"))
        .agg(
            F.count("*").alias("n_lines"),
            *[
                distinct_sketch(F.col(column)).alias(name)
                for name, column in source_cols.items()
            ],
        )
    )
    day = F.col("date").cast("string")
    periods = {"day": day, "month": F.substring_index(day, "-", 2), "all": F.lit("all")}
    return (
        daily_sketches_df.select(
            stack(periods, "grain", "period"), "n_lines", *source_cols
        )
        .groupBy("grain", "period")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in source_cols
            ],
        )
    )


def weekday_profile(df: DataFrame, layout: Layout = TOTAL_DEMAND_LAYOUT) -> DataFrame:
    """Return the mean demand for each weekday present in the data (Monday = 0)."""
    date = F.col(layout.date)
    return _seasonal_profile(
        df, layout, F.weekday(date).alias("day_of_week"), F.dayname(date)
    )


def month_profile(df: DataFrame, layout: Layout = TOTAL_DEMAND_LAYOUT) -> DataFrame:
    """Return the mean demand for each calendar month present in the data, across all years."""
    date = F.col(layout.date)
    return _seasonal_profile(
        df, layout, F.month(date).alias("month"), F.monthname(date)
    )


def _seasonal_profile(
    df: DataFrame, layout: Layout, season: Column, label: Column
) -> DataFrame:
    grouped = drop_missing(df, layout.date, layout.target).groupBy(
        season, label.alias("label")
    )
    return grouped.agg(
        F.count("*").alias("n_days"), F.avg(layout.target).alias("avg_demand")
    )


def compare_promo_holiday_means(df: DataFrame, target: str = "sales") -> DataFrame:
    """Compare the mean of `target` with and without a promotion, and on and off holidays.

    A day has a promotion if `is_promotion` is above 0; null means no promotion. Days with a
    holiday flag other than 0 or 1 are excluded from the holiday comparison. Empty groups have a
    mean of 0, and a factor is skipped if its column is missing.
    """
    factor_flags = {}
    if "is_promotion" in df.columns:
        factor_flags["promotion"] = F.coalesce(F.col("is_promotion") > 0, F.lit(False))
    if "is_holiday" in df.columns:
        factor_flags["holiday"] = F.when(
            F.col("is_holiday").isin(0, 1), F.col("is_holiday") == 1
        )
    if not factor_flags:
        raise ValueError("The table has neither is_promotion nor is_holiday")
    group_stats = [
        F.struct(
            F.lit(factor).alias("factor"),
            F.lit(active).alias("active"),
            F.count_if(flag == active).alias("n"),
            F.zeroifnull(F.avg(F.when(flag == active, F.col(target)))).alias(
                f"avg_{target}"
            ),
        )
        for factor, flag in factor_flags.items()
        for active in (False, True)
    ]
    return (
        drop_missing(df, target)
        .agg(F.array(*group_stats).alias("sides"))
        .select(F.inline("sides"))
    )
