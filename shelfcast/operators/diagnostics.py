"""Build the tables for forecast diagnostic charts. A residual is actual minus prediction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.layout import Layout
from shelfcast.operators.distributions import histogram
from shelfcast.operators.frames import (
    join_group_summary,
    replace_nans_with_nulls,
    add_group_aggregates,
    drop_missing,
)

INTERVAL_COLUMNS = ("forecast_lower", "forecast_upper")


def compute_residuals(
    df: DataFrame, actual: str = "actual", prediction: str = "prediction"
) -> DataFrame:
    """Drop rows missing either value and add `residual`, positive for an under-forecast."""
    valid_df = drop_missing(df, actual, prediction)
    return valid_df.withColumn(
        "residual", F.col(actual).cast("double") - F.col(prediction)
    )


def residual_sequence(
    df: DataFrame,
    actual: str,
    prediction: str,
    chart: Sequence[str],
    series: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Return residuals with their zero-based `position` in the series and the chart's `axis_max`.

    `chart` lists the columns that identify a chart, such as the model. The per-chart maximum is
    aggregated and joined back to avoid skew, since one model may account for most of the rows.
    """
    axis_max = F.max(F.greatest(actual, prediction)).cast("double").alias("axis_max")
    residuals_df = add_group_aggregates(
        compute_residuals(df, actual, prediction), chart, axis_max
    )
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*chart, *series).orderBy(*order))
        .cast("long")
    )
    return residuals_df.select(
        *df.columns, "residual", (row_number - 1).alias("position"), "axis_max"
    )


def error_histogram(
    df: DataFrame, actual: str, prediction: str, by: Sequence[str] = (), bins: int = 50
) -> DataFrame:
    """Compute a histogram of residuals per group, binned over each group's own range."""
    return histogram(compute_residuals(df, actual, prediction), "residual", by, bins)


def get_latest_forecasts(
    forecasts: DataFrame, keys: Sequence[str], issued_col: str = "issued_on"
) -> DataFrame:
    """Return the latest forecast per key, even if its values are missing. NaN becomes null."""
    value_cols = [name for name in forecasts.columns if name not in (*keys, issued_col)]
    latest_values = [F.max_by(name, issued_col).alias(name) for name in value_cols]
    return (
        replace_nans_with_nulls(forecasts)
        .groupBy(*keys)
        .agg(F.max(issued_col).alias(issued_col), *latest_values)
    )


def align_forecasts(
    actuals: DataFrame, forecasts: DataFrame, layout: Layout, models: Sequence[str]
) -> DataFrame:
    """Join each `actual` in the forecast period to the forecasts, pivoted to one column per model.

    `forecasts` must have one `forecast` per `model`, series and date.
    """
    date = F.col(layout.date)
    date_range_df = forecasts.agg(
        F.min(date).alias("_first"), F.max(date).alias("_last")
    )
    in_range_df = join_group_summary(actuals, date_range_df, ()).filter(
        date.between(F.col("_first"), F.col("_last"))
    )
    model_cols = [
        F.max(F.when(F.col("model") == name, F.col("forecast"))).alias(name)
        for name in models
    ]
    pivoted_df = (
        forecasts.filter(F.col("model").isin(*models))
        .groupBy(*layout.row_key)
        .agg(*model_cols)
    )
    in_range_df = in_range_df.select(
        *layout.row_key, F.col(layout.target).alias("actual")
    )
    return in_range_df.join(pivoted_df, layout.row_key, "left")


def check_intervals(
    forecasts: DataFrame, actuals: DataFrame, layout: Layout
) -> DataFrame:
    """Add each forecast's `actual` and a `covered` flag for whether its interval contains it.

    A prediction interval needs both bounds. `covered` is null if the interval or actual is missing.
    """
    lower, upper = (
        F.col(name) if name in forecasts.columns else F.lit(None).cast("double")
        for name in INTERVAL_COLUMNS
    )
    has_interval = lower.isNotNull() & upper.isNotNull()
    actual = F.col("actual")
    observed_df = actuals.select(*layout.row_key, F.col(layout.target).alias("actual"))
    return replace_nans_with_nulls(
        forecasts.join(observed_df, layout.row_key, "left")
    ).select(
        *[name for name in forecasts.columns if name not in INTERVAL_COLUMNS],
        F.when(has_interval, lower).alias("forecast_lower"),
        F.when(has_interval, upper).alias("forecast_upper"),
        actual,
        F.when(has_interval, actual.between(lower, upper)).alias("covered"),
    )
