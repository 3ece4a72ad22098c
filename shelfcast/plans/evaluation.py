"""Jobs for evaluating backtests and issued forecasts from any planning tool."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.metrics import STANDARD_METRICS, MetricSet
from shelfcast.layout import STORE_SALES
from shelfcast.operators import diagnostics, evaluation
from shelfcast.operators.asof import asof_join
from shelfcast.plans import inputs
from shelfcast.sources.tables import read_table

ACTUAL_PREDICTION_COLUMNS = ("y_true", "y_pred")
PLANNING_TOOLS = ("planner", "legacy", "challenger", "pilot")


def max_error(actual: Column, prediction: Column) -> Column:
    """Compute the maximum absolute error, as an example of a custom metric."""
    return F.max(F.abs(actual - prediction))


def pinball_90(actual: Column, prediction: Column) -> Column:
    """Compute the pinball loss at the 0.9 quantile, as an example of a custom metric.

    Under-forecasting costs nine times as much as over-forecasting.
    """
    return F.avg(F.greatest(0.9 * (actual - prediction), 0.1 * (prediction - actual)))


EXAMPLE_METRICS = STANDARD_METRICS.register(
    max_error=max_error, pinball_90=pinball_90
).choose(["mae", "max_error", "pinball_90", "unlisted"])


def all_metrics(
    spark: SparkSession, data_dir: str, metrics: MetricSet = STANDARD_METRICS
) -> DataFrame:
    """Return one row of error metrics aggregated over all predictions."""
    return evaluation.score(
        _read_scored_pairs(spark, data_dir), *ACTUAL_PREDICTION_COLUMNS, metrics=metrics
    )


def comparison_table(
    spark: SparkSession, data_dir: str, metrics: MetricSet = STANDARD_METRICS
) -> DataFrame:
    """Compare the models on the given error metrics, by default the seven standard ones."""
    return evaluation.score(
        _read_scored_pairs(spark, data_dir),
        *ACTUAL_PREDICTION_COLUMNS,
        ["model"],
        metrics,
    )


def metrics_by_group(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("model", *STORE_SALES.keys),
    metrics: MetricSet = STANDARD_METRICS,
) -> DataFrame:
    """Compute error metrics per group (default: model and store series) to find poor forecasts."""
    return evaluation.score(
        _read_scored_pairs(spark, data_dir), *ACTUAL_PREDICTION_COLUMNS, by, metrics
    )


def custom_metric(
    spark: SparkSession, data_dir: str, metrics: MetricSet = EXAMPLE_METRICS
) -> DataFrame:
    """Compute the selected built-in and custom metrics per model and fold, in long format."""
    by = ["model", "fold"]
    return evaluation.to_long(
        metrics_by_group(spark, data_dir, by, metrics), by, metrics.names
    )


def best_model_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model with the lowest error and the runner-up for each store series."""
    return evaluation.best_models(
        _read_scored_pairs(spark, data_dir),
        STORE_SALES.keys,
        *ACTUAL_PREDICTION_COLUMNS,
    )


def error_reduction(spark: SparkSession, data_dir: str, period: int = 7) -> DataFrame:
    """Compute each model's error reduction relative to the seasonal naive baseline."""
    history = inputs.read_observed_sales(spark, data_dir)
    pairs = asof_join(
        _read_scored_pairs(spark, data_dir), history, STORE_SALES, period, "baseline"
    )
    return evaluation.improvement_over_baseline(
        pairs, *ACTUAL_PREDICTION_COLUMNS, "baseline", by=["model"]
    )


def residual_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's residuals in time order, for scatter and residual plots."""
    return diagnostics.residual_sequence(
        _read_scored_pairs(spark, data_dir),
        *ACTUAL_PREDICTION_COLUMNS,
        chart=["model"],
        series=STORE_SALES.keys,
        order=["fold", STORE_SALES.date],
    )


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of each model's errors."""
    return diagnostics.error_histogram(
        _read_scored_pairs(spark, data_dir), *ACTUAL_PREDICTION_COLUMNS, by=["model"]
    )


def latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently issued forecast for each model, store series and date."""
    issued_forecasts = read_table(spark, data_dir, "issued_forecasts")
    return diagnostics.get_latest_forecasts(
        issued_forecasts, ["model", *STORE_SALES.keys, "forecast_date"]
    )


def aligned_forecasts(
    spark: SparkSession, data_dir: str, models: Sequence[str] = PLANNING_TOOLS
) -> DataFrame:
    """Join actual store sales with the latest forecasts, pivoted to one column per model."""
    forecasts = latest_forecasts(spark, data_dir).withColumnRenamed(
        "forecast_date", "sale_date"
    )
    actuals = inputs.read_store_sales(spark, data_dir)
    return diagnostics.align_forecasts(actuals, forecasts, STORE_SALES, models)


def interval_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest forecasts with actuals and flag prediction interval coverage."""
    actuals = inputs.read_store_sales(spark, data_dir).withColumnRenamed(
        "sale_date", "forecast_date"
    )
    layout = replace(STORE_SALES, date="forecast_date")
    return diagnostics.check_intervals(
        latest_forecasts(spark, data_dir), actuals, layout
    )


def _read_scored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_pairs")
