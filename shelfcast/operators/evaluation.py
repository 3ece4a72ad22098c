"""Score predictions against actuals and compare models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.metrics import STANDARD_METRICS, MetricSet, mae
from shelfcast.functions.values import all_not_null, named, nan_to_null
from shelfcast.operators.frames import stack, drop_missing

# Round errors to this many decimals so that floating-point summation order cannot break ties.
TIE_DECIMALS = 6


def score(
    df: DataFrame,
    actual: str = "actual",
    prediction: str = "prediction",
    by: Sequence[str] = (),
    metrics: MetricSet = STANDARD_METRICS,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute any `extra` aggregates, the number of scored rows `n`, and the metrics per group.

    Rows with a null or NaN actual or prediction are not scored. Groups with no scored rows are
    kept, with null metrics. Also supports streaming DataFrames.
    """
    masked_df = df.withColumns(
        dict(zip(("_actual", "_predicted"), _mask_incomplete_rows(actual, prediction)))
    )
    n = F.count("_actual")
    metric_cols = [
        F.when(n > 0, metric(F.col("_actual"), F.col("_predicted")))
        .cast("double")
        .alias(name)
        for name, metric in metrics.by_name.items()
    ]
    return masked_df.groupBy(*by).agg(*extra, n.alias("n"), *metric_cols)


def to_long(
    scores: DataFrame, by: Sequence[str], metric_names: Sequence[str]
) -> DataFrame:
    """Unpivot scores to one row per group and `metric`, with its `value`."""
    return scores.select(
        *by, stack({name: named(name) for name in metric_names}, "metric", "value")
    )


def to_wide(
    scores: DataFrame,
    by: Sequence[str],
    metric_names: Sequence[str] = tuple(STANDARD_METRICS.names),
) -> DataFrame:
    """Pivot `metric` and `value` rows to one column per metric. Missing metrics are null."""
    return scores.groupBy(*by).pivot("metric", list(metric_names)).agg(F.max("value"))


def rank_models(scores: DataFrame, metric: str = "mae") -> DataFrame:
    """Add `rank` to a table of one row per `model`: lowest error first, unscored models last."""
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last(metric), "model"))
    return scores.select("model", rank.alias("rank"), *scores.drop("model").columns)


def best_models(
    df: DataFrame, keys: Sequence[str], actual: str, prediction: str
) -> DataFrame:
    """Return the best and runner-up `model` for each series, ranked by mean absolute error."""
    valid_df = drop_missing(df, actual, prediction)
    errors_df = score(
        valid_df, actual, prediction, [*keys, "model"], STANDARD_METRICS.choose(["mae"])
    )
    rank_window = Window.partitionBy(*keys).orderBy(
        F.round("mae", TIE_DECIMALS), "model"
    )

    def get_value_at_rank(rank: int, column: str) -> Column:
        return F.max(F.when(F.col("_place") == rank, F.col(column)))

    return (
        errors_df.withColumn("_place", F.row_number().over(rank_window))
        .groupBy(*keys)
        .agg(
            F.max("_place").alias("n_models"),
            get_value_at_rank(1, "model").alias("best_model"),
            get_value_at_rank(1, "mae").alias("best_mae"),
            get_value_at_rank(2, "model").alias("runner_up"),
            get_value_at_rank(2, "mae").alias("runner_up_mae"),
        )
    )


def improvement_over_baseline(
    df: DataFrame, actual: str, prediction: str, baseline: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the percentage reduction in MAE relative to a baseline scored on the same rows."""
    observed, predicted, naive = _mask_incomplete_rows(actual, prediction, baseline)
    errors_df = df.groupBy(*by).agg(
        F.count(observed).alias("n"),
        mae(observed, predicted).alias("mae"),
        mae(observed, naive).alias("naive_mae"),
    )
    return errors_df.withColumn(
        "reduction_pct", 100 * (1 - F.try_divide("mae", "naive_mae"))
    )


def _mask_incomplete_rows(*columns: str) -> list[Column]:
    """Cast the columns to double, setting all of them to null where any is null or NaN."""
    values = [nan_to_null(named(name).cast("double")) for name in columns]
    return [F.when(all_not_null(values), value) for value in values]
