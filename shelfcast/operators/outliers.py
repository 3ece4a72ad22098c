"""Outlier detection and capping, over a whole table or per group.

By default, statistics are aggregated and joined back, which scales to groups of any size. Pass
`bounded=True` for groups known to be small, such as daily series, to use a single window instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import clamp, named, nan_to_null
from shelfcast.operators.frames import join_group_summary, stack, add_group_aggregates
from shelfcast.operators.quantiles import exact_quantiles

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
APPROX_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}


def iqr_fences(q1: Column, q3: Column, multiplier: float = 1.5) -> dict[str, Column]:
    """Return Tukey fences, `multiplier` interquartile ranges (IQR) below `q1` and above `q3`."""
    margin = multiplier * (q3 - q1)
    return {"lower_fence": q1 - margin, "upper_fence": q3 + margin}


def flag_iqr(
    df: DataFrame,
    column: str,
    multiplier: float = 1.5,
    by: Sequence[str] = (),
    bounded: bool = False,
) -> DataFrame:
    """Add the IQR fences and an `is_outlier` flag for values strictly outside them."""
    value = _to_double(column)
    is_outlier = (value < F.col("lower_fence")) | (value > F.col("upper_fence"))
    with_fences_df = _with_iqr_fences(df, column, multiplier, by, bounded)
    return with_fences_df.withColumn("is_outlier", F.coalesce(is_outlier, F.lit(False)))


def flag_zscore(
    df: DataFrame,
    column: str,
    threshold: float = 3.0,
    by: Sequence[str] = (),
    bounded: bool = False,
) -> DataFrame:
    """Add the absolute `zscore` (null for zero-variance groups) and an `is_outlier` flag."""
    zscore = F.try_divide(F.abs(_to_double(column) - F.col("_mean")), F.col("_std"))
    result_cols = {
        "zscore": zscore,
        "is_outlier": F.coalesce(zscore > threshold, F.lit(False)),
    }
    return (
        _with_moments(df, column, by, bounded)
        .withColumns(result_cols)
        .drop("_mean", "_std")
    )


def cap_outliers(
    df: DataFrame,
    column: str,
    method: str = "iqr",
    multiplier: float = 1.5,
    by: Sequence[str] = (),
    bounded: bool = False,
) -> DataFrame:
    """Add `capped_<column>` and `was_capped`.

    The 'iqr' method clamps values to the IQR fences, and 'zscore' to within `multiplier` standard
    deviations of the mean. Nulls are preserved.
    """
    methods = {"iqr": _with_iqr_fences, "zscore": _with_stddev_fences}
    if method not in methods:
        raise ValueError(f"Unknown method {method!r}; choose from {list(methods)}")
    value = _to_double(column)
    capped = clamp(value, F.col("lower_fence"), F.col("upper_fence"))
    result_cols = {f"capped_{column}": capped, "was_capped": ~capped.eqNullSafe(value)}
    with_fences_df = methods[method](df, column, multiplier, by, bounded)
    return with_fences_df.withColumns(result_cols).drop("lower_fence", "upper_fence")


def estimate_fences(
    df: DataFrame, measures: Mapping[str, Column], multiplier: float = 1.5
) -> DataFrame:
    """Compute approximate quantiles and IQR fences per measure, in one pass and bounded memory."""
    probabilities = list(APPROX_QUANTILES.values())
    values = {
        name: nan_to_null(measure.cast("double")) for name, measure in measures.items()
    }
    sketches_df = df.agg(
        *[
            F.struct(
                F.count(value).alias("n"),
                F.percentile_approx(value, probabilities, QUANTILE_ACCURACY).alias(
                    "at"
                ),
            ).alias(name)
            for name, value in values.items()
        ]
    )
    unpivoted_df = sketches_df.select(
        stack({name: named(name) for name in measures}, "measure", "sketch")
    )
    quantile_cols = [
        F.col("sketch.at")[i].alias(name) for i, name in enumerate(APPROX_QUANTILES)
    ]
    fences = iqr_fences(F.col("p25"), F.col("p75"), multiplier)
    return unpivoted_df.select("measure", "sketch.n", *quantile_cols).withColumns(
        fences
    )


def _to_double(column: str) -> Column:
    return nan_to_null(named(column).cast("double"))


def _with_iqr_fences(
    df: DataFrame, column: str, multiplier: float, by: Sequence[str], bounded: bool
) -> DataFrame:
    if bounded:
        quartiles = F.percentile(_to_double(column), [0.25, 0.75]).over(
            Window.partitionBy(*by)
        )
        fences = iqr_fences(F.col("_quartiles")[0], F.col("_quartiles")[1], multiplier)
        return (
            df.withColumn("_quartiles", quartiles)
            .withColumns(fences)
            .drop("_quartiles")
        )
    quartiles_df = exact_quantiles(df, column, {"_q1": 0.25, "_q3": 0.75}, by).drop("n")
    fences = iqr_fences(F.col("_q1"), F.col("_q3"), multiplier)
    return (
        join_group_summary(df, quartiles_df, by).withColumns(fences).drop("_q1", "_q3")
    )


def _with_stddev_fences(
    df: DataFrame, column: str, multiplier: float, by: Sequence[str], bounded: bool
) -> DataFrame:
    mean = F.col("_mean")
    margin = multiplier * F.col("_std")
    fences = {"lower_fence": mean - margin, "upper_fence": mean + margin}
    return (
        _with_moments(df, column, by, bounded).withColumns(fences).drop("_mean", "_std")
    )


def _with_moments(
    df: DataFrame, column: str, by: Sequence[str], bounded: bool
) -> DataFrame:
    """Add `_mean` and `_std`. Constant groups get a null `_std` regardless of rounding error."""
    statistics = [
        agg(_to_double(column)) for agg in (F.avg, F.stddev_samp, F.min, F.max)
    ]
    if bounded:
        statistics = [
            statistic.over(Window.partitionBy(*by)) for statistic in statistics
        ]
    mean, stddev, min_value, max_value = statistics
    moments = [mean.alias("_mean"), F.when(min_value < max_value, stddev).alias("_std")]
    return (
        df.select("*", *moments) if bounded else add_group_aggregates(df, by, *moments)
    )
