"""Exact quantiles for groups of any size.

Spark's `percentile` holds every distinct value of a group in the memory of one task. This module
instead counts the values, sums the counts into narrow log-scale buckets, and sorts only the few
buckets that contain a target rank.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import named, nan_to_null
from shelfcast.operators.frames import join_group_summary

# Values share a bucket only if they differ by less than 0.02%.
BUCKETS_PER_DOUBLING = 4096
MIN_EXPONENT = -1075


def value_counts(
    df: DataFrame, column: str, by: Sequence[str] = (), weight: Column | int = 1
) -> DataFrame:
    """Return each distinct `value` of a column per group, as a double, with its count as `weight`.

    Pass a `weight` if `df` is pre-aggregated, so that one row represents several.
    """
    value = nan_to_null(named(column).cast("double"))
    # Filtering nulls after the aggregation leaves the query plan of `df` unchanged, so Spark can
    # reuse its shuffles across consumers.
    total_weight = F.sum(F.when(value.isNotNull(), weight)).alias("weight")
    return (
        df.groupBy(*by, value.alias("value"))
        .agg(total_weight)
        .filter(F.col("weight") > 0)
    )


def exact_quantiles(
    df: DataFrame,
    column: str,
    fractions: Mapping[str, float],
    by: Sequence[str] = (),
    weight: Column | int = 1,
) -> DataFrame:
    """Return the value count `n` and one named quantile column per fraction, for each group.

    The quantile for fraction f is linearly interpolated at position f * (n - 1) of the sorted
    values.
    """
    neighbours_df = find_quantile_neighbours(
        value_counts(df, column, by, weight), fractions, by
    )
    return neighbours_df.withColumns(
        {name: interpolate(F.col(name)) for name in fractions}
    )


def find_quantile_neighbours(
    counts: DataFrame, fractions: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Find the values `below` and `above` each quantile, and the interpolation weight `share`
    between them. `counts` is the output of `value_counts`."""
    if not all(0 <= fraction <= 1 for fraction in fractions.values()):
        raise ValueError(f"Fractions must lie between 0 and 1: {dict(fractions)}")
    positions = {
        name: float(fraction) * (F.col("n") - 1) for name, fraction in fractions.items()
    }
    counts = counts.withColumn("_range", _magnitude_bucket(F.col("value")))

    group_window = Window.partitionBy(*by)
    buckets = counts.groupBy(*by, "_range").agg(F.sum("weight").alias("_size"))
    buckets = buckets.withColumns(
        {
            "n": F.sum("_size").over(group_window),
            "_start": F.sum("_size").over(group_window.orderBy("_range"))
            - F.col("_size"),
        }
    )
    start = F.col("_start")
    end = F.col("_start") + F.col("_size")
    contains_rank = [
        (F.ceil(pos) >= start) & (F.floor(pos) < end) for pos in positions.values()
    ]
    target_buckets = buckets.filter(reduce(or_, contains_rank))

    bucket_window = Window.partitionBy(*by, "_range").orderBy("value")
    ranked = join_group_summary(
        counts, target_buckets, [*by, "_range"], "inner"
    ).withColumn("_end", start + F.sum("weight").over(bucket_window))

    def value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("_end") > rank, F.col("value")))

    return ranked.groupBy(*by).agg(
        F.zeroifnull(F.max("n")).alias("n"),
        *[
            F.struct(
                value_at_rank(F.floor(pos)).alias("below"),
                value_at_rank(F.ceil(pos)).alias("above"),
                F.max(pos - F.floor(pos)).alias("share"),
            ).alias(name)
            for name, pos in positions.items()
        ],
    )


def interpolate(neighbours: Column) -> Column:
    """Linearly interpolate a quantile from a struct returned by `find_quantile_neighbours`."""
    return (
        neighbours["below"]
        + (neighbours["above"] - neighbours["below"]) * neighbours["share"]
    )


def _magnitude_bucket(value: Column) -> Column:
    """Return a log-scale bucket index that is non-decreasing in `value` and maps 0 to 0."""
    magnitude = F.floor((F.log2(F.abs(value)) - MIN_EXPONENT) * BUCKETS_PER_DOUBLING)
    return F.when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)
