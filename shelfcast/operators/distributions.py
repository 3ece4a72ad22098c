"""Summary statistics for histograms and box plots.

The clipped summaries take the output of `quantiles.value_counts`, which is usually much smaller
than the source data and can be reused across them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import named
from shelfcast.operators.frames import (
    join_group_summary,
    add_group_aggregates,
    drop_missing,
)
from shelfcast.operators.outliers import iqr_fences
from shelfcast.operators.quantiles import interpolate, find_quantile_neighbours


def histogram(
    df: DataFrame, column: str, by: Sequence[str] = (), bins: int = 50
) -> DataFrame:
    """Count values in equal-width bins from each group's min to max, including empty bins."""
    values_df = drop_missing(df, column).select(
        *by, named(column).cast("double").alias("value")
    )
    range_aggs = F.min("value").alias("_min"), F.max("value").alias("_max")
    with_range_df = add_group_aggregates(values_df, by, *range_aggs)
    return _count_bins(with_range_df.withColumn("weight", F.lit(1)), by, bins)


def clipped_histogram(
    counts_df: DataFrame,
    clip_quantile: float = 0.99,
    by: Sequence[str] = (),
    bins: int = 50,
) -> DataFrame:
    """Compute a histogram of values clipped between 0 and their `clip_quantile` quantile."""
    neighbours_df = find_quantile_neighbours(
        counts_df, {"_first": 0.0, "_limit": clip_quantile}, by
    )
    limit = interpolate(F.col("_limit"))
    min_value = _clip(F.col("_first.below"), limit)
    ranges_df = neighbours_df.select(*by, min_value.alias("_min"), limit.alias("_max"))
    clipped_df = join_group_summary(counts_df, ranges_df, by).withColumn(
        "value", _clip(F.col("value"), F.col("_max"))
    )
    return _count_bins(clipped_df, by, bins)


def box_summary(
    counts_df: DataFrame, clip_quantile: float = 0.99, by: Sequence[str] = ()
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts, after clipping as in `clipped_histogram`."""
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    limit = interpolate(F.col("clip_limit"))

    def interpolate_clipped(name: str) -> Column:
        # Clipping preserves order, so clipping the two neighbours avoids a second quantile search.
        neighbours = F.col(name)
        for side in ("below", "above"):
            neighbours = neighbours.withField(side, _clip(F.col(name)[side], limit))
        return interpolate(neighbours).alias(name)

    quartiles_df = find_quantile_neighbours(
        counts_df, {"clip_limit": clip_quantile, **quartiles}, by
    ).select(*by, "n", limit.alias("clip_limit"), *map(interpolate_clipped, quartiles))
    value = _clip(F.col("value"), F.col("clip_limit"))
    weight = F.col("weight")
    lower, upper = iqr_fences(F.col("q1"), F.col("q3")).values()
    return (
        join_group_summary(counts_df, quartiles_df, by)
        .groupBy(*quartiles_df.columns)
        .agg(
            F.min(F.when(value >= lower, value)).alias("whisker_low"),
            F.max(F.when(value <= upper, value)).alias("whisker_high"),
            F.sum(F.when(value < lower, weight).otherwise(0)).alias("n_below"),
            F.sum(F.when(value > upper, weight).otherwise(0)).alias("n_above"),
        )
    )


def _clip(value: Column, limit: Column) -> Column:
    return F.least(F.greatest(value, F.lit(0.0)), limit)


def _count_bins(df: DataFrame, by: Sequence[str], bins: int) -> DataFrame:
    """Bin `value` and sum `weight` per bin. Each row must have its group's `_min` and `_max`."""
    if bins < 1:
        raise ValueError("A histogram needs at least one bin")
    padding = F.when(F.col("_min") == F.col("_max"), 0.5).otherwise(0.0)
    df = df.withColumns(
        {"_low": F.col("_min") - padding, "_high": F.col("_max") + padding}
    )
    low = F.col("_low")
    width = F.col("_high") - F.col("_low")
    bin_index = F.least(
        F.floor(F.try_divide(bins * (F.col("value") - low), width)), F.lit(bins - 1)
    )
    bin_counts_df = (
        df.groupBy(*by, "_low", "_high", bin_index.cast("int").alias("bin"))
        .agg(F.sum("weight").alias("n"))
        .groupBy(*by, "_low", "_high")
        .agg(F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("_counts"))
    )
    return bin_counts_df.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        *by,
        "bin",
        (low + F.col("bin") * width / bins).alias("bin_low"),
        (low + (F.col("bin") + 1) * width / bins).alias("bin_high"),
        F.zeroifnull(F.try_element_at("_counts", "bin")).alias("n"),
    )
