"""General-purpose DataFrame utilities shared by the other operators."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from shelfcast.fields import normalize_name
from shelfcast.functions.values import named, nan_to_null
from shelfcast.session import is_local_mode
from shelfcast.sources.sizing import get_min_tasks, get_shuffle_partitions
from shelfcast.sources.storage import materialize

COPIES_PER_PIECE = 100_000


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Normalize all column names, raising ValueError if any of them collide."""
    names = [normalize_name(name) for name in df.columns]
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(f"Several columns would be named {duplicates}")
    return df.toDF(*names)


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def floating_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype in ("float", "double")]


def replace_nans_with_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Replace NaN with null in the given columns, or in all columns by default."""
    names = [name for name in floating_columns(df) if not columns or name in columns]
    return (
        df.withColumns({name: nan_to_null(named(name)) for name in names})
        if names
        else df
    )


def drop_missing(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with null or NaN in any of `columns`, using filters that can be pushed down."""
    conditions = [named(name).isNotNull() for name in columns]
    conditions += [
        ~F.isnan(named(name)) for name in floating_columns(df) if name in columns
    ]
    return df.filter(reduce(and_, conditions, F.lit(True)))


def deduplicate_with_counts(df: DataFrame, name: str) -> DataFrame:
    """Deduplicate rows and add their occurrence count as column `name`. NaN is treated as null."""
    return (
        replace_nans_with_nulls(df)
        .groupBy(*map(named, df.columns))
        .agg(F.count("*").alias(name))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def stack(values: Mapping[str, Column], name: str, value_name: str) -> Column:
    """Unpivot `values` in a `select`: one row per entry, with columns `name` and `value_name`."""
    structs = [
        F.struct(F.lit(key).alias(name), col.alias(value_name))
        for key, col in values.items()
    ]
    return F.inline(F.array(*structs))


def join_group_summary(
    df: DataFrame, summary_df: DataFrame, by: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join the per-group `summary_df` onto `df`, using `by` as null-safe join keys.

    If `by` is empty, the summary must have at most one row and is attached as a scalar subquery.
    Otherwise Spark broadcasts the summary if it is small, or else splits skewed join partitions.
    """
    summary_cols = [name for name in summary_df.columns if name not in by]
    if not by:
        subquery = summary_df.select(F.struct(*summary_cols)).scalar()
        return (
            df.withColumn("_summary", subquery)
            .select("*", "_summary.*")
            .drop("_summary")
        )
    aliases = {name: f"_summary_{name}" for name in by}
    join_condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return df.join(summary_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def add_group_aggregates(
    df: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates with a join, since a window would put a large group in one task.

    The aggregates are materialized before the join is planned so that Spark knows their size. If
    they are small, it broadcasts them and avoids shuffling `df`.
    """
    summary_df = df.groupBy(*by).agg(*aggregates)
    return join_group_summary(df, materialize(summary_df) if by else summary_df, by)


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for a compute-intensive stage."""
    min_tasks = max(spark.sparkContext.defaultParallelism, get_min_tasks(spark))
    if is_local_mode(spark):
        return min_tasks
    # The cluster may still be scaling up, so its current core count is only a lower bound.
    return max(min_tasks, get_shuffle_partitions(spark))


def repartition_for_compute(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` before a stage that is expensive relative to its input size.

    By default, Spark sizes partitions by bytes and would give such a stage too few tasks.
    """
    return (
        df.repartition(get_target_parallelism(df.sparkSession), *keys) if keys else df
    )


def repeat_rows(df: DataFrame, count: str) -> DataFrame:
    """Repeat each row the number of times given in its `count` column, then drop that column.

    Large counts are split into chunks first to spread one row's copies across multiple tasks.
    """
    chunk_starts = F.sequence(
        F.lit(0).cast("long"), F.col(count) - 1, F.lit(COPIES_PER_PIECE)
    )
    chunks_df = df.filter(F.col(count) > 0).withColumn(
        "_start", F.explode(chunk_starts)
    )
    chunk_size = F.least(F.col(count) - F.col("_start"), F.lit(COPIES_PER_PIECE)).cast(
        "int"
    )
    copies = F.explode(F.array_repeat(chunk_size, chunk_size))
    return (
        repartition_for_compute(chunks_df, chunks_df.columns)
        .withColumn("_copy", copies)
        .drop(count, "_start", "_copy")
    )
