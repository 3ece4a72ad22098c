"""Shared DataFrame helpers for consistent handling of nulls, duplicate ids and large joins."""

from __future__ import annotations

import math
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import named
from shelfcast.sources.storage import materialize

# Broadcast join sides with up to this many short entries (a few tens of MB).
MAX_BROADCAST_ENTRIES = 250_000

# Number of most frequent keys to join by broadcast. This limits any remaining key to at most
# 1/10,000 of the rows.
N_HOT_KEYS = 10_000

BYTES_PER_TASK = 128 << 20


def clean_text(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(named(column), F.lit("")))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(text.rlike("[A-Z]"), lowered).otherwise(text)


def content_hash(text: Column) -> Column:
    """Hash a text so that results can be joined to all its duplicates regardless of id."""
    return F.sha2(text, 256)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even inside a higher-order function."""
    return F.transform(F.array(value), func)[0]


def slice_array(values: Column, first: Column, length: Column) -> Column:
    """Return up to `length` elements of `values`, starting at the zero-based index `first`.

    `values` should already be bound (see `bind_once`). This avoids Spark's `slice`, which copies
    the whole array on every call inside a higher-order function.
    """
    starts = F.array_repeat(
        first.cast("int"), F.least(length, F.size(values) - first).cast("int")
    )
    return F.transform(starts, lambda start, i: values[start + i])


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing = {column.lower() for column in df.columns}
    while name.lower() in existing:
        name = f"_{name}"
    return name


def is_broadcastable(df: DataFrame, entry_count: Column | None = None) -> bool:
    """Check whether the row count, or the sum of `entry_count`, is within the broadcast limit."""
    total = (
        df.agg(F.sum(F.lit(1) if entry_count is None else entry_count)).first()[0] or 0
    )
    return total <= MAX_BROADCAST_ENTRIES


def broadcast_if_small(df: DataFrame, entry_count: Column | None = None) -> DataFrame:
    """Add a broadcast hint if `df` passes `is_broadcastable`; otherwise let Spark shuffle it."""
    return F.broadcast(df) if is_broadcastable(df, entry_count) else df


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, entry_count: Column | None = None
) -> DataFrame:
    """Left join `df` to `lookup_df`, which must have at most one row per `key`.

    A small lookup table is broadcast. For a large one, only the hot keys are broadcast and the rest
    are shuffled, which avoids skew even if one key or null dominates `df`. That path reads `df`
    three times.
    """
    if is_broadcastable(lookup_df, entry_count):
        return df.join(F.broadcast(lookup_df), key, "left")
    key_counts = df.groupBy(key).agg(F.count("*").alias("_n_rows"))
    hot_keys = key_counts.orderBy(F.desc("_n_rows"), key).limit(N_HOT_KEYS).select(key)
    hot_lookup = broadcast_if_small(
        materialize(hot_keys.join(lookup_df, key, "left")), entry_count
    )
    hot_key_col = unique_column_name(df, "hot_key")
    hot_lookup = hot_lookup.withColumnRenamed(key, hot_key_col)
    is_hot = F.col(key).eqNullSafe(F.col(hot_key_col))
    shuffled = df.join(hot_lookup, is_hot, "left_anti").join(lookup_df, key, "left")
    return shuffled.unionByName(df.join(hot_lookup, is_hot).drop(hot_key_col))


def aggregate_duplicate_keys(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Return the `key` values that occur in multiple rows, with their aggregates, for joining back.

    The result is materialized because Spark only splits a skewed join when no aggregate feeds it
    directly.
    """
    key_counts = df.groupBy(key).agg(F.count("*").alias("n_rows"), *aggregates)
    return broadcast_if_small(
        materialize(key_counts.filter("n_rows > 1").drop("n_rows"))
    )


def join_by_content_hash(
    docs: DataFrame,
    text_col: str,
    results: DataFrame,
    name: str,
    may_match: Column | None = None,
) -> DataFrame:
    """Left join the `entries` array of `results` as column `name`, matching `key` to the text hash.

    The column is null for unmatched texts. Small results are broadcast. Otherwise, only the rows
    that satisfy `may_match` are shuffled, without their text unless a downstream step reads it.
    """
    key = unique_column_name(docs, f"{name}_key")
    results = materialize(results)
    lookup_df = results.select(F.col("key").alias(key), F.col("entries").alias(name))

    def join_entries(df: DataFrame) -> DataFrame:
        keyed = df.withColumn(key, content_hash(clean_text(text_col)))
        return lookup_join(keyed, lookup_df, key, F.size(name)).drop(key)

    if may_match is None or is_broadcastable(lookup_df, F.size(name)):
        return join_entries(docs)
    candidates = join_entries(materialize(docs.filter(may_match)))
    return candidates.union(docs.filter(~may_match).withColumn(name, F.lit(None)))


def deduplicate_by_id(df: DataFrame, id_col: str, *order_cols: str) -> DataFrame:
    """Deduplicate rows by id, keeping the row that sorts last by `order_cols`.

    All rows with a null id are kept. Only rows with duplicate ids are aggregated.
    """
    duplicate_id_col = unique_column_name(df, "repeated_id")
    ids = df.select(named(id_col).alias(duplicate_id_col)).dropna()
    duplicate_ids = aggregate_duplicate_keys(ids, duplicate_id_col)
    if duplicate_ids.isEmpty():
        return df
    same_id = named(id_col) == F.col(duplicate_id_col)
    last_row = F.max_by(
        F.struct(*map(named, df.columns)), F.struct(*map(named, order_cols))
    )
    deduplicated = (
        df.join(duplicate_ids, same_id)
        .groupBy(duplicate_id_col)
        .agg(last_row.alias("row"))
        .select("row.*")
    )
    return df.join(duplicate_ids, same_id, "left_anti").union(deduplicated)


def select_unique_by_id(df: DataFrame, id_col: str, **content: Column) -> DataFrame:
    """Select one row per `id` with the `content` columns, dropping rows with a null id."""
    columns = [column.alias(name) for name, column in content.items()]
    selected = df.select(named(id_col).cast("long").alias("id"), *columns)
    return deduplicate_by_id(selected.filter(F.isnotnull("id")), "id", *content)


def estimate_partition_count(df: DataFrame, n_bytes: int = 0) -> int:
    """Return a partition count for a stage that is more expensive than its input size suggests.

    The count scales with `n_bytes`, even if the session's parallelism settings do not.
    """
    spark = df.sparkSession
    min_partitions = math.ceil(n_bytes / BYTES_PER_TASK)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism, shuffle_partitions, min_partitions
    )


def add_row_number(df: DataFrame, name: str, *order: Column) -> DataFrame:
    """Add a zero-based global row number as column `name`, without a single-partition sort.

    `order` must define a total ordering. Rows are numbered within range partitions, and only the
    per-partition row counts are shuffled to a single task.
    """
    partition_col, offset_col = (
        unique_column_name(df, base_name) for base_name in ("part", "before")
    )
    partitioned = df.repartitionByRange(*order).withColumn(
        partition_col, F.spark_partition_id()
    )
    partitioned = materialize(partitioned)
    sizes = partitioned.groupBy(partition_col).agg(F.count("*").alias(offset_col))
    offsets = sizes.withColumn(
        offset_col,
        F.sum(offset_col).over(Window.orderBy(partition_col)) - F.col(offset_col),
    )
    local_idx = (
        F.row_number().over(Window.partitionBy(partition_col).orderBy(*order)) - 1
    )
    numbered = partitioned.join(F.broadcast(offsets), partition_col).withColumn(
        name, F.col(offset_col) + local_idx
    )
    return numbered.drop(partition_col, offset_col)


def repartition_and_sort(
    df: DataFrame, key: str, *order: str | Column, n_bytes: int = 0
) -> DataFrame:
    """Repartition by `key` and sort each partition by `key`, then `order`."""
    return df.repartition(
        estimate_partition_count(df, n_bytes), key
    ).sortWithinPartitions(key, *order)
