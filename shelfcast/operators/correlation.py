"""Pearson correlations across many columns, using pairwise-complete observations.

Thirty columns produce 465 pairs, far more aggregates than Spark can compile into one stage, and
MLlib's correlation matrix does not support pairwise deletion of missing values. Instead, each task
computes partial moments per pair with a few matrix products, and Spark merges the results.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import clamp, named
from shelfcast.operators.frames import numeric_columns, union_all
from shelfcast.sources.tables import literal_table

DEFAULT_COLUMN_COUNT = 30

MOMENTS_SCHEMA = (
    "column_a string, column_b string, n long, mean_a double, mean_b double, "
    "moment_aa double, moment_bb double, moment_ab double, "
    "min_a double, max_a double, min_b double, max_b double"
)


def compute_correlations(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per ordered pair of `columns`, which defaults to the first 30 numeric ones.

    `n` is the number of rows where both columns have a value. `correlation` is null if either
    column is constant over those rows.
    """
    columns = (
        numeric_columns(df)[:DEFAULT_COLUMN_COUNT] if columns is None else list(columns)
    )
    values_df = df.select(*[named(name).cast("double") for name in columns])
    partial_moments_df = values_df.mapInArrow(
        lambda batches: _compute_partial_moments(batches, columns), MOMENTS_SCHEMA
    )
    all_pairs_df = literal_table(
        df.sparkSession,
        [(a, b, 0) for a, b in combinations_with_replacement(columns, 2)],
        "column_a string, column_b string, n long",
    )

    n = F.col("n")
    pair_window = Window.partitionBy("column_a", "column_b")

    def compute_mean_offset(side: str) -> Column:
        mean = F.col(f"mean_{side}")
        return mean - F.try_divide(
            F.sum(n * mean).over(pair_window), F.sum(n).over(pair_window)
        )

    def merge_moments(x: str, y: str) -> Column:
        return F.sum(
            F.col(f"moment_{x}{y}") + n * F.col(f"offset_{x}") * F.col(f"offset_{y}")
        )

    both_have_variance = (F.min("min_a") < F.max("max_a")) & (
        F.min("min_b") < F.max("max_b")
    )
    pearson_r = F.try_divide(
        merge_moments("a", "b"),
        F.sqrt(merge_moments("a", "a") * merge_moments("b", "b")),
    )
    merged_df = (
        union_all([partial_moments_df, all_pairs_df])
        .withColumns(
            {"offset_a": compute_mean_offset("a"), "offset_b": compute_mean_offset("b")}
        )
        .groupBy("column_a", "column_b")
        .agg(
            F.sum(n).alias("n"),
            F.when(both_have_variance, clamp(pearson_r, F.lit(-1.0), F.lit(1.0))).alias(
                "correlation"
            ),
        )
    )
    swapped_pair = F.struct(
        F.col("column_b").alias("column_a"), F.col("column_a").alias("column_b")
    )
    symmetric_pairs = F.array_distinct(
        F.array(F.struct("column_a", "column_b"), swapped_pair)
    )
    return merged_df.select(F.inline(symmetric_pairs), "n", "correlation")


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch], columns: list[str]
) -> Iterator[pa.RecordBatch]:
    """Aggregate one partition into partial moments per column pair.

    Entry [a, b] of each matrix summarizes column a over the rows where column b has a value.
    """
    n_cols = len(columns)
    n, sums, squares, products = np.zeros((4, n_cols, n_cols))
    min_values, max_values = np.full((2, n_cols, n_cols), np.nan)
    # Shift each column by its first non-null value to keep the squares small and limit rounding error.
    shift = np.full(n_cols, np.nan)
    for batch in filter(len, batches):
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_valid = ~np.isnan(values)
        shift = np.where(
            np.isnan(shift), values[np.arange(n_cols), is_valid.argmax(axis=1)], shift
        )
        shifted = np.where(is_valid, values - shift[:, None], 0.0)
        weights = is_valid.astype(float)
        n += weights @ weights.T
        sums += shifted @ weights.T
        squares += shifted**2 @ weights.T
        products += shifted @ shifted.T
        for b in np.flatnonzero(is_valid.any(axis=1)):
            paired_values = (
                values if is_valid[b].all() else values.compress(is_valid[b], axis=1)
            )
            min_values[:, b] = np.fmin(
                min_values[:, b], np.fmin.reduce(paired_values, axis=1)
            )
            max_values[:, b] = np.fmax(
                max_values[:, b], np.fmax.reduce(paired_values, axis=1)
            )

    a, b = np.nonzero(np.triu(n))
    if len(a):
        yield pa.record_batch(
            {
                "column_a": np.take(columns, a),
                "column_b": np.take(columns, b),
                "n": n[a, b].astype(np.int64),
                "mean_a": shift[a] + sums[a, b] / n[a, b],
                "mean_b": shift[b] + sums[b, a] / n[a, b],
                "moment_aa": np.maximum(squares[a, b] - sums[a, b] ** 2 / n[a, b], 0.0),
                "moment_bb": np.maximum(squares[b, a] - sums[b, a] ** 2 / n[a, b], 0.0),
                "moment_ab": products[a, b] - sums[a, b] * sums[b, a] / n[a, b],
                "min_a": min_values[a, b],
                "max_a": max_values[a, b],
                "min_b": min_values[b, a],
                "max_b": max_values[b, a],
            }
        )
