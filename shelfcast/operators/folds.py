"""Walk-forward cross-validation with an expanding training window.

A *split* DataFrame repeats each input row once per fold it belongs to and adds three columns: the
date's zero-based `position`, the zero-based `fold`, and `is_train`. Representing folds as rows
instead of looping over them lets a single job process all series and folds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, StructType

from shelfcast.functions.values import named
from shelfcast.layout import Layout
from shelfcast.operators.frames import repartition_for_compute, drop_missing

FOLD_BOUND_COLUMNS = ("train_start", "train_end", "test_start", "test_end")


@dataclass(frozen=True)
class WalkForward:
    """Fold f trains on the first `initial + f * step` dates and tests on up to `horizon` more.

    Sizes count observed dates, not calendar days. A history of fewer than `min_history` dates
    has no folds, and a fold with fewer than `min_train` or `min_test` dates is skipped.
    """

    n_folds: int = 5
    initial: int = 365
    horizon: int = 30
    step: int = 30
    min_history: int = 1
    min_train: int = 1
    min_test: int = 1

    def __post_init__(self):
        if invalid_fields := [name for name, value in vars(self).items() if value < 1]:
            raise ValueError(f"These settings must be at least 1: {invalid_fields}")

    def folds_of(self, n_dates: Column) -> Column:
        """Return the array of valid fold numbers for a history of `n_dates` dates."""

        def is_valid_fold(fold: Column) -> Column:
            n_train = self._cut(fold)
            n_test = F.least(n_dates - n_train, F.lit(self.horizon))
            is_large_enough = (n_train >= self.min_train) & (n_test >= self.min_test)
            return is_large_enough & (n_dates >= self.min_history)

        return F.filter(F.sequence(F.lit(0), F.lit(self.n_folds - 1)), is_valid_fold)

    def split(self, df: DataFrame, layout: Layout) -> DataFrame:
        """Split each series into folds based on its own dates."""
        return self._assign(
            repartition_for_compute(drop_missing(df, layout.date), layout.keys), layout
        )

    def split_shared(self, df: DataFrame, date: str) -> DataFrame:
        """Split all rows into folds using a shared calendar of the table's distinct dates."""
        dates_df = drop_missing(df, date).select(date).distinct()
        # Small enough to broadcast: the calendar ends with the last fold's test window.
        calendar_df = self._assign(dates_df, Layout((), date, date))
        # Unlike the join, this filter can be pushed down below the shuffles that produce `df`.
        filtered_df = df.where(F.col(date) <= calendar_df.agg(F.max(date)).scalar())
        return filtered_df.join(F.broadcast(calendar_df), date)

    def _cut(self, fold: Column) -> Column:
        return self.initial + fold * self.step

    def _assign(self, df: DataFrame, layout: Layout) -> DataFrame:
        indexed_df = df.withColumns(
            {
                "position": F.row_number().over(layout.in_date_order()) - 1,
                "_n_dates": F.count("*").over(layout.whole_series()),
            }
        )
        position = F.col("position")
        cutoff = self._cut(F.col("fold"))
        return (
            indexed_df.withColumn("fold", F.explode(self.folds_of(F.col("_n_dates"))))
            .where(position < cutoff + self.horizon)
            .withColumn("is_train", position < cutoff)
            .drop("_n_dates")
        )


def hold_out(
    df: DataFrame, layout: Layout, test_pct: int = 20, min_history: int = 2
) -> DataFrame:
    """Add `is_train`, which is false for the last `test_pct` percent of each series, rounded up.

    Series with fewer than `min_history` rows are dropped.
    """
    n_rows = F.count("*").over(layout.whole_series())
    row_number = F.row_number().over(layout.in_date_order()).cast("long")
    flagged_df = repartition_for_compute(df, layout.keys).withColumns(
        {"is_train": 100 * row_number <= (100 - test_pct) * n_rows, "_n_rows": n_rows}
    )
    return flagged_df.where(F.col("_n_rows") >= min_history).drop("_n_rows")


def fold_bounds(
    split: DataFrame, keys: Sequence[str], date: str, list_dates: bool = False
) -> DataFrame:
    """Return the date range and date count of the train and test sets per series and fold.

    Pass empty `keys` for a shared calendar. Set `list_dates` to also include arrays of the dates.
    """
    bounds = [bound.alias(name) for name, bound in _fold_bound_aggregates(date).items()]
    sizes = []
    date_arrays = []
    for subset, in_subset in {
        "train": F.col("is_train"),
        "test": ~F.col("is_train"),
    }.items():
        subset_date = F.when(in_subset, F.col(date))
        position = F.when(in_subset, F.col("position"))
        sizes.append(_span_length(position).alias(f"n_{subset}"))
        date_arrays.append(
            F.sort_array(F.collect_set(subset_date)).alias(f"{subset}_dates")
        )
    return split.groupBy(*keys, "fold").agg(
        *bounds, *sizes, *(date_arrays if list_dates else [])
    )


def add_fold_bounds(split: DataFrame, layout: Layout) -> DataFrame:
    """Add each fold's `FOLD_BOUND_COLUMNS` to its rows so they propagate to backtest results."""
    fold_window = layout.with_keys("fold").whole_series()
    return split.withColumns(
        {
            name: agg.over(fold_window)
            for name, agg in _fold_bound_aggregates(layout.date).items()
        }
    )


def split_label() -> Column:
    """Return a `role` column that labels each row as 'train' or 'test'."""
    return F.when(F.col("is_train"), "train").otherwise("test").alias("role")


def summarize_splits(split: DataFrame, layout: Layout) -> DataFrame:
    """Summarize the date range and size of each fold's train and test sets on a shared calendar."""
    label = F.concat(F.lit("Fold "), (F.col("fold") + 1).cast("string")).alias("label")
    return split.groupBy("fold", split_label()).agg(
        label,
        F.min("position").cast("long").alias("start_offset"),
        _span_length(F.col("position")).alias("n_dates"),
        F.min(layout.date).alias("first_date"),
        F.max(layout.date).alias("last_date"),
        F.count("*").alias("n_rows"),
        F.count_distinct(F.struct(*layout.keys)).alias("n_series"),
    )


def transform_sides(
    split: DataFrame,
    layout: Layout,
    step: Callable[[DataFrame, Layout, bool], DataFrame],
) -> DataFrame:
    """Apply a DataFrame transform to the train and test sets separately.

    The transform is called as `step(df, layout, is_train)`. Its layout includes `fold` in the
    series keys, so this package's operators process each fold of each series independently.
    """
    fold_layout = layout.with_keys("fold")
    train_df = step(split.where(F.col("is_train")), fold_layout, True)
    return train_df.unionByName(
        step(split.where(~F.col("is_train")), fold_layout, False)
    )


def apply_per_split(
    split: DataFrame,
    layout: Layout,
    step: Callable[[pd.DataFrame, bool], pd.DataFrame],
    added_schema: str,
) -> DataFrame:
    """Apply a pandas function to each train and test set of every series and fold.

    The function is called as `step(pdf, is_train)` with rows in date order, and must return them
    with the extra columns declared in the DDL string `added_schema`. It only sees one set at a
    time, which prevents leakage across the cutoff.

    Each series is sent to Python as one group and split there, because the overhead of
    transferring each set separately far exceeds the cost of a typical step.
    """
    # Nulls make pandas upcast integer and boolean columns, so null-free subsets use a filled copy.
    input_cols = split.columns
    value_schema = split.drop(*layout.keys, "fold", "is_train", "position").schema
    int_bool_fields = [
        field
        for field in value_schema
        if isinstance(field.dataType, IntegralType | BooleanType)
    ]
    filled_cols = [
        F.coalesce(named(field.name), F.lit(0).cast(field.dataType)).alias(
            f"_filled_{i}"
        )
        for i, field in enumerate(int_bool_fields)
    ]

    def apply_to_subsets(series_pdf: pd.DataFrame) -> Iterator[pd.DataFrame]:
        pdf = series_pdf[input_cols]
        cols_with_nulls = {
            field.name: i
            for i, field in enumerate(int_bool_fields)
            if pdf[field.name].hasnans
        }
        subset_ids = 2 * pdf["fold"].to_numpy() + pdf["is_train"].to_numpy()
        order = np.lexsort((pdf["position"].to_numpy(), subset_ids))
        for indices in np.split(order, np.flatnonzero(np.diff(subset_ids[order])) + 1):
            subset_pdf = pdf.take(indices)
            subset_pdf.index = pd.RangeIndex(len(indices))
            for name, i in cols_with_nulls.items():
                if not pd.isna(pdf[name].to_numpy()[indices]).any():
                    subset_pdf[name] = series_pdf[f"_filled_{i}"].to_numpy()[indices]
            yield step(subset_pdf, bool(subset_ids[indices[0]] % 2))

    def apply_to_series(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        results = apply_to_subsets(pd.concat(batches, ignore_index=True))
        # Only concatenate results with matching dtypes, to avoid implicit type coercion.
        for _, same_dtype_results in groupby(
            results, lambda result: [*result.dtypes.items()]
        ):
            yield pd.concat(same_dtype_results, ignore_index=True)

    schema = StructType([*split.schema, *StructType.fromDDL(added_schema)]).toNullable()
    return (
        split.select("*", *filled_cols)
        .groupBy(*layout.keys)
        .applyInPandas(apply_to_series, schema)
    )


def _fold_bound_aggregates(date: str) -> dict[str, Column]:
    date_cols = (
        F.when(in_subset, F.col(date))
        for in_subset in (F.col("is_train"), ~F.col("is_train"))
    )
    return dict(
        zip(
            FOLD_BOUND_COLUMNS,
            (agg(col) for col in date_cols for agg in (F.min, F.max)),
            strict=True,
        )
    )


def _span_length(position: Column) -> Column:
    return (F.max(position) - F.min(position) + 1).cast("long")
