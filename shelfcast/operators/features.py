"""Calendar, lag, rolling and EMA features for daily time series.

Offsets count observations, not days: missing dates are not filled, and rows with a null target
still count. To avoid leakage, features never use the current or any later target value. All
features share a single shuffle on the series keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from shelfcast.functions.dates import CALENDAR_FIELDS, calendar_fields
from shelfcast.functions.smoothing import (
    SORTED_ARRAY_STATISTICS,
    final_emas,
    running_emas,
)
from shelfcast.functions.trailing import with_trailing
from shelfcast.functions.values import named
from shelfcast.layout import Layout
from shelfcast.operators.frames import (
    replace_nans_with_nulls,
    repartition_for_compute,
    drop_missing,
)

# Native window aggregates are several times faster than reducing a collected array.
WINDOW_AGGREGATES = {"mean": F.avg, "std": F.stddev_samp}


@dataclass(frozen=True)
class FeatureSpec:
    """Configuration of the features to compute. An empty list disables that feature group."""

    lags: Sequence[int] = (1, 7, 14, 28, 56)
    windows: Sequence[int] = (7, 14, 28, 56)
    statistics: Sequence[str] = ("mean", "median", "std", "min", "max")
    ema_spans: Sequence[int] = (7, 14, 28)
    calendar: bool = True

    def __post_init__(self):
        if unknown := set(self.statistics) - set(SORTED_ARRAY_STATISTICS):
            raise ValueError(f"Unknown rolling statistics: {sorted(unknown)}")
        if min((*self.lags, *self.windows, *self.ema_spans), default=1) < 1:
            raise ValueError("Lags, windows and spans must be at least 1")
        if len(set(self.names)) < len(self.names):
            raise ValueError("A feature is listed twice")

    @property
    def names(self) -> list[str]:
        """All feature names, in column order."""
        return [
            *(CALENDAR_FIELDS if self.calendar else ()),
            *(f"lag_{lag}" for lag in self.lags),
            *(
                f"rolling_{name}_{size}"
                for size in self.windows
                for name in self.statistics
            ),
            *(f"ema_{span}" for span in self.ema_spans),
        ]

    @property
    def reach(self) -> int:
        """Maximum lookback of the lags and rolling windows, in rows."""
        return max((*self.lags, *self.windows, 1))

    @property
    def warmup(self) -> int:
        """Number of leading rows with incomplete features, assuming the series has no nulls."""
        min_periods = [
            2 if name == "std" else 1 for name in self.statistics if self.windows
        ]
        return max((*self.lags, *min_periods, 1 if self.ema_spans else 0))


def add_features(
    df: DataFrame,
    layout: Layout,
    spec: FeatureSpec = FeatureSpec(),
    since: Column | None = None,
) -> DataFrame:
    """Append all feature columns defined by `spec`.

    If `since` is given, each series starts at the first row where that condition is true, and
    rolling windows are not computed for earlier rows.

    Spark sorts each series and computes the lags. Rolling and EMA features are then computed in
    a single pass over Arrow batches, as window functions would scan every frame row by row.
    """
    partitioned_df = repartition_for_compute(
        replace_nans_with_nulls(df, layout.target), layout.keys
    )
    sort_cols = [
        layout.date,
        *(named(name) for name in df.columns if name not in layout.row_key),
    ]
    window = layout.whole_series().orderBy(*sort_cols)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    is_output_row = (
        F.lit(True) if since is None else F.count_if(since).over(cumulative_window) > 0
    )
    lag_cols = {
        f"lag_{lag}": F.lag(layout.target, lag).over(window) for lag in spec.lags
    }
    features_df = partitioned_df.withColumns(
        lag_cols | {"_before": F.row_number().over(window) - 1, "_kept": is_output_row}
    )

    schema = StructType([*features_df.schema])
    target_type = partitioned_df.schema[layout.target].dataType
    for name in spec.names:
        if name.startswith(("rolling_", "ema_")):
            is_min_or_max = name.startswith(("rolling_min", "rolling_max"))
            schema.add(name, target_type if is_min_or_max else DoubleType())
    if len(schema) > len(features_df.columns):
        trailing_kwargs = {
            "windows": spec.windows,
            "statistics": spec.statistics,
            "spans": spec.ema_spans,
        }
        map_batches = partial(with_trailing, target=layout.target, **trailing_kwargs)
        features_df = features_df.sortWithinPartitions(
            *layout.keys, *sort_cols
        ).mapInArrow(map_batches, schema)
    else:
        features_df = features_df.filter("_kept")
    if spec.calendar:
        features_df = add_calendar(features_df, layout.date)
    return features_df.select(*map(named, df.columns), *spec.names)


def add_calendar(df: DataFrame, date: str) -> DataFrame:
    """Add the ten calendar features derived from the `date` column."""
    return df.withColumns(calendar_fields(F.col(date)))


def add_lags(
    df: DataFrame, layout: Layout, lags: Sequence[int] = FeatureSpec.lags
) -> DataFrame:
    """Add `lag_<k>`, the target value k rows earlier in the series."""
    window = layout.in_date_order()
    lag_cols = {f"lag_{lag}": F.lag(layout.target, lag).over(window) for lag in lags}
    return replace_nans_with_nulls(df, layout.target).withColumns(lag_cols)


def add_rolling(
    df: DataFrame,
    layout: Layout,
    windows: Sequence[int] = FeatureSpec.windows,
    statistics: Sequence[str] = FeatureSpec.statistics,
) -> DataFrame:
    """Add `rolling_<statistic>_<n>`, computed over up to n preceding rows."""
    frames = {size: layout.in_date_order().rowsBetween(-size, -1) for size in windows}
    window_values = {
        size: F.collect_list(layout.target).over(frame)
        for size, frame in frames.items()
    }
    native_stats = {
        f"rolling_{name}_{size}": aggregate(layout.target).over(frame)
        for size, frame in frames.items()
        for name, aggregate in WINDOW_AGGREGATES.items()
        if name in statistics
    }
    features_df = _make_window_stats_step(window_values, statistics, native_stats)(
        replace_nans_with_nulls(df, layout.target)
    )
    feature_names = [
        f"rolling_{name}_{size}" for size in windows for name in statistics
    ]
    return features_df.select(*map(named, df.columns), *feature_names)


def add_emas(
    df: DataFrame, layout: Layout, spans: Sequence[int] = FeatureSpec.ema_spans
) -> DataFrame:
    """Add `ema_<span>`, the exponential moving average of prior values with alpha = 2 / (span + 1).

    Window functions cannot be recursive, so each series is collected into an array and reduced.
    """
    if not spans:
        return df
    value_cols = [named(name) for name in df.columns if name not in layout.row_key]
    sorted_rows = F.sort_array(F.collect_list(F.struct(layout.date, *value_cols)))
    series_df = (
        replace_nans_with_nulls(df, layout.target)
        .groupBy(*layout.keys)
        .agg(sorted_rows.alias("_day"))
    )
    emas = running_emas(F.col("_day")[layout.target], spans).alias("_level")
    exploded_df = series_df.select(*layout.keys, F.inline(F.arrays_zip("_day", emas)))
    flattened_df = exploded_df.select(*layout.keys, "_day.*", "_level")
    return flattened_df.select(
        *map(named, df.columns), *[f"_level.ema_{span}" for span in spans]
    )


def add_moving_averages(
    df: DataFrame, layout: Layout, windows: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Add `rolling_<n>`, the mean of the last n rows, or null if they hold fewer than n values.

    The window includes the current row, so these are for display only and not model inputs.
    """
    averages = {}
    for size in windows:
        frame = layout.in_date_order().rowsBetween(1 - size, 0)
        is_full_window = F.count(layout.target).over(frame) == size
        averages[f"rolling_{size}"] = F.when(
            is_full_window, F.avg(layout.target).over(frame)
        )
    return replace_nans_with_nulls(df, layout.target).withColumns(averages)


def collect_series(df: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per series, with its `values` in date order and its `last_date`.

    Identical (date, target) pairs are deduplicated before the shuffle. Supports streaming input.
    """
    observations = F.sort_array(F.collect_set(F.struct(layout.date, layout.target)))
    series_df = (
        replace_nans_with_nulls(df)
        .groupBy(*layout.keys)
        .agg(observations.alias("_days"))
    )
    return series_df.select(
        *layout.keys,
        F.col("_days")[layout.target].alias("values"),
        F.array_max(F.col("_days")[layout.date]).alias("last_date"),
    )


def add_next_features(
    series_df: DataFrame, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Add features for the day after `last_date` to the output of `collect_series`."""
    return make_next_features_step(spec)(series_df)


def make_next_features_step(spec: FeatureSpec) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable `add_next_features` transform that builds its expressions only once."""
    values = F.col("values")
    feature_cols = {
        f"lag_{lag}": F.try_element_at(values, F.lit(-lag)) for lag in spec.lags
    }
    feature_cols |= {
        f"ema_{span}": F.col("_levels")[f"ema_{span}"] for span in spec.ema_spans
    }
    if spec.calendar:
        feature_cols |= calendar_fields(F.date_add("last_date", 1))
    emas = final_emas(values, spec.ema_spans)
    window_values = {
        size: F.array_compact(F.slice(F.reverse(values), 1, size))
        for size in spec.windows
    }
    add_window_stats = _make_window_stats_step(
        window_values, spec.statistics, feature_cols
    )

    def transform(series_df: DataFrame) -> DataFrame:
        return add_window_stats(series_df.withColumn("_levels", emas)).select(
            *series_df.columns, *spec.names
        )

    return transform


def select_complete_rows(
    features_df: DataFrame, layout: Layout, feature_names: Sequence[str]
) -> DataFrame:
    """Select the row key, target and given features, dropping rows missing a target or feature.

    Other columns are dropped because same-day measures such as revenue would leak the target.
    """
    return drop_missing(
        features_df.select(*layout.columns, *feature_names),
        layout.target,
        *feature_names,
    )


def add_time_split(
    df: DataFrame, date: str, validation_pct: int = 10, test_pct: int = 20
) -> DataFrame:
    """Add `split` ('train', 'validation' or 'test') based on percentages of the distinct dates.

    All series use the same two cutoff dates, so a pooled model cannot leak future information
    from one series into another.
    """
    if min(validation_pct, test_pct) < 0 or validation_pct + test_pct > 100:
        raise ValueError(
            "The validation and test shares must be percentages that fit in 100"
        )
    date_col = F.col(date).cast("date")
    # Distinct dates are few enough to collect, and literal cutoffs add no cost downstream.
    dates = df.agg(F.sort_array(F.collect_set(date_col))).first()[0]

    def is_in_first_pct(percent: int) -> Column:
        n_dates = len(dates) * percent // 100
        return date_col <= dates[n_dates - 1] if n_dates else F.lit(False)

    split = (
        F.when(is_in_first_pct(100 - test_pct - validation_pct), "train")
        .when(is_in_first_pct(100 - test_pct), "validation")
        .otherwise("test")
    )
    return df.withColumn("split", split)


def _make_window_stats_step(
    window_values: dict[int, Column],
    statistics: Sequence[str],
    precomputed_cols: dict[str, Column],
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds `precomputed_cols` and the remaining rolling statistics.

    Each array in `window_values` is sorted once and reused for the median, minimum and maximum.
    """
    sorted_arrays = {
        f"_recent_{size}": F.sort_array(values)
        for size, values in window_values.items()
    }
    stat_cols = {
        f"rolling_{name}_{size}": SORTED_ARRAY_STATISTICS[name](
            F.col(f"_recent_{size}")
        )
        for size in window_values
        for name in statistics
        if f"rolling_{name}_{size}" not in precomputed_cols
    }
    return (
        lambda df: df.withColumns(sorted_arrays | precomputed_cols)
        .withColumns(stat_cols)
        .drop(*sorted_arrays)
    )
