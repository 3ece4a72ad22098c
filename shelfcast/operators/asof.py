"""Backward as-of lookups: find the latest row in a series at least N calendar days earlier.

Each lookup uses a single running window over the sorted series, so it avoids a self-join on
dates and its cost does not depend on the lookback distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.layout import Layout
from shelfcast.operators.frames import union_all


def asof_match(layout: Layout, days: int, among: Column | None = None) -> Column:
    """Return a (`date`, `value`) struct for the latest row at least `days` earlier, or null.

    Only rows for which `among` is true are candidates. A matched null value is not skipped.
    """
    row = F.struct(
        F.col(layout.date).alias("date"), F.col(layout.target).alias("value")
    )
    date_window = layout.whole_series().orderBy(
        F.unix_date(F.col(layout.date).cast("date"))
    )
    lookback_window = date_window.rangeBetween(Window.unboundedPreceding, -days)
    return F.last(_mask_value(row, among), ignorenulls=True).over(lookback_window)


def value_or_mean(match: Column, layout: Layout, among: Column | None = None) -> Column:
    """Return the value from `asof_match`, or the mean of all candidates if there is no match."""
    mean = F.avg(_mask_value(F.col(layout.target), among)).over(layout.whole_series())
    return F.when(match.isNull(), mean).otherwise(match["value"]).cast("double")


def add_earlier_value(
    df: DataFrame,
    layout: Layout,
    days: int,
    output_col: str,
    among: Column | None = None,
) -> DataFrame:
    """Add `matched_date` and the as-of value as `output_col`, falling back to the series mean."""
    match = F.col("_match")
    new_cols = {
        "matched_date": match["date"],
        output_col: value_or_mean(match, layout, among),
    }
    matched_df = df.withColumn("_match", asof_match(layout, days, among))
    return matched_df.withColumns(new_cols).drop("_match")


def asof_join(
    df: DataFrame, history: DataFrame, layout: Layout, days: int, output_col: str
) -> DataFrame:
    """Add `output_col` to `df` with the latest `history` value at least `days` earlier, or null.

    `df` may have multiple rows per series and date; keys are deduplicated before the lookup.
    """
    lookup_keys_df = (
        df.select(*layout.row_key).distinct().withColumn("_asked", F.lit(True))
    )
    combined_df = union_all([history.select(*layout.columns), lookup_keys_df])
    matched_df = combined_df.withColumn(
        output_col, asof_match(layout, days, F.isnull("_asked"))["value"]
    )
    return df.join(
        matched_df.filter("_asked").select(*layout.row_key, output_col),
        layout.row_key,
        "left",
    )


def _mask_value(value: Column, among: Column | None) -> Column:
    return value if among is None else F.when(among, value)
