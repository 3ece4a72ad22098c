"""Operators for series indexed by integer periods, where a missing period means zero demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.layout import Layout
from shelfcast.operators.frames import repartition_for_compute


def fill_gaps(df: DataFrame, layout: Layout, last_period: int | None) -> DataFrame:
    """Fill missing periods and null targets with 0, from each series' start to `last_period`.

    The layout's date column must be an integer index, such as a day or hour number. The shuffle
    happens while the data is still sparse, and the result stays partitioned by series.
    """
    period = F.col(layout.date)
    is_observed = F.col("_offset") == 0
    span_end = F.coalesce(
        F.lead(period).over(layout.in_date_order()) - 1, F.lit(last_period)
    )
    spans_df = repartition_for_compute(
        df.select(*layout.columns), layout.keys
    ).withColumn("_until", span_end)
    offsets = F.explode(F.sequence(F.lit(0), (F.col("_until") - period).cast("int")))
    return spans_df.withColumn("_offset", offsets).select(
        *layout.keys,
        (period + F.col("_offset")).alias(layout.date),
        F.zeroifnull(F.when(is_observed, F.col(layout.target))).alias(layout.target),
    )


def add_trading_day_age(daily_df: DataFrame, date: str) -> DataFrame:
    """Add `age`, the number of later distinct dates in the table (0 on the last trading day)."""
    # With one row per date, the table is small enough for an unpartitioned window and a broadcast.
    age = F.row_number().over(Window.orderBy(F.desc(date))).cast("long") - 1
    return daily_df.join(
        F.broadcast(daily_df.select(date).distinct().withColumn("age", age)), date
    )
