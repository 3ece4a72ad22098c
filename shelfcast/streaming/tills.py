"""Streaming jobs for daily point-of-sale counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.dates import week_start
from shelfcast.layout import Layout
from shelfcast.operators.evaluation import score
from shelfcast.operators.features import FeatureSpec, add_next_features, collect_series
from shelfcast.operators.frames import drop_missing
from shelfcast.sources.stored import TableFolder
from shelfcast.streaming.core import deduplicate_stream, upsert_aggregate


def maintain_next_features(
    daily_df: DataFrame,
    layout: Layout,
    output: TableFolder,
    spec: FeatureSpec = FeatureSpec(calendar=False),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `next_features`: the features for scoring the next day of each series.

    The state of a series is its set of daily records, so late records are ordered correctly and
    duplicates have no effect.
    """
    features_df = add_next_features(collect_series(daily_df, layout), spec)
    n_days = F.size("values").cast("long").alias("n_days")
    latest_df = features_df.select(*layout.keys, n_days, "last_date", *spec.names)
    return upsert_aggregate(latest_df, layout.keys, output, "next_features", every)


def monitor_errors(
    daily_df: DataFrame,
    forecasts_df: DataFrame,
    layout: Layout,
    output: TableFolder,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `forecast_errors`: weekly error metrics per model, updated as actuals arrive.

    `forecasts_df` is a static DataFrame with one `forecast` per `model`, series and date.
    """
    issued_df = drop_missing(
        forecasts_df.select("model", *layout.row_key, "forecast"), "forecast"
    )
    # Days outside the forecast period cannot match a forecast, so keep them out of the state store.
    min_date, max_date = issued_df.agg(F.min(layout.date), F.max(layout.date)).first()
    in_period_df = daily_df.filter(F.col(layout.date).between(min_date, max_date))
    actuals_df = drop_missing(in_period_df.select(*layout.columns), layout.target)
    joined_df = deduplicate_stream(actuals_df, layout.row_key).join(
        issued_df, layout.row_key
    )
    weekly_df = joined_df.withColumn("week_start", week_start(F.col(layout.date)))
    keys = ["model", "week_start"]
    errors_df = score(weekly_df, layout.target, "forecast", keys)
    return upsert_aggregate(errors_df, keys, output, "forecast_errors", every)
