"""Per-series model selection: forecast with the model that has the lowest holdout error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.layout import STORE_SALES
from shelfcast.models.boosted import BoostedTrees
from shelfcast.models.naive import SeasonalNaive
from shelfcast.models.seasonal_trend import SeasonalTrend
from shelfcast.operators.frames import union_all, drop_missing
from shelfcast.plans import inputs
from shelfcast.plans.trees import recursive_forecast, build_store_features
from shelfcast.session import run_concurrently
from shelfcast.settings import Settings
from shelfcast.sources.storage import materialize
from shelfcast.sources.stored import TableFolder

# Maps each candidate model to its error column, in tie-breaking order.
ERROR_COLUMNS = {
    SeasonalNaive.name: "naive_mae",
    SeasonalTrend.name: "seasonal_mae",
    BoostedTrees.name: "trees_mae",
}
SERIES = list(STORE_SALES.keys)


def best_model_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = 30,
    settings: Settings = Settings(),
) -> DataFrame:
    """Backtest the candidate models and return the best model's forecast for each series.

    The last `horizon` calendar days are held out and forecast from the earlier rows. The best model
    for each series then forecasts from the full history. The baseline is always a candidate and is
    the fallback when no model can be scored. Writes the backtest, selected models and forecasts.
    """
    output = TableFolder(spark, output_dir)
    sales = materialize(inputs.read_store_sales(spark, data_dir))
    date = F.col(STORE_SALES.date)
    is_before_holdout = date <= F.date_sub(sales.agg(F.max(date)).scalar(), horizon)
    # Features never look ahead, so the backtest can reuse those built from the full history.
    features = (
        build_store_features(sales, settings)
        if BoostedTrees.name in settings.models
        else None
    )
    holdout_forecasts, final_forecasts = run_concurrently(
        spark,
        lambda train_filter: _forecast_candidates(
            sales, features, train_filter, horizon, settings, output
        ),
        [is_before_holdout, F.lit(True)],
    )
    holdout_df = drop_missing(sales.filter(~is_before_holdout), STORE_SALES.target)
    actuals = holdout_df.toDF(*SERIES, "date", "actual")
    backtest_df = output.write(
        "held_out_forecasts", holdout_forecasts.join(actuals, [*SERIES, "date"], "left")
    )
    best_models = output.write(
        "chosen_models", select_best_models(backtest_df, final_forecasts)
    )
    best_forecasts = final_forecasts.join(best_models, [*SERIES, "model"])
    columns = [
        *SERIES,
        "date",
        "model",
        "forecast",
        "n_scored",
        *ERROR_COLUMNS.values(),
    ]
    return output.write("forecasts", best_forecasts.select(*columns))


def select_best_models(backtest_df: DataFrame, final_forecasts: DataFrame) -> DataFrame:
    """Return each series' best `model`, number of days scored, and MAE per eligible model."""
    errors = backtest_df.groupBy(*SERIES, "model").agg(
        F.count("actual").alias("n"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae"),
    )
    eligible_models = (
        final_forecasts.select(*SERIES, "model")
        .distinct()
        .join(errors, [*SERIES, "model"], "left")
    )
    model, error = F.col("model"), F.col("mae")
    sort_key = F.struct(
        error.isNull(), error, F.array_position(F.lit(list(ERROR_COLUMNS)), model)
    )
    return eligible_models.groupBy(*SERIES).agg(
        F.min_by(model, sort_key).alias("model"),
        F.zeroifnull(F.max(F.when(model == SeasonalNaive.name, F.col("n")))).alias(
            "n_scored"
        ),
        *(
            F.max(F.when(model == name, error)).alias(ERROR_COLUMNS[name])
            for name in ERROR_COLUMNS
        ),
    )


def _forecast_candidates(
    sales: DataFrame,
    features: DataFrame | None,
    train_filter: Column,
    horizon: int,
    settings: Settings,
    output: TableFolder,
) -> DataFrame:
    """Fit each candidate on the rows matching `train_filter` and forecast its eligible series."""
    history = sales.filter(train_filter)
    observed = drop_missing(history, STORE_SALES.target)
    baseline = SeasonalNaive(settings.naive_period).fit(observed, STORE_SALES)
    forecasts = {baseline.name: baseline.forecast(horizon)}
    if SeasonalTrend.name in settings.models:
        seasonal_model = SeasonalTrend(
            settings.seasonal, min_history=settings.min_history
        )
        forecasts[seasonal_model.name] = seasonal_model.fit(
            observed, STORE_SALES
        ).forecast(horizon)
    if features is not None:
        train_features = features.filter(train_filter)
        forecasts[BoostedTrees.name] = recursive_forecast(
            history, train_features, horizon, settings, output
        )
    return materialize(
        union_all(
            df.select(*SERIES, "date", F.lit(name).alias("model"), "forecast")
            for name, df in forecasts.items()
        )
    )
