"""Seasonal-trend model jobs for store series, products and countries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.layout import COUNTRY_HOURLY_LAYOUT, PRODUCT_DEMAND, STORE_SALES
from shelfcast.models.search import select_best_settings
from shelfcast.models.seasonal_trend import SEARCH_SPACE, SeasonalTrend
from shelfcast.operators.backtest import backtest
from shelfcast.operators.demand import hourly_demand
from shelfcast.operators.diagnostics import check_intervals
from shelfcast.operators.folds import hold_out
from shelfcast.operators.incremental import earliest_wins
from shelfcast.plans import inputs
from shelfcast.settings import Settings
from shelfcast.sources.storage import materialize
from shelfcast.sources.stored import TableFolder
from shelfcast.sources.tables import read_table

REGRESSORS = ("is_promotion", "unit_price")
PLANNING_CALENDARS = (
    "business_day",
    "weekly",
    "month_start",
    "month_end",
    "quarter_end",
)


def seasonal_trend_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Save a model per store series and decompose its fitted values into trend and seasonality."""
    output = TableFolder(spark, output_dir)
    model = _fit_and_save(
        _build_model(settings), inputs.read_store_sales(spark, data_dir), output
    )
    output.write("skipped_series", model.skipped)
    return model.predict(inputs.read_observed_sales(spark, data_dir)).select(
        *STORE_SALES.columns,
        F.col("prediction").alias("fitted"),
        "trend",
        "weekly",
        "yearly",
    )


def seasonal_trend_forecast(
    spark: SparkSession,
    data_dir: str,
    horizon: int = 30,
    frequency: str = "day",
    settings: Settings = Settings(),
) -> DataFrame:
    """Forecast every store series with an 80% prediction interval."""
    model = _build_model(settings).fit(
        inputs.read_observed_sales(spark, data_dir), STORE_SALES
    )
    return model.forecast(horizon, frequency)


def seasonal_trend_calendar_forecast(
    spark: SparkSession,
    data_dir: str,
    horizon: int = 12,
    frequencies: Sequence[str] = PLANNING_CALENDARS,
    weekday: str = "sunday",
    settings: Settings = Settings(),
) -> DataFrame:
    """Forecast every store series at each calendar frequency, with prediction intervals."""
    model = _build_model(settings).fit(
        inputs.read_observed_sales(spark, data_dir), STORE_SALES
    )
    return model.forecast_calendars(horizon, frequencies, weekday=weekday)


def seasonal_trend_band_check(
    spark: SparkSession,
    data_dir: str,
    horizon: int = 30,
    settings: Settings = Settings(),
) -> DataFrame:
    """Join forecasts to the actuals received later and check prediction interval coverage."""
    forecasts = seasonal_trend_forecast(spark, data_dir, horizon, settings=settings)
    deduplicated = earliest_wins(
        read_table(spark, data_dir, "store_day_updates"), STORE_SALES
    )
    actuals = deduplicated.withColumnRenamed(STORE_SALES.date, "date")
    return check_intervals(forecasts, actuals, replace(STORE_SALES, date="date"))


def seasonal_trend_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Fit and save models on the first 80% of each store series, then predict the holdout."""
    predictions = _predict_holdout(spark, data_dir, output_dir, settings)
    return predictions.select(*STORE_SALES.row_key, "actual", "prediction")


def seasonal_trend_holidays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Predict the last 20% of each store series, fitting one effect per holiday type."""
    holidays = read_table(spark, data_dir, "holidays")
    return _predict_holdout(spark, data_dir, output_dir, settings, holidays).select(
        *STORE_SALES.row_key, "actual", "n_holidays", "prediction", "holiday_effect"
    )


def seasonal_trend_regressors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Forecast the dates in the promotion plan, using promotion and price as regressors.

    Rows that cannot be forecast are written to `days_left_out` with a reason.
    """
    output = TableFolder(spark, output_dir)
    history = inputs.read_store_sales(spark, data_dir, *REGRESSORS)
    model = _fit_and_save(
        _build_model(settings, regressors=REGRESSORS), history, output
    )
    plan = read_table(spark, data_dir, "promo_plan").distinct()
    future = plan.withColumn(STORE_SALES.date, F.col("plan_date"))
    output.write(
        "days_left_out", model.unpredictable(future).select(*plan.columns, "reason")
    )
    forecast = F.col("prediction").alias("forecast")
    return model.predict(future).select(*plan.columns, forecast, "regressor_effect")


def seasonal_trend_tune(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Tune hyperparameters per store series (20 trials by default) and save the best for reuse."""
    output = TableFolder(spark, output_dir)
    history = inputs.read_observed_sales(spark, data_dir)
    trials = _build_model(settings).tune(history, STORE_SALES, settings.seasonal_trials)
    trials = output.write("trials", trials)
    output.write(
        "best_settings", select_best_settings(trials, SEARCH_SPACE, STORE_SALES.keys)
    )
    return trials


def seasonal_trend_tuned_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = 30,
    settings: Settings = Settings(),
) -> DataFrame:
    """Forecast each store series with its tuned hyperparameters and write the forecasts.

    Tuning is expensive and its results go stale slowly, so it only runs if `output_dir` has no
    saved results. Run `seasonal_trend_tune` on the same directory to refresh them.
    """
    output = TableFolder(spark, output_dir)
    if not output.table("best_settings").exists():
        seasonal_trend_tune(spark, data_dir, output.path, settings)
    history = inputs.read_observed_sales(spark, data_dir)
    model = _build_model(settings).fit(
        history, STORE_SALES, output.read("best_settings")
    )
    return output.write("forecasts", model.forecast(horizon))


def seasonal_trend_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Backtest the model on every product with enough history.

    Also writes per-product metrics, products with insufficient history, and any failed folds.
    """
    output = TableFolder(spark, output_dir)
    daily = inputs.stage_daily_units(spark, data_dir)
    split = settings.seasonal_folds.split(daily, PRODUCT_DEMAND)
    result = backtest(split, PRODUCT_DEMAND, SeasonalTrend(settings.seasonal)).stored(
        output
    )
    row_counts = daily.groupBy("stockcode").agg(F.count("*").alias("n_rows"))
    output.write_all(
        {
            "product_metrics": result.by_series(),
            "too_short": row_counts.filter(F.col("n_rows") < settings.min_history),
            "failed_folds": result.failures,
        }
    )
    return result.predictions


def hourly_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = 168,
    frequency: str = "hour",
    daily_seasonality: bool = True,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write hourly demand forecasts per country, by default for a week with daily seasonality."""
    output = TableFolder(spark, output_dir)
    history = hourly_demand(
        inputs.clean(spark, data_dir), COUNTRY_HOURLY_LAYOUT, settings.min_history
    )
    estimator = SeasonalTrend(
        replace(settings.seasonal, daily_seasonality=daily_seasonality)
    )
    estimator.fit(history, COUNTRY_HOURLY_LAYOUT).save(output.table("hourly_models"))
    model = SeasonalTrend.load(output.table("hourly_models"))
    forecast_cols = "forecast", "forecast_lower", "forecast_upper"
    components = "trend", "daily", "weekly", "yearly"
    forecasts = model.forecast_calendars(horizon, [frequency], components=components)
    forecasts = forecasts.join(
        model.models.selectExpr("country", "n_rows AS n_hours"), "country"
    )
    columns = (
        "country",
        F.col("date").alias("hour_start"),
        "n_hours",
        *forecast_cols,
        *components,
    )
    return output.write("hourly_forecasts", forecasts.select(*columns))


def _build_model(settings: Settings, **options) -> SeasonalTrend:
    return SeasonalTrend(settings.seasonal, min_history=settings.min_history, **options)


def _fit_and_save(
    model: SeasonalTrend, history: DataFrame, output: TableFolder
) -> SeasonalTrend:
    table = output.table("seasonal_models")
    model.fit(history, STORE_SALES).save(table)
    return SeasonalTrend.load(table, model.holidays)


def _predict_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    settings: Settings,
    holidays: DataFrame | None = None,
) -> DataFrame:
    history = inputs.read_observed_sales(spark, data_dir)
    split = materialize(
        hold_out(history, STORE_SALES, min_history=settings.min_history)
    )
    estimator = SeasonalTrend(settings.seasonal, holidays)
    model = _fit_and_save(
        estimator, split.filter(F.col("is_train")), TableFolder(spark, output_dir)
    )
    return model.predict(split.filter(~F.col("is_train"))).withColumnRenamed(
        "sales", "actual"
    )
