"""Walk-forward validation jobs, with support for custom forecasters and feature steps."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.layout import PRODUCT_DEMAND, STORE_SALES, Layout
from shelfcast.models.custom import SeriesForecaster, TabularForecaster
from shelfcast.models.naive import SeasonalNaive
from shelfcast.operators.backtest import FeatureStep, Forecaster, backtest
from shelfcast.operators.evaluation import score
from shelfcast.operators.features import add_calendar, add_lags
from shelfcast.operators.folds import (
    FOLD_BOUND_COLUMNS,
    WalkForward,
    apply_per_split,
    fold_bounds,
    split_label,
    summarize_splits,
    transform_sides,
    add_fold_bounds,
)
from shelfcast.operators.frames import union_all, drop_missing
from shelfcast.plans import inputs
from shelfcast.settings import Settings
from shelfcast.sources.stored import TableFolder


class TrainMeanModel:
    """Example series model that predicts the training mean."""

    def fit(self, dates: pd.Series, values: pd.Series) -> None:
        self.mean = values.mean()

    def predict(self, dates: pd.Series) -> np.ndarray:
        return np.full(len(dates), self.mean)


class GroupMeanModel:
    """Example tabular model that predicts the training mean, grouped by one feature."""

    def __init__(self, feature: str):
        self.feature = feature

    def fit(self, features: pd.DataFrame, values: pd.Series) -> None:
        self.means = values.groupby(features[self.feature]).mean()

    def predict(self, features: pd.DataFrame) -> pd.Series:
        return features[self.feature].map(self.means)


class SimpleLinearModel:
    """Example tabular model that fits a least-squares regression on a single feature."""

    def __init__(self, zero_tolerance: float = 1e-9):
        self.zero_within = zero_tolerance

    def fit(self, features: pd.DataFrame, values: pd.Series) -> None:
        x = features.iloc[:, 0].to_numpy(float)
        y = values.to_numpy(float)
        self.centre, self.level = x.mean(), y.mean()
        x_centred = x - self.centre
        self.slope = (
            x_centred @ (y - self.level) / (x_centred @ x_centred) if np.ptp(x) else 0.0
        )

    def predict(self, features: pd.DataFrame) -> np.ndarray:
        y_pred = self.level + self.slope * (
            features.iloc[:, 0].to_numpy(float) - self.centre
        )
        return np.where(np.abs(y_pred) <= self.zero_within, 0.0, y_pred)


EXAMPLE_FORECASTERS = {
    "train_mean": SeriesForecaster(TrainMeanModel),
    "weekday_mean": TabularForecaster(
        GroupMeanModel, ["day_of_week"], {"feature": "day_of_week"}
    ),
}


def lag_and_mean(side: pd.DataFrame, is_train: bool) -> pd.DataFrame:
    """Example pandas feature step that would leak data if run on train and test rows together."""
    return side.assign(
        lag_1=side["sales"].astype("Int64").shift(), side_mean=side["sales"].mean()
    )


def previous_value(side: DataFrame, layout: Layout, is_train: bool) -> DataFrame:
    """Example Spark feature step that adds `lag_1`, which is null in each split's first row."""
    return add_lags(side, layout, [1])


def walk_forward_folds(
    spark: SparkSession, data_dir: str, folds: WalkForward = WalkForward()
) -> DataFrame:
    """Return the date bounds and row counts of each store series' expanding-window folds."""
    return fold_bounds(
        _split_store_sales(spark, data_dir, folds), STORE_SALES.keys, STORE_SALES.date
    )


def assign_folds(
    spark: SparkSession, data_dir: str, folds: WalkForward = Settings.folds
) -> DataFrame:
    """Return the train and test rows of each fold, using one shared calendar for all products."""
    split = folds.split_shared(inputs.daily(spark, data_dir), "date")
    return split.select("fold", split_label(), "date", "stockcode", "daily_demand")


def fold_layout(
    spark: SparkSession, data_dir: str, folds: WalkForward = Settings.folds
) -> DataFrame:
    """Summarize the date range and size of each train and test split on the shared calendar."""
    split = folds.split_shared(inputs.daily(spark, data_dir), "date")
    return summarize_splits(split, PRODUCT_DEMAND).withColumnRenamed(
        "n_series", "n_skus"
    )


def backtest_by_fold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: WalkForward = WalkForward(),
    forecaster: Forecaster | None = None,
) -> DataFrame:
    """Evaluate a forecaster (weekly seasonal naive by default) per store series and fold.

    Also writes the predictions with their actuals.
    """
    split = add_fold_bounds(_split_store_sales(spark, data_dir, folds), STORE_SALES)
    result = backtest(split, STORE_SALES, forecaster or SeasonalNaive(period=7))
    return result.stored(TableFolder(spark, output_dir)).by_fold()


def custom_forecaster(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forecasters: Mapping[str, Forecaster] = EXAMPLE_FORECASTERS,
    folds: WalkForward = WalkForward(),
) -> DataFrame:
    """Backtest custom forecasters on every store series, with calendar features available.

    Writes the predictions and per-fold metrics.
    """
    output = TableFolder(spark, output_dir)
    split = add_calendar(_split_store_sales(spark, data_dir, folds), STORE_SALES.date)
    model_results = (
        backtest(split, STORE_SALES, forecaster).outcome.withColumn(
            "model", F.lit(name)
        )
        for name, forecaster in forecasters.items()
    )
    fold_key = ["model", *STORE_SALES.keys, "fold"]
    predictions = output.write("predictions", union_all(model_results))
    output.write("fold_metrics", score(predictions, by=fold_key))
    return predictions.select(*fold_key, STORE_SALES.date, "actual", "prediction")


def fold_feature_hook(
    spark: SparkSession,
    data_dir: str,
    step: Callable[[pd.DataFrame, bool], pd.DataFrame] = lag_and_mean,
    added: str = "lag_1 bigint, side_mean double",
    folds: WalkForward = WalkForward(),
) -> DataFrame:
    """Apply a custom feature step to train and test rows separately, per store series and fold."""
    split = _split_store_sales(spark, data_dir, folds)
    base_cols = [
        *STORE_SALES.keys,
        "fold",
        STORE_SALES.date,
        "is_train",
        STORE_SALES.target,
    ]
    transformed = apply_per_split(
        split.select(*base_cols, "position"), STORE_SALES, step, added
    )
    return transformed.drop("position")


def feature_step_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    step: FeatureStep = partial(transform_sides, step=previous_value),
    forecaster: Forecaster = TabularForecaster(SimpleLinearModel, ["lag_1"]),
    folds: WalkForward = WalkForward(),
) -> DataFrame:
    """Backtest a custom feature step and forecaster, returning metrics per store series and fold.

    `n_fitted` counts the training rows with no missing values in the columns added by the step.
    The predictions are written with their actuals and those columns.
    """
    output = TableFolder(spark, output_dir)
    fold_key = [*STORE_SALES.keys, "fold", *FOLD_BOUND_COLUMNS]
    split = add_fold_bounds(_split_store_sales(spark, data_dir, folds), STORE_SALES)
    result = backtest(split, STORE_SALES, forecaster, step).stored(output)
    output.write("failed_folds", result.failures)
    feature_cols = result.split.drop(*split.columns).columns
    complete_train = drop_missing(result.split.where(F.col("is_train")), *feature_cols)
    train_counts = complete_train.groupBy(*fold_key).agg(F.count("*").alias("n_fitted"))
    return train_counts.join(result.by_fold(), fold_key).where(F.col("n") > 0)


def _split_store_sales(
    spark: SparkSession, data_dir: str, folds: WalkForward
) -> DataFrame:
    return folds.split(inputs.read_observed_sales(spark, data_dir), STORE_SALES)
