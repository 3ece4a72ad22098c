"""Model-agnostic backtesting across all series and folds at once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.metrics import STANDARD_METRICS, MetricSet
from shelfcast.layout import Layout
from shelfcast.operators.evaluation import score
from shelfcast.operators.folds import FOLD_BOUND_COLUMNS, fold_bounds
from shelfcast.sources.storage import materialize
from shelfcast.sources.stored import TableFolder

# Adds feature columns without train/test leakage; see `transform_sides` and `apply_per_split`.
FeatureStep = Callable[[DataFrame, Layout], DataFrame]


class Forecaster(Protocol):
    """Interface that a model must implement to be backtested."""

    def params(self) -> dict:
        """Return the model parameters for experiment tracking."""

    def predict_folds(self, split: DataFrame, layout: Layout) -> DataFrame:
        """Refit on each fold's training rows and return `outcome_columns` for its test rows."""


def outcome_columns(
    layout: Layout, prediction: Column, error: Column | None = None
) -> list[Column | str]:
    """Return the output columns: series keys, `fold`, date, `actual`, `prediction` and `error`.

    `error` is null unless the fold failed to fit.
    """
    return [
        *layout.keys,
        "fold",
        layout.date,
        F.col(layout.target).alias("actual"),
        prediction.cast("double").alias("prediction"),
        (F.lit(None) if error is None else error).cast("string").alias("error"),
    ]


@dataclass(frozen=True)
class BacktestResult:
    """Backtest output, with methods to compute summary metrics."""

    layout: Layout
    split: DataFrame
    outcome: DataFrame

    def stored(self, folder: TableFolder) -> BacktestResult:
        """Fit the models once and write all test rows to the `predictions` table.

        Rows from a failed fold have an `error` instead of a prediction. The returned result
        computes its summaries from the persisted table.
        """
        return replace(self, outcome=folder.write("predictions", self.outcome))

    @property
    def predictions(self) -> DataFrame:
        """Test rows from successful folds, with `actual` and `prediction`."""
        columns = [*self.layout.keys, "fold", self.layout.date, "actual", "prediction"]
        return self.outcome.filter(F.isnull("error")).select(*columns)

    @property
    def failures(self) -> DataFrame:
        """Series and folds that failed to fit, each with its `error`."""
        failed_df = self.outcome.filter(F.isnotnull("error"))
        return failed_df.select(*self.layout.keys, "fold", "error").distinct()

    def by_fold(self, metrics: MetricSet = STANDARD_METRICS) -> DataFrame:
        """Return the fold bounds and metrics per series and fold.

        If `add_fold_bounds` was applied to the split, only `outcome` is read.
        """
        keys = [*self.layout.keys, "fold"]
        if set(FOLD_BOUND_COLUMNS) <= set(self.outcome.columns):
            succeeded_df = self.outcome.filter(F.isnull("error"))
            return score(succeeded_df, by=[*keys, *FOLD_BOUND_COLUMNS], metrics=metrics)
        bounds_df = fold_bounds(self.split, self.layout.keys, self.layout.date)
        scores_df = score(self.predictions, by=keys, metrics=metrics)
        return bounds_df.drop("n_train", "n_test").join(scores_df, keys)

    def by_series(self, metrics: MetricSet = STANDARD_METRICS) -> DataFrame:
        """Return metrics per series, computed on pooled predictions, not averaged over folds."""
        n_folds = F.count_distinct("fold").cast("int").alias("n_folds")
        return score(
            self.predictions, by=self.layout.keys, metrics=metrics, extra=[n_folds]
        )

    def overall(self, metrics: MetricSet = STANDARD_METRICS) -> DataFrame:
        """Return a single row of metrics computed over all predictions."""
        return score(self.predictions, metrics=metrics)


def backtest(
    split: DataFrame,
    layout: Layout,
    forecaster: Forecaster,
    step: FeatureStep | None = None,
) -> BacktestResult:
    """Backtest a forecaster on a split produced by `WalkForward`.

    The optional feature `step` runs once, before fitting. The columns it adds are passed to the
    forecaster and joined onto each prediction in the output.
    """
    features_df = materialize(step(split, layout)) if step else split
    bound_cols = [name for name in FOLD_BOUND_COLUMNS if name in features_df.columns]
    outcome_df = forecaster.predict_folds(features_df, layout.with_keys(*bound_cols))
    if feature_cols := [
        name for name in features_df.columns if name not in split.columns
    ]:
        join_keys = [*layout.keys, "fold", layout.date]
        outcome_df = outcome_df.join(
            features_df.filter(~F.col("is_train")).select(*join_keys, *feature_cols),
            join_keys,
        )
    return BacktestResult(layout, features_df, outcome_df)
