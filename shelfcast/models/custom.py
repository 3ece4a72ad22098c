"""Adapters for backtesting plain Python models, with a new instance per series and fold.

Wrap a model class in the adapter that matches its fit/predict interface. If the model raises on a
fold, that fold is reported in `BacktestResult.failures` and the remaining folds still run.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.errors import format_error
from shelfcast.layout import Layout
from shelfcast.operators.backtest import BacktestResult, outcome_columns

RESULT_SCHEMA = "_prediction double, _error string, importances array<double>"


class _PerSeriesForecaster(ABC):
    def __init__(
        self, model_class: Callable, settings: Mapping | None, features: Sequence[str]
    ):
        self.model_class = model_class
        self.settings = dict(settings or {})
        self.features = list(features)

    def params(self) -> dict:
        return dict(self.settings)

    def predict_folds(self, split_df: DataFrame, layout: Layout) -> DataFrame:
        passthrough_cols = [*layout.keys, "fold", layout.date, layout.target]
        input_df = split_df.select(
            *dict.fromkeys([*passthrough_cols, *self.features, "is_train"])
        )
        schema = StructType(
            [
                *input_df.select(*passthrough_cols).schema,
                *StructType.fromDDL(RESULT_SCHEMA),
            ]
        )

        def predict_fold(fold_table: pa.Table) -> pa.Table:
            return self._run_fold(
                fold_table.sort_by(layout.date), layout, passthrough_cols
            )

        results_df = input_df.groupBy(*layout.keys, "fold").applyInArrow(
            predict_fold, schema
        )
        outcome_cols = outcome_columns(layout, F.col("_prediction"), F.col("_error"))
        return results_df.select(*outcome_cols, "importances")

    def _run_fold(
        self, fold_table: pa.Table, layout: Layout, passthrough_cols: list[str]
    ) -> pa.Table:
        is_train = fold_table["is_train"].to_numpy()
        data = fold_table.select([layout.date, layout.target, *self.features])
        data = data.to_pandas(date_as_object=False, use_threads=False)
        test_table = fold_table.select(passthrough_cols).filter(~is_train)
        n_test = len(test_table)
        predictions = np.full(n_test, np.nan)
        error_message = None
        importances = None
        try:
            model = self.model_class(**self.settings)
            raw_predictions = self._fit_predict(
                model, data[is_train], data[~is_train], layout
            )
            predictions = np.asarray(raw_predictions, dtype=float).reshape(n_test)
            importances = getattr(model, "feature_importances_", None)
        except Exception as error:
            error_message = format_error(error)
        return (
            test_table.append_column(
                "_prediction", pa.array(predictions, from_pandas=True)
            )
            .append_column("_error", pa.array([error_message] * n_test, pa.string()))
            .append_column(
                "importances", pa.array([importances] * n_test, pa.list_(pa.float64()))
            )
        )

    @abstractmethod
    def _fit_predict(
        self, model, train: pd.DataFrame, test: pd.DataFrame, layout: Layout
    ):
        """Fit the model and predict each test row, without leaking the test targets to it."""


class SeriesForecaster(_PerSeriesForecaster):
    """Adapter for models with `fit(dates, values)` and `predict(dates)` on pandas Series."""

    def __init__(self, model_class: Callable, settings: Mapping | None = None):
        super().__init__(model_class, settings, ())

    def _fit_predict(self, model, train, test, layout):
        model.fit(train[layout.date], train[layout.target])
        return model.predict(test[layout.date])


class TabularForecaster(_PerSeriesForecaster):
    """Adapter for models with `fit(features, values)` and `predict(features)` on pandas DataFrames.

    Rows with missing values are never passed to the model. Test rows with a missing feature get a
    null prediction.
    """

    def __init__(
        self,
        model_class: Callable,
        features: Sequence[str],
        settings: Mapping | None = None,
    ):
        super().__init__(model_class, settings, features)

    def importance(self, result: BacktestResult) -> DataFrame:
        """Return `feature_importances_` from each series' latest fit, if the model exposes them."""
        keys = result.layout.keys
        fitted_df = result.outcome.where(F.isnotnull("importances"))
        latest_df = fitted_df.groupBy(*keys).agg(
            F.max_by("importances", "fold").alias("importance")
        )
        feature_importances = F.arrays_zip(
            F.lit(self.features).alias("feature"), "importance"
        )
        return latest_df.select(*keys, F.inline(feature_importances))

    def _fit_predict(self, model, train, test, layout):
        train = train.dropna()
        model.fit(train[self.features], train[layout.target])
        features = test[self.features]
        is_complete = features.notna().all(axis=1).to_numpy()
        predictions = np.full(len(test), np.nan)
        if is_complete.any():
            predictions[is_complete] = model.predict(features[is_complete])
        return predictions
