"""One trend-and-seasonality model per series.

Spark aggregates each series into one row and fits the rows in parallel. The result is a table of
coefficients, which is joined to the input rows at prediction time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import NotFittedError
from shelfcast.functions.dates import to_epoch_days, nth_date_after, horizon_steps
from shelfcast.functions.values import all_not_null, literal_struct
from shelfcast.layout import Layout
from shelfcast.models import search
from shelfcast.models.seasonal_curve import (
    add_components,
    fit_curves,
    forecast_stddev,
    score_trials,
)
from shelfcast.models.seasonal_solver import MODES, SeasonalSettings
from shelfcast.operators.backtest import outcome_columns
from shelfcast.operators.folds import hold_out
from shelfcast.operators.frames import (
    join_group_summary,
    replace_nans_with_nulls,
    repartition_for_compute,
    stack,
    drop_missing,
)
from shelfcast.sources.stored import StoredTable

SEARCH_SPACE = {
    "changepoint_prior_scale": search.log_uniform(0.001, 0.5),
    "seasonality_prior_scale": search.log_uniform(0.1, 20.0),
    "holidays_prior_scale": search.log_uniform(0.1, 20.0),
    "seasonality_mode": search.choice(*MODES),
}


class _FitState(NamedTuple):
    models: DataFrame
    layout: Layout
    regressors: list[str]


class SeasonalTrend:
    """A piecewise linear trend with weekly, yearly and daily seasonality, holidays and regressors.

    `holidays` is a calendar of `holiday_date` and `holiday_type`; each type gets one effect.
    Any `regressors` missing from the history are ignored. Series with fewer than `min_history`
    valid rows are not fitted.
    """

    name = "seasonal_trend"

    def __init__(
        self,
        settings: SeasonalSettings = SeasonalSettings(),
        holidays: DataFrame | None = None,
        regressors: Sequence[str] = (),
        min_history: int = 1,
    ):
        self.settings = settings
        self.holidays = holidays
        self.regressors = list(regressors)
        self.min_history = min_history
        self._fitted: _FitState | None = None

    def params(self) -> dict:
        return asdict(self.settings)

    def fit(
        self, history: DataFrame, layout: Layout, best_trials: DataFrame | None = None
    ) -> SeasonalTrend:
        """Fit every series. Series listed in `best_trials` use their tuned settings.

        Fitting is lazy and runs when an action needs the result. To reuse the models without
        refitting, `save` and `load` them.
        """
        series = self._gather(history, layout)
        if best_trials is not None:
            overrides = best_trials.select(
                *layout.keys, F.struct(*SEARCH_SPACE).alias("_own")
            )
            series = _apply_series_settings(
                join_group_summary(series, overrides, layout.keys)
            )
        models = fit_curves(series, self.min_history)
        self._fitted = _FitState(models, layout, self._regressors_in(history))
        return self

    @property
    def models(self) -> DataFrame:
        """One row per series: `n_rows`, `last_date`, `settings`, `status`, `error` and `curve`."""
        return self._require_fit().models

    @property
    def skipped(self) -> DataFrame:
        """The series without a model. Their status is 'too_short' or 'failed'."""
        models, layout, _ = self._require_fit()
        skipped = models.filter(F.col("status") != "ok")
        return skipped.select(*layout.keys, "n_rows", "status", "error")

    def save(self, table: StoredTable) -> None:
        """Write the models to `table`, overwriting its contents."""
        table.replace(self.models, self._properties())

    def update(
        self, table: StoredTable, label: str = "", **extra_columns: Column
    ) -> None:
        """Upsert the models with `extra_columns`, leaving other series' models unchanged."""
        keys = self._require_fit().layout.keys
        table.upsert(
            self.models.withColumns(extra_columns), keys, label, self._properties()
        )

    @classmethod
    def load(
        cls, table: StoredTable, holidays: DataFrame | None = None
    ) -> SeasonalTrend:
        """Load saved models. If fitted with holidays, they need a calendar for the forecast dates."""
        if not table.exists():
            raise NotFittedError(f"No models are stored at {table.path}")
        properties = table.properties()
        if properties["needs_holidays"] and holidays is None:
            raise ValueError(
                "These models were fitted with holidays; pass a holiday calendar"
            )
        model = cls(holidays=holidays, regressors=properties["regressors"])
        model._fitted = _FitState(
            table.read(), Layout(**properties["layout"]), properties["regressors"]
        )
        return model

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the `prediction` and its components, dropping the rows that `unpredictable` returns.

        `trend`, `holiday_effect` and `regressor_effect` are in units sold. `weekly`, `yearly`
        and `daily` are in units sold in additive mode, and fractions of the trend otherwise.
        """
        _, layout, regressors = self._require_fit()
        valid_df = self._with_models(df).filter(F.isnull("reason"))
        return self._evaluate(valid_df, layout, regressors).drop(
            "reason", "_model", "trend_factor"
        )

    def unpredictable(self, df: DataFrame) -> DataFrame:
        """Return the rows that cannot be predicted.

        Their `reason` is 'no_history', 'too_short', 'failed' or 'missing_regressor'.
        """
        return self._with_models(df).filter(F.isnotnull("reason")).drop("_model")

    def forecast(
        self,
        horizon: int,
        frequency: str = "day",
        coverage: float = 0.8,
        weekday: str = "sunday",
    ) -> DataFrame:
        """Forecast `horizon` steps past each series' last date, with a prediction interval.

        `coverage` is the interval's nominal coverage. For `frequency` and `weekday`, see
        `shelfcast.functions.dates.nth_date_after`.
        """
        rows = self.forecast_calendars(horizon, [frequency], coverage, weekday)
        return rows.drop("frequency", "step").withColumn("model", F.lit(self.name))

    def forecast_calendars(
        self,
        horizon: int,
        frequencies: Sequence[str],
        coverage: float = 0.8,
        weekday: str = "sunday",
        components: Sequence[str] = (),
    ) -> DataFrame:
        """Forecast several frequencies from one fit, with a row per series, `frequency` and `step`.

        Values have the same granularity as the history and are not aggregated over each step.
        `components` lists the `predict` columns to include.
        """
        models, layout, regressors = self._require_fit()
        if regressors:
            raise ValueError(
                f"Future values of {regressors} are needed; pass them to predict"
            )
        last_date = F.col("last_date")
        step = F.col("step")
        dates = {
            name: nth_date_after(last_date, step, name, weekday) for name in frequencies
        }
        steps = models.filter(F.col("status") == "ok").select(
            *layout.keys,
            last_date,
            _model_struct(),
            F.explode(horizon_steps(horizon)).alias("step"),
        )
        future_df = steps.select("*", stack(dates, "frequency", layout.date))
        rows = self._evaluate(future_df, layout, regressors)
        day = to_epoch_days(F.col(layout.date))
        stddev = forecast_stddev(F.col("_model.curve"), day, F.col("trend_factor"))
        half_width = NormalDist().inv_cdf((1 + coverage) / 2) * stddev
        return rows.select(
            *layout.keys,
            "frequency",
            "step",
            F.col(layout.date).alias("date"),
            F.col("prediction").alias("forecast"),
            (F.col("prediction") - half_width).alias("forecast_lower"),
            (F.col("prediction") + half_width).alias("forecast_upper"),
            *components,
        )

    def predict_folds(self, split: DataFrame, layout: Layout) -> DataFrame:
        fold_model = SeasonalTrend(
            self.settings, self.holidays, self.regressors, self.min_history
        )
        fold_model.fit(split.filter(F.col("is_train")), layout.with_keys("fold"))
        test_df = fold_model._with_models(split.filter(~F.col("is_train")))
        rows = self._evaluate(test_df, layout, self._regressors_in(split))
        return rows.select(
            *outcome_columns(layout, F.col("prediction"), F.col("_model.error"))
        )

    def tune(self, history: DataFrame, layout: Layout, n_trials: int = 20) -> DataFrame:
        """Score `n_trials` settings per series, holding out the last 20% for validation.

        Returns one row per series and `trial`; `is_best` marks the one with the lowest `mae`.
        Each series is sent once to a single task, which fits and scores all of its trials.
        """
        regressors = self._regressors_in(history)
        valid_df = drop_missing(history, layout.date, layout.target, *regressors)
        split = hold_out(valid_df, layout, min_history=max(self.min_history, 2))

        sampled_trials = search.sample_trials(SEARCH_SPACE, n_trials)
        series = self._gather(split, layout, F.count_if("is_train").alias("n_train"))
        series = series.filter("n_train > 0").select(*layout.keys, "n_train", "_rows")
        scored = score_trials(
            series, [replace(self.settings, **trial) for trial in sampled_trials]
        )

        trial_params = search.trial_array(SEARCH_SPACE, n_trials)[F.col("trial")]
        trial_scores = scored.select(
            "*", F.posexplode("_scores").alias("trial", "_score")
        ).select(
            *layout.keys,
            "trial",
            *(trial_params[name].alias(name) for name in SEARCH_SPACE),
            "n_train",
            F.col("_score.n").alias("n_validation"),
            "_score.mae",
        )
        return search.flag_best_trial(trial_scores, layout.keys)

    def _properties(self) -> dict:
        _, layout, regressors = self._require_fit()
        properties = {"layout": asdict(layout), "regressors": regressors}
        return properties | {"needs_holidays": self.holidays is not None}

    def _regressors_in(self, history: DataFrame) -> list[str]:
        return [name for name in self.regressors if name in history.columns]

    def _require_fit(self) -> _FitState:
        if self._fitted is None:
            raise NotFittedError("Fit or load the trend-and-seasonality models first")
        return self._fitted

    def _with_holidays(self, rows: DataFrame, date: str) -> DataFrame:
        """Add `_holidays`, the distinct holiday types on each row's date."""
        empty_array = F.array().cast("array<string>")
        if self.holidays is None:
            return rows.withColumn("_holidays", empty_array)
        calendar = (
            drop_missing(self.holidays, "holiday_date", "holiday_type")
            .groupBy(F.col("holiday_date").alias("_listed"))
            .agg(F.collect_set("holiday_type").alias("_holidays"))
        )
        joined_df = rows.join(
            calendar, F.col(date).cast("date") == F.col("_listed"), "left"
        )
        return joined_df.withColumn(
            "_holidays", F.coalesce("_holidays", empty_array)
        ).drop("_listed")

    def _gather(
        self, history: DataFrame, layout: Layout, *extra_aggs: Column
    ) -> DataFrame:
        """Aggregate each series' valid rows into the sorted array `_rows`, plus `extra_aggs`."""
        regressors = self._regressors_in(history)
        is_valid = all_not_null(map(F.col, (layout.date, layout.target, *regressors)))
        row = F.struct(
            to_epoch_days(F.col(layout.date)).alias("day"),
            F.col(layout.target).cast("double").alias("value"),
            _to_double_array(regressors).alias("regressors"),
            F.col("_holidays").alias("holidays"),
        )
        rows = repartition_for_compute(
            self._with_holidays(replace_nans_with_nulls(history), layout.date),
            layout.keys,
        )
        return rows.groupBy(*layout.keys).agg(
            F.count_if(is_valid).alias("n_rows"),
            F.max(F.when(is_valid, F.col(layout.date))).alias("last_date"),
            literal_struct(self.params()).alias("settings"),
            F.sort_array(F.collect_list(F.when(is_valid, row))).alias("_rows"),
            *extra_aggs,
        )

    def _with_models(self, df: DataFrame) -> DataFrame:
        """Join each row to its `_model`, and add a `reason` if it cannot be predicted."""
        models, layout, regressors = self._require_fit()
        if missing := [name for name in regressors if name not in df.columns]:
            raise ValueError(f"The days to predict lack the regressors {missing}")
        status = F.coalesce("_model.status", F.lit("no_history"))
        has_all_regressors = all_not_null(map(F.col, regressors))
        reason = F.when(status != "ok", status).when(
            ~has_all_regressors, "missing_regressor"
        )
        rows = join_group_summary(
            replace_nans_with_nulls(df),
            models.select(*layout.keys, _model_struct()),
            layout.keys,
        )
        return rows.withColumn("reason", reason)

    def _evaluate(
        self, rows: DataFrame, layout: Layout, regressors: Sequence[str]
    ) -> DataFrame:
        """Add the prediction and its components to rows that have a `_model` column."""
        holidays = F.col("_holidays")
        day = to_epoch_days(F.col(layout.date))
        rows = self._with_holidays(rows, layout.date).withColumn(
            "n_holidays", F.size(holidays)
        )
        rows = add_components(
            rows, F.col("_model"), day, holidays, _to_double_array(regressors)
        )
        return rows.drop("_holidays")


def _apply_series_settings(series: DataFrame) -> DataFrame:
    """Override `settings` with the non-null tuned values in the `_own` struct, then drop `_own`."""
    settings = F.col("settings")
    for name in SEARCH_SPACE:
        settings = settings.withField(
            name, F.coalesce(f"_own.{name}", f"settings.{name}")
        )
    return series.withColumn("settings", settings).drop("_own")


def _model_struct() -> Column:
    return F.struct("status", "error", "settings", "curve").alias("_model")


def _to_double_array(names: Sequence[str]) -> Column:
    return F.array(*[F.col(name).cast("double") for name in names]).cast(
        "array<double>"
    )
