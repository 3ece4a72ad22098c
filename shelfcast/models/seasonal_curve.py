"""A fitted trend-and-seasonality curve as a struct column: fitting it, and evaluating it.

Only fitting, and scoring the trials of a search, run in Python. Evaluating is built-in expressions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.errors import format_error
from shelfcast.models.seasonal_solver import (
    SEASONAL_PERIODS,
    FitProblem,
    SeasonalSettings,
    curve_problem,
    solve_problems,
    build_trials_problem,
)

_DOUBLE_ARRAY = pa.list_(pa.float64())
CURVE_TYPE = pa.struct(
    {
        **dict.fromkeys(
            ["first_day", "last_day", "level", "slope", "noise"], pa.float64()
        ),
        **dict.fromkeys(
            ["changepoints", "slope_changes", *SEASONAL_PERIODS], _DOUBLE_ARRAY
        ),
        "holiday_types": pa.list_(pa.string()),
        **dict.fromkeys(
            ["holiday_weights", "regressor_means", "regressor_weights"], _DOUBLE_ARRAY
        ),
    }
)
FIT_SCHEMA = pa.schema(
    {"status": pa.string(), "error": pa.string(), "curve": CURVE_TYPE}
)
SCORE_SCHEMA = pa.schema(
    {"_scores": pa.list_(pa.struct({"n": pa.int64(), "mae": pa.float64()}))}
)


def fit_curves(series: DataFrame, min_history: int) -> DataFrame:
    """Replace the `_rows` of each series by `status`, `error` and `curve`, given its `settings`.

    `_rows` is a sorted array of `day`, `value`, `regressors` and `holidays`.
    """

    def outcome(curve: dict | Exception) -> dict:
        if isinstance(curve, Exception):
            return {"status": "failed", "error": format_error(curve)}
        return {"status": "ok", "curve": curve}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            suffices = [len(rows) >= max(min_history, 1) for rows in batch["_rows"]]
            columns = batch["_rows"], batch["settings"].to_pylist()
            curves = iter(
                solve_problems(
                    _build_series_problem, *(compress(of, suffices) for of in columns)
                )
            )
            fits = [
                outcome(next(curves)) if ok else {"status": "too_short"}
                for ok in suffices
            ]
            kept = batch.drop_columns(["_rows"])
            added = pa.RecordBatch.from_pylist(fits, FIT_SCHEMA)
            yield pa.record_batch(
                kept.columns + added.columns, kept.column_names + FIT_SCHEMA.names
            )

    schema = StructType([*series.drop("_rows").schema, *from_arrow_schema(FIT_SCHEMA)])
    return series.mapInArrow(run, schema)


def score_trials(series: DataFrame, trials: Sequence[SeasonalSettings]) -> DataFrame:
    """Replace the `_rows` of each series by `_scores`: per trial, the `mae` on `n` held-out rows.

    The first `n_train` rows are fitted. A fit that fails has no predictions to score.
    """

    def pose(rows: pa.ListScalar, n_train: int) -> FitProblem:
        days, values = (column.to_numpy() for column in rows.values.flatten()[:2])
        effects, *_ = _build_effect_matrix(rows.values, n_train)
        problem = build_trials_problem(days, values[:n_train], effects, trials)

        def finish(*solution: np.ndarray) -> list[dict]:
            misses = np.abs(values[n_train:] - problem.finish(*solution))
            errors = (own[~np.isnan(own)] for own in misses)
            return [
                {"n": len(own), "mae": own.mean() if len(own) else None}
                for own in errors
            ]

        return problem._replace(finish=finish)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unscored = [{"n": 0}] * len(trials)
        for batch in batches:
            found = solve_problems(pose, batch["_rows"], batch["n_train"].to_pylist())
            scores = [unscored if isinstance(own, Exception) else own for own in found]
            kept = batch.drop_columns(["_rows"])
            added = pa.array(scores, SCORE_SCHEMA.types[0])
            yield pa.record_batch(
                [*kept.columns, added], kept.column_names + SCORE_SCHEMA.names
            )

    schema = StructType(
        [*series.drop("_rows").schema, *from_arrow_schema(SCORE_SCHEMA)]
    )
    return series.mapInArrow(run, schema)


def add_components(
    rows: DataFrame, model: Column, day: Column, holidays: Column, regressors: Column
) -> DataFrame:
    """Add the `prediction` of each row's `model`, a struct of settings and curve, and its parts.

    `trend_factor` is what a change of the trend by one unit would do to the prediction.
    """
    curve, today = model["curve"], F.col("_day")
    bends = F.zip_with(
        curve["changepoints"],
        curve["slope_changes"],
        lambda start, change: change * F.greatest(today - start, F.lit(0.0)),
    )
    in_force = F.zip_with(
        curve["holiday_types"],
        curve["holiday_weights"],
        lambda kind, weight: F.when(F.array_contains(holidays, kind), weight).otherwise(
            0.0
        ),
    )
    centred = F.zip_with(
        regressors, curve["regressor_means"], lambda value, mean: value - mean
    )
    weighted = F.zip_with(
        centred, curve["regressor_weights"], lambda value, weight: value * weight
    )
    parts = {
        "trend": curve["level"]
        + curve["slope"] * (today - curve["first_day"])
        + _array_sum(bends),
        **{
            name: _seasonal_component(curve[name], today, period)
            for name, period in SEASONAL_PERIODS.items()
        },
        "_holiday": _array_sum(in_force),
        "_regressor": _array_sum(weighted),
    }
    multiplicative = model["settings"]["seasonality_mode"] == "multiplicative"
    unit = F.when(multiplicative, F.col("trend")).otherwise(1.0)
    effects = sum(map(F.col, (*SEASONAL_PERIODS, "_holiday", "_regressor")))
    totals = {
        "holiday_effect": unit * F.col("_holiday"),
        "regressor_effect": unit * F.col("_regressor"),
        "trend_factor": F.when(multiplicative, 1 + effects).otherwise(1.0),
        "prediction": F.col("trend") + unit * effects,
    }
    rows = rows.withColumn("_day", day).withColumns(parts).withColumns(totals)
    return rows.drop("_day", "_holiday", "_regressor")


def forecast_stddev(curve: Column, day: Column, trend_factor: Column) -> Column:
    """The standard deviation of a forecast for a day after the history.

    It allows for the noise, and for the trend bending as often and as much in future as it did
    in the past: at random times, by Laplace-distributed amounts.
    """
    n_bends = F.size(curve["changepoints"])
    days_ahead = day - curve["last_day"]
    bends_per_day = F.try_divide(n_bends, curve["last_day"] - curve["first_day"])
    typical_bend = F.try_divide(
        _array_sum(F.transform(curve["slope_changes"], F.abs)), n_bends
    )
    trend_variance = F.zeroifnull(
        bends_per_day * 2 * typical_bend**2 * days_ahead**3 / 3
    )
    return F.sqrt(curve["noise"] ** 2 + trend_factor**2 * trend_variance)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _seasonal_component(weights: Column, day: Column, period: float) -> Column:
    angle = F.pmod(day, F.lit(period)) * (2 * math.pi / period)

    def wave(weight: Column, term: Column) -> Column:
        return weight * F.sin(
            angle * (F.shiftright(term, 1) + 1) + term % 2 * (math.pi / 2)
        )

    return _array_sum(F.transform(weights, wave))


def _build_effect_matrix(rows: pa.StructArray, n_train: int) -> tuple[np.ndarray, ...]:
    """A column per holiday type and regressor, and the types, means and deviations behind them.

    Those three stem from the first `n_train` rows alone.
    """
    _, _, regressors, holidays = rows.flatten()
    types, kind = np.unique(
        holidays.flatten().to_numpy(zero_copy_only=False), return_inverse=True
    )
    on_holiday = np.zeros((len(rows), len(types)))
    on_holiday[holidays.value_parent_indices().to_numpy(), kind] = 1.0
    is_seen = on_holiday[:n_train].any(axis=0)

    regressors = regressors.flatten().to_numpy().reshape(len(rows), -1)
    known = regressors[:n_train]
    means = known.mean(axis=0)
    # An infinite deviation turns a constant regressor, and later its weight, into zero.
    deviations = np.where(np.ptp(known, axis=0) > 0, known.std(axis=0), np.inf)

    effects = np.hstack([on_holiday[:, is_seen], (regressors - means) / deviations])
    return effects, types[is_seen], means, deviations


def _build_series_problem(rows: pa.ListScalar, settings: dict) -> FitProblem:
    """The fit of a series' curve, with its holidays and regressors as effect columns."""
    days, values, _, _ = rows.values.flatten()
    chosen = SeasonalSettings(**settings)
    effects, types, means, deviations = _build_effect_matrix(rows.values, len(rows))
    problem = curve_problem(days.to_numpy(), values.to_numpy(), effects, chosen)

    def finish(*solution: np.ndarray) -> dict:
        curve = problem.finish(*solution)
        holiday_weights, regressor_weights = np.split(
            curve.pop("effects"), [len(types)]
        )
        return curve | {
            "holiday_types": list(types),
            "holiday_weights": holiday_weights,
            "regressor_means": means,
            "regressor_weights": regressor_weights / deviations,
        }

    return problem._replace(finish=finish)
