"""Fitting the trend-and-seasonality curve to each series, inside a task.

The model follows Taylor and Letham, "Forecasting at Scale" (2018): a piecewise linear trend with
a Laplace prior on its slope changes, and Fourier terms and other effects with Gaussian priors.
The most probable coefficients are found by damped Gauss-Newton steps.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np

from shelfcast.models.seasonal_sums import MODEL_FORMS, Arrays

# The period of each seasonality, in days.
SEASONAL_PERIODS = {"weekly": 7.0, "yearly": 365.25, "daily": 1.0}
MODES = ("additive", "multiplicative")

# Changepoints lie in this first share of the history. The scales refer to time running from 0 to
# 1 and to values divided by their largest magnitude.
CHANGEPOINT_RANGE = 0.8
TREND_PRIOR_SCALE = 5.0
MIN_NOISE = 1e-4

MAX_ITERATIONS = 100
MAX_STEP_HALVINGS = 11
TOLERANCE = 1e-3

# Fits take their steps together until their sums fill about this much.
MAX_BATCH_BYTES = 16 << 20


@dataclass(frozen=True)
class SeasonalSettings:
    """A larger prior scale lets that part of the model follow the data more closely.

    Each season has as many harmonics as its order says, for every series alike. The one yearly
    wave of the default is safe on a few months of history; whole years can bear about ten. Where
    long and short histories are mixed, two rules can be switched on: `min_cycles` leaves out a
    season of which a series spans fewer periods, and `limit_yearly_order` keeps only the yearly
    harmonics that a series' days pin down.
    """

    yearly_seasonality: bool = True
    weekly_seasonality: bool = True
    daily_seasonality: bool = False
    seasonality_mode: str = "multiplicative"
    changepoint_prior_scale: float = 0.05
    seasonality_prior_scale: float = 10.0
    holidays_prior_scale: float = 10.0
    n_changepoints: int = 25
    yearly_order: int = 1
    weekly_order: int = 3
    daily_order: int = 4
    min_cycles: float = 0.0
    limit_yearly_order: bool = False

    def __post_init__(self):
        if self.seasonality_mode not in MODES:
            raise ValueError(
                f"Unknown mode {self.seasonality_mode!r}; choose from {MODES}"
            )
        scales = [
            value for name, value in vars(self).items() if name.endswith("_scale")
        ]
        orders = [getattr(self, f"{name}_order") for name in SEASONAL_PERIODS]
        if min(scales + orders) <= 0 or self.n_changepoints < 0:
            raise ValueError(
                "Prior scales and orders must be positive, n_changepoints at least 0"
            )


class FitProblem(NamedTuple):
    """One series, reduced to its `sums` per mode, to be fitted once for each of the `trials`.

    Of the coefficients at the `start`, the first `width` are the trend's and the last `n_effects`
    those of holidays and regressors. A constant series has no sums, as the start already fits it.
    `finish` makes the result from each trial's trend coefficients, other coefficients and noise.
    """

    trials: Sequence[SeasonalSettings]
    sums: dict[str, Arrays]
    n_rows: int
    squares: float
    start: np.ndarray
    width: int
    n_effects: int
    finish: Callable[[np.ndarray, np.ndarray, np.ndarray], Any]


def fit_curve(
    days: np.ndarray,
    values: np.ndarray,
    effects: np.ndarray,
    settings: SeasonalSettings,
) -> dict:
    """Fit sorted day numbers and their values. `effects` has a column per holiday or regressor.

    The trend comes back in the units of the values, per day. The other coefficients are in those
    units too when the mode is additive, and are shares of the trend when it is multiplicative.
    """
    return _solve_batch([curve_problem(days, values, effects, settings)])[0]


def curve_problem(
    days: np.ndarray,
    values: np.ndarray,
    effects: np.ndarray,
    settings: SeasonalSettings,
) -> FitProblem:
    """The problem whose result is that of `fit_curve`."""
    scale = _scale(values, effects)
    first_day = days[0]
    last_day = days[-1]
    span, changepoints, trend_basis, parts = _build_design_matrices(
        days, effects, len(days), settings
    )
    names = list(parts)
    ends = np.cumsum([part.shape[1] for part in parts.values()])
    unit = scale if settings.seasonality_mode == "additive" else 1.0

    def finish(trend: np.ndarray, weights: np.ndarray, noise: np.ndarray) -> dict:
        return {
            "first_day": first_day,
            "last_day": last_day,
            "level": trend[0, 0] * scale,
            "slope": trend[0, 1] * scale / span,
            "changepoints": changepoints,
            "slope_changes": trend[0, 2:] * scale / span,
            "noise": noise[0] * scale,
            **dict(zip(names, np.split(weights[0] * unit, ends[:-1]), strict=True)),
        }

    columns = trend_basis, np.hstack(list(parts.values())), effects.shape[1]
    return _build_problem(*columns, values / scale, [settings], finish)


def build_trials_problem(
    days: np.ndarray,
    values: np.ndarray,
    effects: np.ndarray,
    trials: Sequence[SeasonalSettings],
) -> FitProblem:
    """Per trial, what `fit_curve` on the first days, which have `values`, predicts for the others.

    The trials may differ in their mode and prior scales only, so they share their columns.
    """
    n = len(values)
    scale = _scale(values, effects[:n])
    _, _, trend_basis, parts = _build_design_matrices(days, effects, n, trials[0])
    effect_basis = np.hstack(list(parts.values()))
    later_trend = trend_basis[n:].T.copy()
    later_effects = effect_basis[n:].T.copy()
    is_additive = [[trial.seasonality_mode == "additive"] for trial in trials]

    def finish(lines: np.ndarray, weights: np.ndarray, _: np.ndarray) -> np.ndarray:
        trend = lines @ later_trend
        effect = weights @ later_effects
        return (trend + np.where(is_additive, effect, trend * effect)) * scale

    columns = trend_basis[:n], effect_basis[:n], effects.shape[1]
    return _build_problem(*columns, values / scale, trials, finish)


def solve_problems(pose: Callable[..., FitProblem], *arguments: Iterable) -> list:
    """Like `map`: the result of each problem posed, or the error by which that one failed."""
    results, waiting, n_bytes = {}, {}, 0

    def settle(some: dict[int, FitProblem]) -> None:
        try:
            results.update(zip(some, _solve_batch([*some.values()]), strict=True))
        except (ArithmeticError, ValueError) as error:
            results.update(dict.fromkeys(some, error))
            if len(some) > 1:
                for number, problem in some.items():
                    settle({number: problem})

    for number, own in enumerate(zip(*arguments, strict=True)):
        try:
            waiting[number] = problem = pose(*own)
        except (ArithmeticError, ValueError) as error:
            results[number] = error
            continue
        n_bytes += _estimate_bytes(problem)
        if n_bytes >= MAX_BATCH_BYTES:
            settle(waiting)
            waiting, n_bytes = {}, 0
    settle(waiting)
    return [results[number] for number in range(len(results))]


def _scale(values: np.ndarray, effects: np.ndarray) -> float:
    if not (np.isfinite(values).all() and np.isfinite(effects).all()):
        raise ValueError("The series holds infinite values")
    return np.abs(values).max() or 1.0


def _build_design_matrices(
    days: np.ndarray, effects: np.ndarray, n_train: int, settings: SeasonalSettings
) -> tuple[float, np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """The first `n_train` days' span and changepoints, and all days' trend and effect columns."""
    known = days[:n_train]
    span = (known[-1] - known[0]) or 1.0
    changepoints = _select_changepoints(known, settings.n_changepoints)
    ramps = np.maximum(days[:, None] - np.r_[days[0], changepoints], 0.0) / span
    parts = {}
    for name, period in SEASONAL_PERIODS.items():
        order = getattr(settings, f"{name}_order")
        is_used = (
            getattr(settings, f"{name}_seasonality")
            and span >= settings.min_cycles * period
        )
        if name == "yearly" and settings.limit_yearly_order:
            order = min(order, _count_resolvable_harmonics(known, period))
        parts[name] = _fourier_features(days, period, order if is_used else 0)
    parts["effects"] = effects
    return span, changepoints, np.column_stack([np.ones(len(days)), ramps]), parts


def _select_changepoints(days: np.ndarray, wanted: int) -> np.ndarray:
    last = max(int(len(days) * CHANGEPOINT_RANGE) - 1, 0)
    return days[np.linspace(0, last, min(wanted, last) + 1).round().astype(int)[1:]]


def _count_resolvable_harmonics(days: np.ndarray, period: float) -> int:
    """How many harmonics the days pin down, but at least the first.

    A wave that fits half its length into a part of the cycle that was never observed is free to
    swing there, which is exactly where a short history is asked for forecasts.
    """
    phases = np.sort(days % period)
    unobserved = np.diff(phases, append=phases[0] + period).max()
    return max(int(period / (2 * unobserved)), 1)


def _fourier_features(days: np.ndarray, period: float, order: int) -> np.ndarray:
    """The sine and the cosine of each harmonic, alternating."""
    term = np.arange(2 * order)
    angles = np.outer(days % period, term // 2 + 1) * (2 * np.pi / period)
    return np.sin(angles + term % 2 * np.pi / 2)


def _build_problem(
    trend_basis: np.ndarray,
    effect_basis: np.ndarray,
    n_effects: int,
    values: np.ndarray,
    trials: Sequence[SeasonalSettings],
    finish: Callable,
) -> FitProblem:
    (n_rows, width), is_constant = trend_basis.shape, values.min() == values.max()
    modes = () if is_constant else {trial.seasonality_mode for trial in trials}
    sums = {
        mode: MODEL_FORMS[mode].sums(trend_basis, effect_basis, values)
        for mode in modes
    }
    start = np.zeros(width + effect_basis.shape[1])
    start[0] = values[0] if is_constant else values.mean()
    return FitProblem(
        trials, sums, n_rows, values @ values, start, width, n_effects, finish
    )


def _estimate_bytes(problem: FitProblem) -> int:
    """Those of the sums and the equations of all its trials."""
    sums = (
        of
        for trial in problem.trials
        for of in problem.sums.get(trial.seasonality_mode, ())
    )
    return (
        sum(of.nbytes for of in sums)
        + 8 * len(problem.trials) * len(problem.start) ** 2
    )


def _solve_batch(problems: Sequence[FitProblem]) -> list:
    """Each problem's result. All trials of one mode and shape are stacked."""
    found = [
        np.tile(np.r_[each.start, 0.0], (len(each.trials), 1)) for each in problems
    ]
    alike = defaultdict(list)
    for problem, lines in zip(problems, found, strict=True):
        for trial, line in zip(problem.trials, lines, strict=True):
            if problem.sums:
                shape = trial.seasonality_mode, problem.width, len(problem.start)
                alike[shape].append((problem, trial, line))
    for (mode, width, _), fits in alike.items():
        series, trials, lines = zip(*fits, strict=True)
        for line, solution in zip(
            lines, _solve_map_estimates(mode, width, series, trials), strict=True
        ):
            line[:] = solution
    return [
        problem.finish(
            lines[:, : problem.width], lines[:, problem.width : -1], lines[:, -1]
        )
        for problem, lines in zip(problems, found, strict=True)
    ]


def _solve_map_estimates(
    mode: str,
    width: int,
    series: Sequence[FitProblem],
    trials: Sequence[SeasonalSettings],
) -> np.ndarray:
    """Per pair of series and trial: the coefficients of highest posterior, and then the noise.

    The fits take their steps together, but none affects another, and each stops on its own.
    """
    sums = [*map(np.array, zip(*(own.sums[mode] for own in series), strict=True))]
    n, squares = np.array([(own.n_rows, own.squares) for own in series]).T
    found = np.array([own.start for own in series])
    variances = np.zeros(len(series))
    form = MODEL_FORMS[mode]
    size = found.shape[1]
    bends = slice(2, width)
    bend_scale = np.array([[trial.changepoint_prior_scale] for trial in trials], float)
    gaussian = np.zeros_like(found)
    gaussian[:, :2] = TREND_PRIOR_SCALE**-2
    for line, own, trial in zip(gaussian, series, trials, strict=True):
        line[width:] = trial.seasonality_prior_scale**-2
        line[size - own.n_effects :] = trial.holidays_prior_scale**-2

    def evaluate(
        fits: np.ndarray, candidates: np.ndarray, own: Iterable[np.ndarray]
    ) -> Arrays:
        """The cost and the variance of several candidates per fit."""
        unexplained = squares[fits, None] - form.explained(candidates, *own)
        variance = np.maximum(unexplained, 0.0) / n[fits, None] + MIN_NOISE**2
        penalties = gaussian[fits, None] * candidates * candidates / 2
        penalties[..., bends] = np.abs(candidates[..., bends]) / bend_scale[fits, None]
        return n[fits, None] / 2 * np.log(variance) + penalties.sum(axis=2), variance

    running, coefficients = np.arange(len(found)), found.copy()
    cost, variance = (
        np.full(len(found), np.inf),
        evaluate(running, found[:, None], sums)[1][:, 0],
    )
    precision = gaussian.copy()
    dampings = np.r_[0.5 ** np.arange(1, MAX_STEP_HALVINGS + 1), 0.0]
    precision[:, bends] = bend_scale**-2
    for _ in range(MAX_ITERATIONS):
        curvature, pull = form.equations(coefficients, *sums)
        ridge = variance[:, None] * precision
        curvature.reshape(len(running), -1)[:, :: size + 1] += ridge
        step = np.linalg.solve(curvature, (pull - ridge * coefficients)[..., None])[
            ..., 0
        ]
        moved = coefficients + step
        new_cost, variance = (
            of[:, 0] for of in evaluate(running, moved[:, None], sums)
        )
        # A step that does not help is halved until it does, and in the end given up.
        if len(worse := np.flatnonzero(~(new_cost < cost))):
            shorter = coefficients[worse, None] + step[worse, None] * dampings[:, None]
            attempts = evaluate(running[worse], shorter, (of[worse] for of in sums))
            is_enough = (attempts[0] < cost[worse, None]) | (dampings == 0)
            first = np.arange(len(worse)), is_enough.argmax(axis=1)
            for whole, tried in zip(
                (moved, new_cost, variance), (shorter, *attempts), strict=True
            ):
                whole[worse] = tried[first]
        coefficients, cost, goes_on = moved, new_cost, cost - new_cost >= TOLERANCE
        found[running], variances[running] = coefficients, variance
        if not goes_on.all():
            if not goes_on.any():
                break
            state = running, coefficients, cost, variance, *sums
            running, coefficients, cost, variance, *sums = (of[goes_on] for of in state)
        # The Laplace prior acts like a ridge whose strength depends on the current slope change.
        precision = gaussian[running]
        scale = bend_scale[running]
        precision[:, bends] = 1 / (
            scale * (np.abs(coefficients[:, bends]) + 1e-6 * scale)
        )
    return np.column_stack([found, np.sqrt(variances)])
