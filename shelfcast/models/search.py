"""Hyperparameter sampling and best-trial selection.

All trials are generated up front so that Spark can run them in parallel. They use Latin hypercube
sampling: each hyperparameter's range is divided into as many strata as there are trials, and each
stratum is sampled once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import literal_struct

# Maps a quantile in [0, 1) to a hyperparameter value.
Distribution = Callable[[float], object]


def uniform(low: float, high: float) -> Distribution:
    return lambda quantile: low + quantile * (high - low)


def log_uniform(low: float, high: float) -> Distribution:
    return lambda quantile: low * (high / low) ** quantile


def whole(distribution: Distribution) -> Distribution:
    return lambda quantile: round(distribution(quantile))


def choice(*options) -> Distribution:
    return lambda quantile: options[int(quantile * len(options))]


def sample_trials(
    space: Mapping[str, Distribution],
    n_trials: int,
    seed: int = 42,
    group_size: int = 1,
) -> list[dict]:
    """Sample `n_trials` hyperparameter combinations, deterministically for a given seed.

    With `group_size` above 1, the hypercube is built over groups of trials. Trials in a group
    subdivide its stratum of the first hyperparameter and share the values of all the others.
    """
    if min(n_trials, group_size) < 1:
        raise ValueError("A search needs at least one trial")
    rng = np.random.default_rng(seed)
    n_groups = math.ceil(n_trials / group_size)
    quantiles = {}
    for name in space:
        strata_per_group = 1 if quantiles else group_size
        strata = rng.permutation(n_groups)[:, None] * strata_per_group + np.arange(
            strata_per_group
        )
        samples = (strata + rng.random(strata.shape)) / strata.size
        quantiles[name] = np.broadcast_to(samples, (n_groups, group_size)).ravel()
    return [
        {
            name: distribution(float(quantiles[name][trial]))
            for name, distribution in space.items()
        }
        for trial in range(n_trials)
    ]


def trial_array(
    space: Mapping[str, Distribution], n_trials: int, seed: int = 42
) -> Column:
    """Return the trials as an array of structs, to explode into one row per series and trial."""
    return F.array(*map(literal_struct, sample_trials(space, n_trials, seed)))


def flag_best_trial(trials_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `is_best`, marking the lowest `mae` per series. Ties go to the earliest `trial`."""
    window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("mae"), "trial")
    return trials_df.withColumn("is_best", F.row_number().over(window) == 1)


def select_best_settings(
    trials_df: DataFrame, space: Mapping[str, Distribution], keys: Sequence[str] = ()
) -> DataFrame:
    """Return the best trial's hyperparameters, one row per series."""
    return trials_df.filter("is_best").select(*keys, *space)
