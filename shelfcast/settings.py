"""Job configuration."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields, is_dataclass, replace
from typing import TypeVar

from shelfcast.functions.metrics import STANDARD_METRICS
from shelfcast.models.boosting import TreeSettings
from shelfcast.models.intermittent import IntermittentRates
from shelfcast.models.seasonal_solver import SeasonalSettings
from shelfcast.operators.features import FeatureSpec
from shelfcast.operators.folds import WalkForward
from shelfcast.operators.inventory import StockPolicy

Section = TypeVar("Section")

MODELS = ("naive_seasonal", "seasonal_trend", "boosted_trees")


@dataclass(frozen=True)
class Settings:
    experiment: str = "demand_forecasting"
    # Maps each dataset name under the data directory to its format: csv, parquet or xlsx.
    datasets: Mapping[str, str] = field(default_factory=dict)
    models: Sequence[str] = MODELS
    metrics: Sequence[str] = tuple(STANDARD_METRICS.names)
    features: FeatureSpec = FeatureSpec()
    folds: WalkForward = WalkForward(n_folds=3, initial=90, horizon=14, step=30)

    # Seasonal naive baseline: its lag in days, and the number of top products whose demand it sums.
    naive_period: int = 7
    n_best_sellers: int = 10

    # Trained models run only on the first `n_learned_folds` folds and require a minimum history.
    seasonal: SeasonalSettings = SeasonalSettings()
    trees: TreeSettings = TreeSettings()
    n_learned_folds: int = 2
    min_history: int = 100
    min_tree_train: int = 50
    min_tree_test: int = 10

    # Hyperparameter tuning before training: set `tune` to True for both trained models, or list
    # model names. Tree trials that differ only in their number of trees share a single fit.
    tune: bool | Sequence[str] = False
    seasonal_trials: int = 20
    tree_trials: int = 30
    tree_trials_per_fit: int = 3

    # Inventory planning.
    stock: StockPolicy = StockPolicy()
    intermittent: IntermittentRates = IntermittentRates()

    def __post_init__(self):
        if not self.models or set(self.models) - set(MODELS):
            raise ValueError(f"Enable one or more of {MODELS}, not {list(self.models)}")
        if not self.metrics:
            raise ValueError("Choose at least one metric")
        if not isinstance(self.tune, bool) and set(self.tune) - set(MODELS[1:]):
            raise ValueError(f"Only {MODELS[1:]} can be tuned, not {list(self.tune)}")

    def tunes(self, model: str) -> bool:
        return self.tune if isinstance(self.tune, bool) else model in self.tune

    @property
    def seasonal_folds(self) -> WalkForward:
        n_folds = min(self.folds.n_folds, self.n_learned_folds)
        return replace(self.folds, n_folds=n_folds, min_history=self.min_history)

    @property
    def tree_folds(self) -> WalkForward:
        min_sizes = {"min_train": self.min_tree_train, "min_test": self.min_tree_test}
        return replace(self.seasonal_folds, **min_sizes)


def apply_overrides(settings: Section, overrides: Mapping) -> Section:
    """Return a copy of `settings` with nested `overrides` (e.g. parsed from YAML) applied."""
    if unknown := set(overrides) - {f.name for f in fields(settings)}:
        raise ValueError(
            f"{type(settings).__name__} has no settings named {sorted(unknown)}"
        )
    changes = {}
    for name, value in overrides.items():
        current = getattr(settings, name)
        changes[name] = (
            apply_overrides(current, value) if is_dataclass(current) else value
        )
    return replace(settings, **changes)
