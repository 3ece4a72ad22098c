"""A global gradient-boosted tree model for all series, trained in stages and scored shuffle-free.

A prediction is the mean training target plus the leaf value from each tree. The model is
persisted as a table of trees, so other tools can also use it for scoring.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from contextlib import closing
from dataclasses import asdict, dataclass, replace
from hashlib import sha256
from itertools import chain
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import NotFittedError, format_error
from shelfcast.functions.values import all_not_null, named, nan_to_null
from shelfcast.layout import Layout
from shelfcast.models import search
from shelfcast.models.batch_scoring import make_batch_scorer
from shelfcast.models.boosting import (
    Booster,
    TrainingData,
    TreeSettings,
    feature_vector,
    prepare_training_data,
    create_booster,
)
from shelfcast.models.tree_nodes import Node, Scorer, Tree
from shelfcast.operators.backtest import outcome_columns
from shelfcast.operators.frames import union_all
from shelfcast.session import run_concurrently
from shelfcast.sources.stored import StoredTable
from shelfcast.sources.tables import literal_table

SEARCH_SPACE = {
    "n_estimators": search.whole(search.log_uniform(100, 2000)),
    "max_depth": search.choice(*range(3, 13)),
    "learning_rate": search.log_uniform(0.001, 0.1),
    "subsample": search.uniform(0.5, 1.0),
    "colsample": search.uniform(0.3, 1.0),
    "min_child_weight": search.choice(*range(1, 11)),
    "gamma": search.uniform(0.0, 5.0),
}

TRIAL_SCHEMA = (
    "trial int, n_estimators int, max_depth int, learning_rate double, subsample double, "
    "colsample double, min_child_weight int, gamma double, reg_alpha double, reg_lambda double, "
    "n_train bigint, n_validation bigint, mae double, is_best boolean"
)

TRAINING_LOG_SCHEMA = "n_estimators int, mae double"

# MLlib scores row by row, which is only fast while the trees fit in the CPU cache.
MAX_NODES_BY_ROW = 20_000

# One row per tree. Each array column holds one field of the tree's nodes; see `Node`.
TREE_SCHEMA = (
    "tree int, base double, node array<int>, feature array<string>, threshold array<double>, "
    "n array<bigint>, gain array<double>, value array<double>"
)


@dataclass(frozen=True)
class EarlyStoppingResult:
    """Summary of a fit with early stopping. Rounds are 1-based and each adds one tree.

    When a model is extended, its existing trees count as rounds but are excluded from
    `validation_curve`.
    """

    n_train: int
    n_validation: int
    max_rounds: int
    rounds_run: int
    best_round: int
    best_rmse: float
    validation_curve: list[float]


@dataclass
class Ensemble:
    """A fitted model, consisting of the initial prediction (`base`) and the `trees`."""

    base: float
    trees: list[Tree]
    scorer: Scorer | None = None
    by_batch: Callable[..., Column] | None = None


class BoostedTrees:
    """Gradient-boosted regression trees that predict a series' target from the given features.

    Rows with a missing feature are excluded from training and get a null prediction.
    """

    name = "boosted_trees"

    def __init__(
        self, features: Sequence[str], settings: TreeSettings = TreeSettings()
    ):
        if not features:
            raise ValueError("Trees need at least one feature")
        self.features = list(features)
        self.settings = settings
        self.stopping: EarlyStoppingResult | None = None
        self._ensemble: Ensemble | None = None

    def params(self) -> dict:
        return asdict(self.settings)

    @property
    def is_fitted(self) -> bool:
        return self._ensemble is not None

    @property
    def ensemble(self) -> Ensemble:
        if self._ensemble is None:
            raise NotFittedError("Fit or load the boosted trees first")
        return self._ensemble

    def fit(
        self,
        train: DataFrame,
        layout: Layout,
        validation: DataFrame | None = None,
        patience: int = 50,
    ) -> BoostedTrees:
        """Fit the model on `train`, with early stopping if `validation` is given.

        Training stops after `patience` trees without a lower validation error. The model is then
        truncated to the best round, and `stopping` holds the summary. No trees are trained past
        the stopping point: a stage pauses where patience would run out and resumes only if the
        error improved.
        """
        booster = create_booster(
            prepare_training_data(train, validation, layout, self.features),
            self.settings,
        )
        return self._finish(booster, patience)

    def extend(
        self,
        train: DataFrame,
        layout: Layout,
        n_estimators: int,
        validation: DataFrame | None = None,
        patience: int = 50,
    ) -> BoostedTrees:
        """Warm-start from a fitted or loaded model and train up to `n_estimators` trees in total.

        The data may be old or new; on the same data, the result matches a single longer fit. With
        `validation`, early stopping works as in `fit`, and the trees are unchanged unless adding
        more lowers the error.
        """
        if n_estimators < len(self.ensemble.trees):
            raise ValueError(f"The model already has {len(self.ensemble.trees)} trees")
        settings = replace(self.settings, n_estimators=n_estimators)
        examples = prepare_training_data(train, validation, layout, self.features)
        booster = create_booster(
            examples, settings, self.ensemble.base, self.ensemble.trees
        )
        return self._finish(booster, patience)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a `prediction` column without triggering a shuffle."""
        ensemble = self.ensemble
        rows = rows.drop("prediction")
        feature_cols = [named(name).cast("double") for name in self.features]
        if sum(map(len, ensemble.trees)) > MAX_NODES_BY_ROW:
            ensemble.by_batch = ensemble.by_batch or make_batch_scorer(ensemble.trees)
            scored_df = rows.withColumn("prediction", ensemble.by_batch(*feature_cols))
        else:
            ensemble.scorer = ensemble.scorer or Scorer(
                rows.sparkSession, ensemble.trees, len(feature_cols)
            )
            assembled_df = rows.withColumn("_features", feature_vector(self.features))
            scored_df = ensemble.scorer.transform(assembled_df).drop("_features")
        is_complete = all_not_null(map(nan_to_null, feature_cols))
        prediction = F.when(is_complete, ensemble.base + F.col("prediction"))
        return scored_df.withColumn("prediction", prediction)

    def importance(self, spark: SparkSession) -> DataFrame:
        """Return each feature's share of total split gain (squared error reduction) and `rank`."""
        gains = dict.fromkeys(self.features, 0.0)
        for node in chain.from_iterable(self.ensemble.trees):
            if node.feature is not None:
                gains[self.features[node.feature]] += node.gain
        total_gain = math.fsum(gains.values()) or 1.0
        ranked = sorted(gains, key=lambda name: (-gains[name] / total_gain, name))
        rows = [
            (name, gains[name] / total_gain, rank)
            for rank, name in enumerate(ranked, 1)
        ]
        return literal_table(spark, rows, "feature string, importance double, rank int")

    def export(self, spark: SparkSession) -> DataFrame:
        """Return the model as a `TREE_SCHEMA` DataFrame, with feature names instead of indices."""
        feature_names = dict(enumerate(self.features))
        rows = []
        for tree_index, tree in enumerate(self.ensemble.trees):
            node_ids, feature_indices, *other_fields = zip(*tree, strict=True)
            rows.append(
                (
                    tree_index,
                    self.ensemble.base,
                    node_ids,
                    [*map(feature_names.get, feature_indices)],
                    *other_fields,
                )
            )
        return literal_table(spark, rows, TREE_SCHEMA)

    def save(self, table: StoredTable) -> None:
        """Write the exported model, with its feature names and settings as table properties."""
        properties = {"features": self.features, "settings": self.params()}
        table.replace(self.export(table.spark), properties)

    @classmethod
    def load(cls, table: StoredTable) -> BoostedTrees:
        if not table.exists():
            raise NotFittedError(f"No model is stored at {table.path}")
        properties = table.properties()
        model = cls(properties["features"], TreeSettings(**properties["settings"]))
        feature_indices = {name: index for index, name in enumerate(model.features)}

        def parse_tree(row: dict) -> Tree:
            other_fields = (row[field] for field in Node._fields[2:])
            return [
                *map(
                    Node,
                    row["node"],
                    map(feature_indices.get, row["feature"]),
                    *other_fields,
                )
            ]

        # Safe to collect: the table size is bounded by the settings, not by the training data.
        rows = table.read().toArrow().sort_by("tree").to_pylist()
        model._ensemble = Ensemble(rows[0]["base"], [*map(parse_tree, rows)])
        return model

    def predict_folds(self, split_df: DataFrame, layout: Layout) -> DataFrame:
        """Fit one global model per fold concurrently and predict each fold's test rows.

        This instance keeps the ensemble of the last successful fold. All series must share a
        calendar, otherwise future data from one series would leak into the forecast of another.
        """
        test_df = split_df.filter(~F.col("is_train"))
        fold_models = {}

        def predict_fold(fold: int) -> DataFrame:
            in_fold = F.col("fold") == fold
            try:
                model = BoostedTrees(self.features, self.settings)
                fold_models[fold] = model.fit(
                    split_df.filter(in_fold & F.col("is_train")), layout
                )
            except Exception as error:
                failure_cols = outcome_columns(
                    layout, F.lit(None), F.lit(format_error(error))
                )
                return test_df.filter(in_fold).select(*failure_cols)
            predictions_df = model.predict(test_df.filter(in_fold))
            return predictions_df.select(*outcome_columns(layout, F.col("prediction")))

        folds = test_df.agg(F.sort_array(F.collect_set("fold"))).first()[0]
        fold_results = run_concurrently(split_df.sparkSession, predict_fold, folds)
        self._ensemble = fold_models[max(fold_models)].ensemble if fold_models else None
        return union_all(
            fold_results or [test_df.select(*outcome_columns(layout, F.lit(None)))]
        )

    def tune(
        self,
        train: DataFrame,
        validation: DataFrame,
        layout: Layout,
        n_trials: int = 30,
        trials_per_fit: int = 3,
        training_log: StoredTable | None = None,
    ) -> DataFrame:
        """Run `n_trials` hyperparameter trials and flag the lowest validation `mae` as `is_best`.

        Trials in each group of `trials_per_fit` differ only in `n_estimators`, so the smaller ones
        are evaluated while training the largest; with 1, every trial differs in all settings. Each
        trial's error is identical to that of a standalone fit. All fits share the same prepared
        data and run largest first, with just enough concurrency to keep the cores busy.

        Each completed fit is appended to `training_log`, if given. An interrupted search then
        reruns only the remaining fits, unless its data or settings have changed.
        """
        examples = prepare_training_data(train, validation, layout, self.features)
        trials = search.sample_trials(
            SEARCH_SPACE, n_trials, self.settings.seed, trials_per_fit
        )
        runs = [replace(self.settings, **trial) for trial in trials]
        run_groups = defaultdict(list)
        for run in sorted(runs, key=lambda run: -run.max_leaves):
            run_groups[replace(run, n_estimators=1)].insert(0, run)

        fingerprint = training_log and examples.fingerprint()
        write_lock = Lock()

        def evaluate_group(
            group: list[TreeSettings],
        ) -> list[tuple[TreeSettings, float]]:
            fit_id = sha256(repr((fingerprint, group)).encode()).hexdigest()
            if training_log and training_log.has(fit_id):
                mae_by_size = dict(training_log.written_by(fit_id).collect())
            else:
                mae_by_size = _errors_by_size(examples, group)
                if training_log:
                    entry_df = literal_table(
                        training_log.spark, mae_by_size.items(), TRAINING_LOG_SCHEMA
                    )
                    with write_lock:
                        training_log.append(entry_df, fit_id)
            return [(run, mae_by_size[run.n_estimators]) for run in group]

        spark = train.sparkSession
        max_workers = (
            math.ceil(spark.sparkContext.defaultParallelism / examples.n_partitions) + 1
        )
        errors = dict(
            chain(
                *run_concurrently(
                    spark, evaluate_group, run_groups.values(), max_workers
                )
            )
        )
        best_run = min(runs, key=errors.get)
        row_counts = (examples.n_train, examples.n_validation)
        rows = [
            (
                trial_index,
                *trial.values(),
                None,
                None,
                *row_counts,
                errors[run],
                run is best_run,
            )
            for trial_index, (trial, run) in enumerate(zip(trials, runs, strict=True))
        ]
        return literal_table(spark, rows, TRIAL_SCHEMA)

    def _finish(self, booster: Booster, patience: int) -> BoostedTrees:
        n_trees = booster.settings.n_estimators
        stopping = None
        with closing(booster):
            if booster.examples.n_validation:
                stopping = _fit_with_early_stopping(booster, patience)
                n_trees = stopping.best_round
            else:
                booster.grow_to(n_trees)
        self.settings, self.stopping = booster.settings, stopping
        self._ensemble = Ensemble(booster.base, booster.trees[:n_trees])
        return self


def _errors_by_size(
    examples: TrainingData, runs: Sequence[TreeSettings]
) -> dict[int, float]:
    """Return validation MAE by tree count. `runs` must differ only in ascending `n_estimators`."""
    errors = {}
    with closing(create_booster(examples, runs[-1])) as booster:
        for run in runs:
            booster.grow_to(run.n_estimators)
            errors[run.n_estimators] = booster.stage_errors("absolute")[-1]
    return errors


def _fit_with_early_stopping(booster: Booster, patience: int) -> EarlyStoppingResult:
    """Train up to `n_estimators` trees, stopping after `patience` without a strictly lower RMSE."""
    if patience < 1:
        raise ValueError("The patience must be at least 1")
    max_rounds = booster.settings.n_estimators
    n_initial = len(booster.trees)
    errors = [math.sqrt(booster.stage_errors("squared")[-1]) if n_initial else math.inf]
    best_round = max(n_initial, 1)
    while (n_before := len(booster.trees)) < (
        stop_round := min(max_rounds, best_round + patience)
    ):
        booster.grow(stop_round)
        errors += map(
            math.sqrt, booster.stage_errors("squared")[n_before - len(booster.trees) :]
        )
        best_round = n_initial + errors.index(min(errors))
    row_counts = booster.examples.n_train, booster.examples.n_validation
    return EarlyStoppingResult(
        *row_counts, max_rounds, len(booster.trees), best_round, min(errors), errors[1:]
    )
