"""Staged gradient boosting, where each stage is an MLlib forest fitted to checkpointed residuals.

Boosting one tree at a time needs a full pass over the data for every level of every tree: 6,000
sequential Spark jobs at the default settings. At a low learning rate, however, the residuals barely
change between trees. The trees in a stage therefore share residuals, each with its own sample of
rows and features, and a single pass grows one level of all of them.

Every task in a pass sends split statistics for every open node, regardless of how few rows it
holds. For deep trees this overhead dominates, so their stages are split into a few forests that
train concurrently, each on the full data in proportionally fewer, larger partitions.

MLlib re-bins the data for every stage and aggregates each row once per tree and level. Large fits
bin the data once and share the aggregation instead; see `BinnedBooster`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import named
from shelfcast.layout import Layout
from shelfcast.models.binned_rows import FeatureBins
from shelfcast.models.binned_trees import grow_stage, leaf_values
from shelfcast.models.tree_nodes import GAIN_TOLERANCE, Scorer, Tree, grow_trees
from shelfcast.operators.features import select_complete_rows
from shelfcast.operators.frames import union_all
from shelfcast.session import run_concurrently
from shelfcast.sources.storage import checkpoint

MAX_DEPTH = 16

# All trees in a stage fit the same residuals, so the sum of their learning rates is capped to
# avoid overshooting.
MAX_STAGE_RATE = 1.0

# Training row count at which the per-row cost of a pass exceeds its scheduling overhead.
BINNED_FROM_ROWS = 100_000

# Checkpoint interval for binned rows. Losing an executor recomputes up to this many stages.
STAGES_PER_CHECKPOINT = 4

# Memory budget for a task's split statistics in one pass. One level of a default stage needs 38 MB.
PASS_MEGABYTES = 64

# A forest with this leaf capacity saturates a pass. Each forest caches its own copy of the data, so
# the number of forests per stage is capped.
FOREST_LEAVES = 4096
MAX_FORESTS = 4

# MLlib samples per partition, so the partition count depends on the row count, not the cluster
# size. Use small partitions up to `FEW_PARTITIONS`, and large ones beyond that.
SMALL_PARTITION_ROWS = 10_000
LARGE_PARTITION_ROWS = 250_000
FEW_PARTITIONS = 8


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for gradient-boosted trees.

    `subsample` is the fraction of rows sampled per tree, and `colsample` the fraction of features
    sampled per split. A leaf needs at least `min_child_weight` sampled rows, and a split must
    reduce their sum of squared errors by at least `gamma`. Each feature is discretized into up to
    `max_bins` quantile bins. Up to `trees_per_stage` trees share residuals; 1 is classic boosting.
    Leaf regularization is unsupported, so a nonzero `reg_alpha` or `reg_lambda` raises an error.
    """

    n_estimators: int = 1000
    max_depth: int = 6
    learning_rate: float = 0.01
    subsample: float = 0.8
    colsample: float = 0.8
    min_child_weight: int = 1
    gamma: float = 0.0
    reg_alpha: float | None = None
    reg_lambda: float | None = None
    max_bins: int = 32
    trees_per_stage: int = 50
    seed: int = 42

    def __post_init__(self):
        if (
            min(self.n_estimators, self.trees_per_stage) < 1
            or not 1 <= self.max_depth <= MAX_DEPTH
        ):
            raise ValueError(
                f"There must be at least one tree a stage, of depth 1 to {MAX_DEPTH}"
            )
        if not all(
            0 < rate <= 1
            for rate in (self.learning_rate, self.subsample, self.colsample)
        ):
            raise ValueError(
                "learning_rate, subsample and colsample must be above 0 and at most 1"
            )
        if (
            self.min_child_weight < 1
            or self.max_bins < 2
            or min(self.gamma, self.seed) < 0
        ):
            raise ValueError(
                "A leaf needs a row and a feature two bins; nothing may be negative"
            )
        if self.reg_alpha or self.reg_lambda:
            raise ValueError("The learner cannot honour reg_alpha or reg_lambda")

    @property
    def stage_size(self) -> int:
        """Number of trees in a full stage. Lower at high learning rates; independent of data."""
        return max(
            min(self.trees_per_stage, int(MAX_STAGE_RATE / self.learning_rate)), 1
        )

    @property
    def max_leaves(self) -> int:
        """Maximum number of leaves across all trees."""
        return self.n_estimators * 2**self.max_depth

    def n_forests(self, n_partitions: int) -> int:
        """Return the number of forests per full stage. Exceeding `n_partitions` has no benefit."""
        n_full_forests = self.stage_size * 2**self.max_depth // FOREST_LEAVES
        return max(min(n_full_forests, MAX_FORESTS, self.stage_size, n_partitions), 1)

    def forest(self, first: int, n_trees: int, n_rows: int) -> RandomForestRegressor:
        """Build the estimator for `n_trees` trees, starting at tree index `first`.

        MLlib's `minInfoGain` is per row, so it can only reject splits that `gamma` would reject in
        every node.
        """
        return RandomForestRegressor(
            featuresCol="_features",
            numTrees=n_trees,
            maxDepth=self.max_depth,
            bootstrap=False,
            subsamplingRate=self.subsample,
            featureSubsetStrategy=str(float(self.colsample)),
            minInstancesPerNode=self.min_child_weight,
            minInfoGain=max(self.gamma / n_rows, GAIN_TOLERANCE),
            maxBins=self.max_bins,
            maxMemoryInMB=PASS_MEGABYTES,
            seed=int(np.random.SeedSequence([self.seed, first]).generate_state(1)[0]),
        )


@dataclass(frozen=True)
class TrainingData:
    """Checkpointed rows with `label`, `_features` and `is_train` columns, reusable across fits."""

    rows: DataFrame
    n_partitions: int
    n_features: int
    n_train: int
    n_validation: int
    mean: float

    def fingerprint(self) -> int:
        """Return an order-sensitive hash of all rows."""
        indexed_df = self.rows.withColumn("place", F.monotonically_increasing_id())
        return indexed_df.agg(F.bit_xor(F.xxhash64(*indexed_df.columns))).first()[0]

    def merged(self, factor: int) -> DataFrame:
        """Merge every `factor` adjacent partitions into one, preserving row order.

        `coalesce` would group partitions by data locality, which would change the trees' samples.
        """
        if min(factor, self.n_partitions) == 1:
            return self.rows
        target_partition = (F.spark_partition_id() / factor).cast("int")
        indexed_df = self.rows.withColumns(
            {"place": F.monotonically_increasing_id(), "target": target_partition}
        )
        repartitioned_df = indexed_df.repartitionById(
            math.ceil(self.n_partitions / factor), "target"
        )
        return checkpoint(
            repartitioned_df.sortWithinPartitions("place").drop("place", "target")
        )


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble the feature columns into an MLlib vector, replacing nulls with NaN."""
    values = (
        F.coalesce(named(name).cast("double"), F.lit(math.nan)) for name in features
    )
    return array_to_vector(F.array(*values))


def prepare_training_data(
    train: DataFrame,
    validation: DataFrame | None,
    layout: Layout,
    features: Sequence[str],
) -> TrainingData:
    """Checkpoint the complete rows. Partitioning and order depend only on the training keys."""
    splits = {True: train} if validation is None else {True: train, False: validation}
    complete_df = union_all(
        select_complete_rows(df, layout, features).select(
            F.struct(*layout.row_key).alias("key"),
            named(layout.target).cast("double").alias("label"),
            feature_vector(features).alias("_features"),
            F.lit(is_train).alias("is_train"),
        )
        for is_train, df in splits.items()
    )
    n_rows, n_train = complete_df.agg(F.count("*"), F.count_if("is_train")).first()
    if not n_train or validation is not None and n_rows == n_train:
        raise ValueError(
            "There are no rows in which the target and all features are present"
        )
    n_small_partitions = min(math.ceil(n_train / SMALL_PARTITION_ROWS), FEW_PARTITIONS)
    n_partitions = max(n_small_partitions, math.ceil(n_train / LARGE_PARTITION_ROWS))
    repartitioned_df = complete_df.repartition(
        n_partitions, "key"
    ).sortWithinPartitions("key")
    checkpointed_df = checkpoint(repartitioned_df.drop("key"))
    label_mean = checkpointed_df.filter("is_train").agg(F.avg("label")).first()[0]
    return TrainingData(
        checkpointed_df,
        n_partitions,
        len(features),
        n_train,
        n_rows - n_train,
        label_mean,
    )


class Booster:
    """Training state: the `trees` grown so far and the residuals after the completed stages.

    Residuals are checkpointed to shared storage after every stage, so losing an executor only
    reruns one stage's tasks. To warm-start from an existing model, pass its `base` and `trees`.
    """

    def __init__(
        self,
        examples: TrainingData,
        settings: TreeSettings,
        base: float | None = None,
        trees: Sequence[Tree] = (),
    ):
        self.examples = examples
        self.settings = settings
        self.base = examples.mean if base is None else base
        self.trees = list(trees)
        df, self._forest_size = self._rows_and_forest_size()
        self._residuals = df.withColumn("label", F.col("label") - self.base)
        self._stage_start = 0

    def grow(self, max_trees: int) -> None:
        """Add trees in shared passes until there are `max_trees` in total or the stage is full."""
        settings, first = self.settings, len(self.trees)
        self._enter_stage_of(first)
        end = min(max_trees, self._stage_start + settings.stage_size)
        forest_size = self._forest_size
        train_df = self._residuals.filter("is_train")

        def fit_forest(start: int) -> list[Tree]:
            forest = settings.forest(
                start, min(forest_size, end - start), self.examples.n_train
            )
            return grow_trees(forest, train_df, settings.learning_rate, settings.gamma)

        forests = run_concurrently(
            train_df.sparkSession, fit_forest, range(first, end, forest_size)
        )
        self.trees += chain.from_iterable(forests)

    def grow_to(self, size: int) -> None:
        """Grow to `size` trees, matching a fresh fit. At most one partial forest is retrained."""
        if size > (n_trees := len(self.trees)):
            del self.trees[
                n_trees - n_trees % self.settings.stage_size % self._forest_size :
            ]
        while len(self.trees) < size:
            self.grow(size)

    def stage_errors(self, loss: str) -> list[float]:
        """Return the mean validation loss after each tree of the latest stage.

        `loss` is either 'squared' or 'absolute'.
        """
        self._enter_stage_of(len(self.trees) - 1)
        return self._stage_scorer().errors(self._residuals.filter("NOT is_train"), loss)

    def close(self) -> None:
        """Unpersist any data cached between stages."""

    def _rows_and_forest_size(self) -> tuple[DataFrame, int]:
        """Return the rows to track row-level residuals for, and the number of trees per forest."""
        n_forests = self.settings.n_forests(self.examples.n_partitions)
        return self.examples.merged(n_forests), math.ceil(
            self.settings.stage_size / n_forests
        )

    def _stage_scorer(self) -> Scorer:
        trees = self.trees[
            self._stage_start : self._stage_start + self.settings.stage_size
        ]
        return Scorer(self._residuals.sparkSession, trees, self.examples.n_features)

    def _enter_stage_of(self, tree_index: int) -> None:
        """Checkpoint the residuals for this tree's stage, applying pending stages in one pass."""
        residuals_df = self._residuals
        while tree_index >= self._stage_start + self.settings.stage_size:
            scored_df = self._stage_scorer().transform(residuals_df)
            residuals_df = scored_df.selectExpr(
                "label - prediction AS label", "_features", "is_train"
            )
            self._stage_start += self.settings.stage_size
        if residuals_df is not self._residuals:
            self._residuals = checkpoint(residuals_df)


class BinnedBooster(Booster):
    """A booster for large datasets that bins the rows once and stores one byte per feature.

    All settings have the same meaning as in `Booster`, and all rows are used. Random sampling
    differs from MLlib's, so the estimated quantiles differ too.
    """

    def __init__(
        self,
        examples: TrainingData,
        settings: TreeSettings,
        base: float | None = None,
        trees: Sequence[Tree] = (),
    ):
        super().__init__(examples, settings, base, trees)
        train_df = examples.rows.filter("is_train")
        self._bins = FeatureBins.of(
            train_df, examples.n_train, settings.max_bins, settings.seed
        )
        self._train, self._validation = (
            _CachedBlocks(examples, is_train, self.base, self._bins, settings)
            for is_train in (True, False)
        )

    def grow(self, max_trees: int) -> None:
        first = len(self.trees)
        stage_size = self.settings.stage_size
        stage_start = first - first % stage_size
        blocks = self._train.after(self.trees[:stage_start])
        n_trees = min(max_trees, stage_start + stage_size) - first
        self.trees += grow_stage(blocks, self._bins, self.settings, first, n_trees)

    def stage_errors(self, loss: str) -> list[float]:
        last_index = len(self.trees) - 1
        stage_start = last_index - last_index % self.settings.stage_size
        if leaf_values(self.trees[stage_start:], self._bins) is None:
            return super().stage_errors(loss)
        blocks = self._validation.after(self.trees[:stage_start])
        loss_sums = self._bins.losses(blocks, self.trees[stage_start:], loss)
        return [total / self.examples.n_validation for total in loss_sums]

    def close(self) -> None:
        self._train.release()
        self._validation.release()

    def _rows_and_forest_size(self) -> tuple[DataFrame, int]:
        return self.examples.rows.filter("NOT is_train"), self.settings.stage_size


class _CachedBlocks:
    """Cached blocks of binned training or validation rows, with residuals updated per stage."""

    def __init__(
        self,
        examples: TrainingData,
        is_train: bool,
        base: float,
        bins: FeatureBins,
        settings: TreeSettings,
    ):
        df = examples.rows.filter(F.col("is_train") == is_train)
        self._rows = df.withColumn("label", F.col("label") - base)
        self._examples = examples
        self._is_train = is_train
        self._bins = bins
        self._settings = settings
        self._cached: list[DataFrame] = []
        self._n_subtracted = self._n_stored = 0

    def after(self, trees: Sequence[Tree]) -> DataFrame:
        """Return the blocks with the residuals after `trees`, which must form complete stages."""
        if self._cached and len(trees) == self._n_subtracted:
            return self._cached[-1]
        self.release(keep=1)
        stage_size = self._settings.stage_size
        stage_starts = range(self._n_subtracted, len(trees), stage_size)
        stages = [
            leaf_values(trees[start : start + stage_size], self._bins)
            for start in stage_starts
        ]
        if None in stages:
            # Trees trained on other data must be scored on raw feature values, not bins.
            blocks = self._packed(trees)
        else:
            blocks = self._cached[-1] if self._cached else self._packed([])
            blocks = self._bins.subtract(blocks, stages) if stages else blocks
        if (
            not self._cached
            or len(trees) >= self._n_stored + STAGES_PER_CHECKPOINT * stage_size
        ):
            blocks, self._n_stored = checkpoint(blocks), len(trees)
        self._cached.append(blocks.persist())
        self._n_subtracted = len(trees)
        return blocks

    def release(self, keep: int = 0) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()

    def _packed(self, trees: Sequence[Tree]) -> DataFrame:
        examples = self._examples
        df = self._rows
        seed = self._settings.seed
        if trees:
            scored_df = Scorer(df.sparkSession, trees, examples.n_features).transform(
                df
            )
            df = scored_df.withColumn("label", F.col("label") - F.col("prediction"))
        n_rows = examples.n_train if self._is_train else examples.n_validation
        return self._bins.pack(df, n_rows, examples.n_partitions, seed, self._is_train)


def create_booster(
    examples: TrainingData,
    settings: TreeSettings,
    base: float | None = None,
    trees: Sequence[Tree] = (),
) -> Booster:
    """Create a `Booster` or `BinnedBooster`, depending on the number of training rows."""
    booster_class = BinnedBooster if examples.n_train >= BINNED_FROM_ROWS else Booster
    return booster_class(examples, settings, base, trees)
