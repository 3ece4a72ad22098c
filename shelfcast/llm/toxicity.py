"""Toxicity classifier using gradient-boosted trees on dense features, with isotonic calibration.

The features use a lexicon of seed words plus words and stems learned from toxic examples in any
language. Examples are assigned to folds by text hash. Each fold is featurized with the lexicon
learned from the other folds, so training densities match those of unseen documents. The final
trees are trained on all folds. Calibration also uses all examples, via out-of-fold scores: each
half of the folds is scored by trees trained only on the other half.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import arrays, rows, tokens
from shelfcast.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    dense_features,
    hash_words,
    vocabulary_of,
)
from shelfcast.operators.frames import union_all
from shelfcast.session import run_concurrently
from shelfcast.sources.storage import checkpoint
from shelfcast.sources.tables import literal_table

# Common English insults.
SEED_LEXICON = (
    "asshole bastard bitch cretin dumbass fuck fucking idiot imbecile jerk loser moron scumbag "
    "shit stupid"
).split()

N_FOLDS = 5
VOTES_PER_EXAMPLE = 3
EXAMPLES_PER_PARTITION = 20_000

# Candidate lexicon terms are sent to every task, so exceeding this limit raises an error.
MAX_CANDIDATES = 2_000_000

# Weight of the raw score in the final score. It breaks ties where the calibration curve is flat.
RAW_SHARE = 0.01


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for the lexicon and the trees.

    A lexicon term must occur in at least `min_support` toxic examples and reach `min_precision`.
    Its weight is the square root of its support. Seed words are credited with `seed_support`.
    """

    seed_lexicon: Sequence[str] = tuple(SEED_LEXICON)
    seed_support: int = 10
    min_support: int = 3
    min_precision: float = 0.8
    n_trees: int = 20
    max_depth: int = 3
    learning_rate: float = 0.3
    seed: int = 42


@dataclass(frozen=True)
class ToxicityClassifier:
    """A fitted toxicity model. Without training data, `trees` is None and every score is 0."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls, examples: DataFrame, settings: ToxicitySettings = ToxicitySettings()
    ) -> ToxicityClassifier:
        """Fit the classifier on the output of `labelled.sample_training_examples`.

        Examples are deduplicated by text, and a text is toxic if any of its duplicates is.
        """
        deduped_df = examples.groupBy("text").agg(F.max("label").alias("label"))
        keyed_df = deduped_df.withColumn("key", F.xxhash64("text"))
        folds_df = checkpoint(
            keyed_df.withColumn("fold", F.pmod("key", F.lit(N_FOLDS)))
        )
        *out_of_fold_lexicons, lexicon = _learn_lexicons(folds_df, settings)

        features = _features(out_of_fold_lexicons, F.col("text"), F.col("fold"))
        features_df = folds_df.select(
            "key", "fold", "label", features.alias("features")
        )
        n_partitions = max(1, math.ceil(folds_df.count() / EXAMPLES_PER_PARTITION))
        features_df = features_df.repartition(n_partitions, "key").sortWithinPartitions(
            "key"
        )
        features_df = checkpoint(features_df.coalesce(n_partitions))
        split_id = F.col("fold") % 2
        if not (n_splits := features_df.select(split_id).distinct().count()):
            return cls(lexicon)

        def fit_trees(train_filter: Column) -> GBTClassificationModel:
            return GBTClassifier(
                maxIter=settings.n_trees,
                maxDepth=settings.max_depth,
                stepSize=settings.learning_rate,
                maxBins=256,
                minInstancesPerNode=3,
                seed=settings.seed,
            ).fit(features_df.filter(train_filter))

        split_filters = [split_id == 0, split_id == 1] if n_splits == 2 else []
        *split_models, trees = run_concurrently(
            folds_df.sparkSession, fit_trees, [*split_filters, F.lit(True)]
        )
        raw_score = vector_to_array("probability")[1].alias("features")
        holdout_scores = [
            model.transform(features_df.filter(~train_filter)).select(
                "label", raw_score
            )
            for train_filter, model in zip(split_filters, split_models, strict=True)
        ]
        # Anchor points keep the calibration curve defined on [0, 1] even with very few examples.
        anchors_df = literal_table(
            folds_df.sparkSession, [(0, 0), (1, 1)], "label double, features double"
        )
        return cls(
            lexicon,
            trees,
            IsotonicRegression().fit(union_all([*holdout_scores, anchors_df])),
        )

    def score(
        self, docs: DataFrame, text_col: str = "text", name: str = "score"
    ) -> DataFrame:
        """Add column `name` with the calibrated probability that each row's full text is toxic.

        Null and empty texts score 0, and empty input returns an empty result. An existing `name`
        column is replaced; all other columns and all rows, including duplicates, are preserved.
        Long texts are processed in chunks, which needs about 30 MB plus a few copies of the text
        and gives exactly the same score as processing them whole.
        """
        if self.trees is None:
            return docs.withColumn(name, F.lit(0.0))
        temp_cols = [
            rows.unique_column_name(docs, f"{name}_{suffix}")
            for suffix in ("in", "raw", "out")
        ]
        (features_col, raw_col, calibrated_col), text = temp_cols, rows.clean_text(
            text_col
        )
        trees = (
            self.trees.copy().setFeaturesCol(features_col).setProbabilityCol(raw_col)
        )
        trees.setRawPredictionCol("").setPredictionCol("")
        calibrator = self.calibration.copy().setFeaturesCol(raw_col).setFeatureIndex(1)
        features_df = docs.withColumn(
            features_col, _features([self.lexicon], text, F.lit(0))
        )
        scored_df = calibrator.setPredictionCol(calibrated_col).transform(
            trees.transform(features_df)
        )
        blended_score = (1 - RAW_SHARE) * F.col(
            calibrated_col
        ) + RAW_SHARE * vector_to_array(F.col(raw_col))[1]
        score = F.when(text == "", 0.0).otherwise(blended_score)
        return scored_df.withColumn(name, score).drop(*temp_cols)

    def drop_toxic(
        self, docs: DataFrame, text_col: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Return the rows that score below `threshold`, unchanged."""
        score_col = rows.unique_column_name(docs, "toxicity")
        return (
            self.score(docs, text_col, score_col)
            .filter(F.col(score_col) < threshold)
            .drop(score_col)
        )


def _learn_lexicons(folds_df: DataFrame, settings: ToxicitySettings) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon learned from all folds."""
    term_stats = (
        _find_candidate_terms(folds_df, settings)
        .limit(MAX_CANDIDATES + 1)
        .toArrow()
        .sort_by("term")
    )
    if len(term_stats) > MAX_CANDIDATES:
        raise ValueError("Too many terms qualify for the lexicon; raise min_support")
    candidates = Lexicon(term_stats["term"].to_numpy(), term_stats["odds"].to_numpy())
    vote_fn = partial(_vote_for_terms, candidates=candidates)
    votes = (
        folds_df.filter("label = 1")
        .mapInArrow(vote_fn, "row long, fold long")
        .distinct()
        .toArrow()
    )
    fold_votes = np.zeros((len(term_stats), N_FOLDS + 1), int)
    fold_votes[votes["row"].to_numpy(), votes["fold"].to_numpy()] = 1
    is_selected = fold_votes.sum(axis=1, keepdims=True) > fold_votes

    seed_terms = hash_words(settings.seed_lexicon)
    terms, term_indices = np.unique(
        np.append(candidates.terms, seed_terms), return_inverse=True
    )
    support = np.zeros((len(terms), N_FOLDS + 1))
    support[term_indices[: len(term_stats)]] = (
        np.reshape(term_stats["n"].to_pylist(), fold_votes.shape) * is_selected
    )
    support[term_indices[len(term_stats) :]] += settings.seed_support
    has_support = support.any(axis=1)
    # Multiples of 1/8 sum exactly in floating point, so features do not depend on batch contents.
    return [
        Lexicon(terms[has_support], np.round(8 * np.sqrt(column)) / 8)
        for column in support[has_support].T
    ]


def _find_candidate_terms(folds_df: DataFrame, settings: ToxicitySettings) -> DataFrame:
    """Return each `term` with its toxicity `odds` and per-lexicon support `n` (0 if ineligible)."""
    counts_df = folds_df.mapInArrow(_count_terms, "term long, cell long, n long")
    cell_sums = [
        F.sum(F.when(F.col("cell") == k, F.col("n")).otherwise(0))
        for k in range(2 * N_FOLDS)
    ]
    totals_df = counts_df.groupBy("term").agg(F.array(*cell_sums).alias("cells"))

    def count_out_of_fold(fold: int) -> list[Column]:
        cell_offsets = [
            2 * other_fold for other_fold in range(N_FOLDS) if other_fold != fold
        ]
        return [
            sum(F.col("cells")[offset + label] for offset in cell_offsets)
            for label in (0, 1)
        ]

    def compute_out_of_fold_support(fold: int) -> Column:
        n_clean, n_toxic = count_out_of_fold(fold)
        is_precise = n_toxic >= settings.min_precision * (n_toxic + n_clean)
        return F.when(
            is_precise & (n_toxic >= settings.min_support), n_toxic
        ).otherwise(0)

    n_clean, n_toxic = count_out_of_fold(N_FOLDS)
    supports = F.array(*map(compute_out_of_fold_support, range(N_FOLDS + 1))).alias("n")
    terms_df = totals_df.select(
        "term", (n_toxic / (n_clean + 1)).alias("odds"), supports
    )
    return terms_df.filter(F.array_max("n") > 0)


def _vote_for_terms(
    batches: Iterator[pa.RecordBatch], candidates: Lexicon
) -> Iterator[pa.RecordBatch]:
    """Yield the row indices of each example's highest-weighted candidates, along with its fold.

    Near-duplicates of a toxic text turn all its rare words into candidates. Those words get no
    votes, because they always co-occur with higher-weighted terms.
    """
    for batch in batches:
        for block in tokens.iter_text_blocks(batch["text"]):
            words = vocabulary_of(batch["text"][block])
            use_stem = candidates.weigh(words.stems) >= candidates.weigh(words.whole)
            terms = np.where(use_stem, words.stems, words.whole)
            indices = arrays.find_sorted(candidates.terms, terms)
            text_ids, indices = np.unique(
                [words.owners[indices >= 0], indices[indices >= 0]], axis=1
            )
            indices = indices[np.lexsort([-candidates.weights[indices], text_ids])]
            is_top = (
                np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids)
                < VOTES_PER_EXAMPLE
            )
            folds = batch["fold"][block].take(text_ids[is_top])
            yield pa.record_batch({"row": indices[is_top], "fold": folds})


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency of each word and stem per cell, i.e. per (fold, label) pair."""
    for batch in batches:
        cells = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy().astype(
            np.int64
        )
        for block in tokens.iter_text_blocks(batch["text"], 4 * tokens.BLOCK_BYTES):
            words = vocabulary_of(batch["text"][block])
            text_ids = np.tile(words.owners, 2)
            occurrences = {
                "term": np.append(words.whole, words.stems),
                "cell": cells[block][text_ids],
            }
            grouped = pa.table({**occurrences, "owner": text_ids}).group_by(
                [*occurrences, "owner"], False
            )
            counts = (
                grouped.aggregate([])
                .group_by([*occurrences], False)
                .aggregate([([], "count_all")])
            )
            yield from counts.rename_columns({"count_all": "n"}).to_batches()


def _features(
    lexicons: Sequence[Lexicon], text: Column, lexicon_index: Column
) -> Column:
    """Compute each text's feature vector using the lexicon at `lexicon_index`."""

    def featurize_batch(texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        matrix = np.zeros((len(texts), len(FEATURES)))
        for index, lexicon in enumerate(lexicons):
            row_indices = np.flatnonzero(lexicon_indices.to_numpy() == index)
            selected_texts = (
                texts if len(row_indices) == len(texts) else texts.take(row_indices)
            )
            for block in tokens.iter_text_blocks(selected_texts):
                matrix[row_indices[block]] = dense_features(
                    selected_texts[block], lexicon
                )
        return arrays.build_list_array(
            np.arange(matrix.size) // len(FEATURES), len(texts), matrix.ravel()
        )

    return array_to_vector(
        F.arrow_udf(featurize_batch, "array<double>")(text, lexicon_index)
    )
