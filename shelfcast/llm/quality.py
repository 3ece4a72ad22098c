"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al. (KDD 2013), where the L1 penalty keeps the weights sparse.
Shards are trained in parallel, one example at a time, and Spark averages their FTRL accumulators
after each epoch. A score is the sigmoid of the dot product of a text's sparse features and the
weights.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import arrays, rows, tokens
from shelfcast.sources.storage import checkpoint

# A token is a run of letters and digits, or a run of punctuation.
TOKEN_CLASSES = tokens.build_byte_class_table(
    tokens.ASCII_WORD_BYTES + tokens.NON_ASCII_BYTES, tokens.PUNCTUATION_BYTES
)
SHAPE_CLASSES = tokens.build_byte_class_table(
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,",
    b"!?",
    b"#$%&*+<=>@^_|~",
)

# Limits the broadcast FTRL accumulators to 64 MB.
MAX_HASH_BITS = 22


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters.

    `alpha` and `beta` control the per-coordinate learning rate, and `l1` and `l2` are the
    regularisation strengths.
    """

    max_order: int = 2
    hash_bits: int = 18
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    n_epochs: int = 3
    shard_examples: int = 4000

    def __post_init__(self):
        if not 1 <= self.hash_bits <= MAX_HASH_BITS:
            raise ValueError(f"hash_bits must be from 1 to {MAX_HASH_BITS}")
        if (
            min(
                self.max_order,
                self.n_epochs,
                self.shard_examples,
                self.alpha,
                self.beta,
            )
            <= 0
        ):
            raise ValueError("Orders, epochs, shard sizes and rates must be positive")

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised loss, given accumulators `z` and `n`."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


class SparseRows(NamedTuple):
    """A sparse feature matrix in COO format, sorted by `owners`, the row index of each text."""

    owners: np.ndarray
    indices: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality model. The last element of `weights` is the intercept."""

    settings: FtrlSettings
    weights: np.ndarray

    @classmethod
    def fit(
        cls, examples: DataFrame, settings: FtrlSettings = FtrlSettings()
    ) -> QualityClassifier:
        """Train on the output of `labelled.sample_training_examples`.

        If there are no examples, the model scores every text as 0.5.
        """
        n_shards = max(1, math.ceil(examples.count() / settings.shard_examples))
        shuffle_key = F.xxhash64("id", F.lit("order"))
        sharded = examples.withColumn("shard", F.pmod(shuffle_key, F.lit(n_shards)))
        sharded = checkpoint(rows.repartition_and_sort(sharded, "shard", shuffle_key))
        state = np.zeros((2, (1 << settings.hash_bits) + 1))
        for _ in range(settings.n_epochs):
            broadcast_state = examples.sparkSession.sparkContext.broadcast(state)
            train_partition = partial(
                _train_shards, start=broadcast_state, settings=settings
            )
            deltas = sharded.mapInArrow(
                train_partition, "index long, z double, n double"
            )
            summed_deltas = deltas.groupBy("index").sum("z", "n").toArrow()
            index, *sums = (column.to_numpy() for column in summed_deltas.columns)
            state = state.copy()
            state[:, index] += np.array(sums) / n_shards
        return cls(settings, settings.weights(*state))

    def probability(self, text_col: str = "text") -> Column:
        """Return the probability of label 1 for each full text.

        Null and empty texts are scored using only the intercept.
        """
        weights, settings = self.weights, self.settings

        def predict_batch(texts: pa.Array) -> pa.Array:
            margins = np.zeros(len(texts))
            for block in tokens.iter_text_blocks(texts):
                row_ids, indices, values = ngram_features(texts[block], settings)
                margins[block] = np.bincount(row_ids, weights[indices] * values)
            return pa.array(_sigmoid(margins))

        return F.arrow_udf(predict_batch, "double")(rows.clean_text(text_col))

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace the `score` column, keeping all rows, including duplicates.

        Empty input gives empty output. Long texts are processed in chunks, using about 30 MB plus
        a few copies of the text. Chunking does not affect the score.
        """
        return docs.withColumn("score", self.probability(text_col))


def ngram_features(texts: pa.Array, settings: FtrlSettings) -> SparseRows:
    """Return the square roots of each text's relative hashed n-gram frequencies, plus a bias of 1.

    N-grams are built from both tokens and token shapes. A shape encodes how a token starts and ends
    and whether it repeats the previous token, which generalises to out-of-vocabulary words.
    """
    intercept_index = 1 << settings.hash_bits
    chunks = tokens.chunk_long_texts(texts, settings.max_order)
    keys = np.arange(len(texts)) << 32 | intercept_index
    counts = np.ones(len(texts), int)
    for block in tokens.iter_text_blocks(chunks.texts):
        block_keys, block_counts = arrays.unique_counts(
            _hash_ngrams(chunks.texts[block], settings)
        )
        keys = np.append(
            keys, chunks.owners[block][block_keys >> 32] << 32 | block_keys & 0xFFFFFFFF
        )
        counts = np.append(counts, block_counts * chunks.signs[block][block_keys >> 32])
        order = np.argsort(keys, kind="stable")
        run_starts = arrays.run_boundaries(keys[order])[:-1]
        keys = keys[order[run_starts]]
        counts = np.add.reduceat(counts[order], run_starts)
    row_ids = keys[counts > 0] >> 32
    indices = keys[counts > 0] & 0xFFFFFFFF
    frequencies = counts[counts > 0] / np.bincount(keys >> 32, counts)[row_ids]
    return SparseRows(
        row_ids, indices, np.where(indices == intercept_index, 1, np.sqrt(frequencies))
    )


def ftrl_update(
    state: np.ndarray, features: SparseRows, labels, settings: FtrlSettings
) -> None:
    """Update the accumulators z and n (the rows of `state`) in place, one example at a time."""
    z, n = state
    bounds = pairwise(arrays.run_boundaries(features.owners))
    for (start, end), label in zip(bounds, labels, strict=True):
        indices = features.indices[start:end]
        values = features.values[start:end]
        n_old = n[indices]
        weights = settings.weights(z[indices], n_old)
        gradient = (_sigmoid(weights @ values) - label) * values
        n[indices] = n_new = n_old + gradient**2
        z[indices] += (
            gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / settings.alpha * weights
        )


def _hash_ngrams(texts: pa.Array, settings: FtrlSettings) -> np.ndarray:
    """Return each n-gram's feature index, with its text's row index in the upper 32 bits."""
    data, offsets = arrays.unpack_texts(texts)
    starts, ends, row_ids = tokens.split_runs(
        tokens.classify_bytes(data, TOKEN_CLASSES), offsets
    )
    token_hashes = tokens.hash_spans(data, starts, ends)
    byte_classes = tokens.classify_bytes(data, SHAPE_CLASSES)
    shapes = 16 * byte_classes[starts] + 2 * byte_classes[ends - 1]
    keys = []
    shapes[1:] += (token_hashes[1:] == token_hashes[:-1]) & (
        row_ids[1:] == row_ids[:-1]
    )
    for unigrams in (token_hashes, arrays.hash_integers(shapes)):
        ngrams = unigrams
        for shift in range(settings.max_order):
            if shift:
                ngrams = (
                    ngrams[:-1] * arrays.GOLDEN_GAMMA + unigrams[shift:]
                ) * arrays.HASH_MULTIPLIERS[0]
            indices = (ngrams >> (64 - settings.hash_bits)).view(np.int64)
            keys.append(
                (row_ids[shift:] << 32 | indices)[
                    row_ids[shift:] == row_ids[: len(ngrams)]
                ]
            )
    return np.concatenate(keys)


def _train_shards(
    batches: Iterator[pa.RecordBatch], start: Broadcast, settings: FtrlSettings
) -> Iterator[pa.RecordBatch]:
    for shard in arrays.iter_groups(batches, "shard"):
        state = start.value.copy()
        texts = shard["text"].chunk(0)
        labels = shard["label"].to_numpy()
        for block in tokens.iter_text_blocks(texts):
            ftrl_update(
                state, ngram_features(texts[block], settings), labels[block], settings
            )
        delta_z, delta_n = state - start.value
        changed = np.flatnonzero((delta_z != 0) | (delta_n != 0))
        yield pa.record_batch(
            {"index": changed, "z": delta_z[changed], "n": delta_n[changed]}
        )


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)
