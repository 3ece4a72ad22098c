"""Fold assignment and sampling of labelled training examples for classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import named
from shelfcast.llm import rows
from shelfcast.sources.storage import materialize


def in_fold(id_col: str, n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id string modulo `n_folds` is `fold`. Null ids give false."""
    return F.coalesce(
        F.crc32(named(id_col).cast("string")) % n_folds == fold, F.lit(False)
    )


def sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int = 30_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return a materialized sample of up to `max_examples` documents with `id`, `text` and `label`.

    Labelled documents with the lowest id hashes are selected, so sampling is deterministic. Labels
    other than 0 and 1 are ignored, as are null ids. Conflicting labels for an id resolve to 1.
    """
    texts = rows.select_unique_by_id(docs, id_col, text=rows.clean_text(text_col))
    valid_labels = labels.filter(named(label_col).isin(0, 1))
    labels_by_id = valid_labels.groupBy(named(id_col).cast("long").alias("id"))
    labels_by_id = labels_by_id.agg(
        F.max(named(label_col)).cast("double").alias("label")
    )
    matched_labels = labels_by_id.join(texts.select("id"), "id", "left_semi")
    sampled_labels = materialize(
        matched_labels.orderBy(F.xxhash64("id"), "id").limit(max_examples)
    )
    return materialize(texts.join(rows.broadcast_if_small(sampled_labels), "id"))
