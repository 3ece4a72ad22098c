"""Schemas and reader for the corpus tables at `<data_dir>/<name>.parquet` (file or directory)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import storage

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    # Evaluation items that must be excluded from training data.
    "benchmark": "item_id bigint, text string",
    # Labels for a subset of the documents; each is 0, 1 or null.
    "labels": "doc_id bigint, quality int, toxic int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema. If it is missing, raise an error naming it."""
    path = storage.require_path(spark, f"{data_dir}/{name}.parquet")
    return spark.read.schema(SCHEMAS[name]).parquet(path)
