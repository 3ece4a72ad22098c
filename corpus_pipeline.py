"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage consumes the previous stage's output. All but the last preserve the input columns,
regardless of their names, and empty input produces empty output. Null texts are treated as empty.
Long texts are evaluated without truncation. The first two stages process them in chunks; the
others load each text in full, using about ten times its size in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.credentials import redact_secrets
from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.mixing import mix_sources
from shelfcast.llm.queries import SOURCE_WEIGHTS, toxicity_model
from shelfcast.llm.simhash import drop_near_duplicates
from shelfcast.llm.tables import read_table
from shelfcast.sources.storage import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of at least 0.5, based on text only. Empty texts are kept."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs, threshold=0.5)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest ID per near-duplicate cluster.

    Empty texts form a single cluster. Rows with null IDs are kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with at least 5% of their words in benchmark n-grams. Empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and their linked parts, and update `n_chars`. No rows are dropped."""
    return redact_secrets(docs, length_col="n_chars")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix blocks with their `doc_ids`, ignoring duplicate and null IDs."""
    return mix_sources(docs, SOURCE_WEIGHTS).blocks()


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("secret_scan", redact),
    ("source_mixing", mix),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
