"""Queries that run each corpus operator on a full table with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.credentials import BASE_KINDS, find_secrets
from shelfcast.llm.decontamination import find_contamination
from shelfcast.llm.embedding_dedup import find_near_duplicate_vectors
from shelfcast.llm.filter_audit import (
    audit_filter_orders,
    count_failures,
    heuristic_filters,
)
from shelfcast.llm.labelled import in_fold, sample_training_examples
from shelfcast.llm.licenses import find_licenses
from shelfcast.llm.mixing import mix_sources
from shelfcast.llm.page_labels import label_pages
from shelfcast.llm.quality import QualityClassifier
from shelfcast.llm.repeats import remove_repeated_substrings
from shelfcast.llm.reputation import HostReputation
from shelfcast.llm.simhash import find_near_duplicates
from shelfcast.llm.tables import read_table
from shelfcast.llm.toxicity import ToxicityClassifier
from shelfcast.llm.url_filter import UrlRule, classify_urls
from shelfcast.llm.warc import WebArchive
from shelfcast.sources.storage import make_unique_path

# Mixing weights, cycled over the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)

# (number of folds, fold held out for evaluation) for each classifier.
QUALITY_HOLD_OUT = (4, 2)
TOXICITY_HOLD_OUT = (5, 0)

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors at a cosine similarity threshold of 0.95, keeping the first per cluster."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints are within a Hamming distance of 3."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained on 75% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", *QUALITY_HOLD_OUT)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = QualityClassifier.fit(sample_training_examples(docs, labels, "quality"))
    return _select_predictions(model.score(docs), held_out, threshold=0.7)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses whose notices appear in each document."""
    matches = F.col("license_matches")
    return find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size(matches).cast("long").alias("n_licenses"),
        F.array_join(matches["license"], ",").alias("licenses"),
        F.array_max(matches["containment"]).alias("best_containment"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 13-gram from a benchmark item."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    contamination = find_contamination(docs, items).select("doc_id", "contamination.*")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets by kind and list their spans, including linked parts."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", *(span[f] for f in fields))
        )
        return F.array_join(formatted, ",")

    return find_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive, then read each one back using the archive's index."""
    pages = read_table(spark, data_dir, "pages")
    archive = WebArchive(spark, output_dir or make_unique_path(spark, "archive")).write(
        pages
    )
    return archive.read(archive.find(pages, "url", "page_id")).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and report the number of tokens sampled from each document."""
    return mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS).usage()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained on 80% of the labels."""
    scored = toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return _select_predictions(
        scored, in_fold("doc_id", *TOXICITY_HOLD_OUT), threshold=0.5
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-byte substring found in an earlier document, and summarise the result."""
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to host reputation from labelled pages."""
    pages, docs, labels = (
        read_table(spark, data_dir, t) for t in ("pages", "documents", "labels")
    )
    reputation = HostReputation.fit(label_pages(pages, docs, labels))
    return classify_urls(pages, reputation, URL_RULES).select("page_id", "judgement.*")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every ordering of four heuristic filters and exact deduplication, per language."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    label_flags = labels.selectExpr(
        "doc_id", "quality = 1 AS good", "toxic = 1 AS toxic"
    )
    filters = heuristic_filters()
    audit = audit_filter_orders(
        count_failures(docs, [*filters.values()], label_flags), [*filters, "E"]
    )
    return audit.drop("filter")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityClassifier:
    """Train the toxicity classifier on the labelled documents outside the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(
        ~in_fold("doc_id", *TOXICITY_HOLD_OUT)
    )
    docs = read_table(spark, data_dir, "documents")
    return ToxicityClassifier.fit(sample_training_examples(docs, labels, "toxic"))


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
