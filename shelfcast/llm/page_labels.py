"""Derive web page labels from the labels of the documents extracted from those pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import rows
from shelfcast.sources.storage import materialize

# Matches an article's heading, tags and character references, which extracted text omits.
MARKUP_PATTERN = r"^[^<>]*>|<h1[^<]*</h1>|<[^<>]*>|&#?\w+;"
SPACES_AND_PUNCTUATION = r"[\s\p{Punct}]+"


def label_pages(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `url` and `is_bad` for each page whose article matches a labelled document.

    Pages and documents have no common id, so the join key is a digest of the normalized text. A
    document is bad if any of its duplicates is labelled toxic or low quality. Pages without an
    article are dropped. Only digests are shuffled, and hot keys, such as a text that appears on a
    third of the pages, are handled with a broadcast join.
    """
    is_bad = F.col("quality").eqNullSafe(0) | F.col("toxic").eqNullSafe(1)
    valid_labels = labels.dropna("all", subset=["quality", "toxic"])
    doc_digests = docs.select(
        "doc_id", _normalized_digest(rows.clean_text("text"))
    ).join(valid_labels, "doc_id")
    labels_by_digest = materialize(
        doc_digests.groupBy("wording").agg(F.max(is_bad).alias("is_bad"))
    )

    html_from_article = F.regexp_extract(rows.clean_text("html"), "(?s)<article(.*)", 1)
    article = F.regexp_replace(
        F.substring_index(html_from_article, "</article>", 1), MARKUP_PATTERN, ""
    )
    page_digests = materialize(pages.select("url", _normalized_digest(article)))
    return (
        rows.lookup_join(page_digests, labels_by_digest, "wording")
        .select("url", "is_bad")
        .dropna()
    )


def _normalized_digest(text: Column) -> Column:
    """Hash the text with whitespace and punctuation removed, or return null if nothing remains."""
    normalized = F.regexp_replace(text, SPACES_AND_PUNCTUATION, "")
    return rows.bind_once(
        normalized, lambda x: F.when(x != "", rows.content_hash(x))
    ).alias("wording")
