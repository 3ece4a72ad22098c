"""Exact duplicate detection by comparing full texts in radix tries.

Texts are range-partitioned into partitions of roughly equal byte size. Each boundary is the
shortest prefix that separates two adjacent sample keys, so boundaries are longer where keys are
dense. A skewed text with more copies than fit in one partition is salted across several, and the
first copy from each is deduplicated in a second pass. Sampling only affects load balancing, never
the result.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import named
from shelfcast.llm import arrays, rows
from shelfcast.llm.radix_trie import RadixTrie, common_prefix_length
from shelfcast.sources.storage import materialize

# Texts that share a prefix of this many bytes are ordered by hash. Together with MAX_RANGES, this
# keeps the boundaries under 70 MB in total. A range too large for one trie is split across several.
MAX_PREFIX_BYTES = 256
MAX_RANGES = 250_000

SAMPLES_PER_TRIE = 256

# Per-row memory overhead in a trie, excluding the text.
ROW_BYTES = 512


def flag_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    trie_bytes: int = 16 << 20,
) -> DataFrame:
    """Replace the text column with `is_duplicate`, true if a row with a smaller id has the same text.

    Null text is treated as empty. Rows tied for the smallest id are not flagged. Rows with a null
    id are never flagged and never cause other rows to be flagged. All rows and other columns are
    preserved, and empty input gives empty output. Texts are scanned twice and shuffled once. Memory
    per task is a small multiple of `trie_bytes` or of the longest text, whichever is larger.
    """
    passthrough_cols = [
        named(name) for name in docs.drop(text_col, "is_duplicate").columns
    ]
    texts = docs.select(
        named(id_col).cast("long").alias("id"),
        rows.clean_text(text_col).cast("binary").alias("text"),
        F.struct(*passthrough_cols).alias("row"),
        F.lit(False).alias("is_duplicate"),
    )
    first_pass = materialize(
        _through_tries(_partition_by_range(texts.filter(F.isnotnull("id")), trie_bytes))
    )
    unresolved = first_pass.filter(F.isnotnull("text"))
    unresolved = unresolved.withColumns(
        {"trie": F.xxhash64("text"), "is_spread": F.lit(False)}
    )
    second_pass = _through_tries(unresolved.repartition("trie"))
    flagged = (
        first_pass.filter(F.isnull("text"))
        .union(second_pass)
        .union(texts.filter(F.isnull("id")))
    )
    return flagged.select("row.*", "is_duplicate")


def range_boundaries(sample: DataFrame, stride: int) -> list[bytes]:
    """Return the shortest separating prefix after every `stride` keys of the sorted sample.

    The separator between equal keys is the key itself, so a hot key yields repeated boundaries.
    Each partition of the sorted sample starts a new range, so no range exceeds `stride` keys.
    """

    def find_separators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (key for batch in batches for key in batch["key"].to_pylist())
        head = list(islice(keys, 1))
        adjacent_pairs = islice(pairwise(chain(head, keys)), stride - 1, None, stride)
        prefixes = [
            upper[: common_prefix_length(lower, upper) + 1]
            for lower, upper in adjacent_pairs
        ]
        yield pa.record_batch({"key": pa.array(head + prefixes, pa.binary())})

    separators = sample.orderBy("key").mapInArrow(find_separators, "key binary")
    return sorted(separators.toArrow()["key"].to_pylist())[1:]


def _partition_by_range(texts: DataFrame, trie_bytes: int) -> DataFrame:
    """Range-partition the texts, adding a `trie` bucket and an `is_spread` flag for salted texts."""
    text_hash = F.xxhash64("text")
    salt = F.xxhash64("id")
    key = F.concat(F.substring("text", 1, MAX_PREFIX_BYTES), F.unhex(F.hex(text_hash)))
    bytes_per_sample = math.ceil(trie_bytes / SAMPLES_PER_TRIE)
    n_samples = (
        F.length("text") + F.pmod(salt, bytes_per_sample) + ROW_BYTES
    ) / bytes_per_sample
    sampled_key = F.explode(F.array_repeat(key, n_samples.cast("int")))
    sample = materialize(texts.filter(n_samples >= 1).select(sampled_key.alias("key")))
    n_keys = max(sample.count(), 1)
    stride = math.ceil(
        n_keys
        / min(
            rows.estimate_partition_count(texts, n_keys * bytes_per_sample), MAX_RANGES
        )
    )
    boundaries = range_boundaries(sample, stride)

    assigned = texts.withColumn(
        "ranges", _find_key_ranges(texts, key, boundaries)
    ).selectExpr(
        *texts.columns,
        f"pmod(xxhash64(text), {math.ceil(stride / SAMPLES_PER_TRIE)}) AS trie",
        "ranges.n > 1 AS is_spread",
        "int(ranges.first + pmod(xxhash64(id, 1), ranges.n)) AS range",
    )
    return assigned.repartitionById(len(boundaries) + 1, "range").drop("range")


def _find_key_ranges(texts: DataFrame, key: Column, boundaries: list[bytes]) -> Column:
    """Return a struct of the `first` range that can contain the key and the count `n` of such ranges."""
    broadcast_boundaries = texts.sparkSession.sparkContext.broadcast(boundaries)

    def lookup_ranges(keys: pa.Array) -> pa.Array:
        first, last = (
            np.array(
                [
                    bisect_fn(broadcast_boundaries.value, key)
                    for key in keys.to_pylist()
                ],
                np.int64,
            )
            for bisect_fn in (bisect_left, bisect_right)
        )
        return pa.StructArray.from_arrays([first, last - first + 1], ["first", "n"])

    return F.arrow_udf(lookup_ranges, "first long, n long")(key)


def _through_tries(dealt: DataFrame) -> DataFrame:
    """Flag duplicates within each trie bucket. Only first copies of salted texts retain their text."""
    schema = dealt.drop("trie", "is_spread").schema.toNullable()
    return dealt.sortWithinPartitions("trie").mapInArrow(
        _flag_duplicates_by_trie, schema
    )


def _flag_duplicates_by_trie(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for group in arrays.iter_groups(batches, "trie"):
        trie, ids = RadixTrie(), group["id"].to_numpy()
        for text, doc_id in zip(group["text"], ids.tolist(), strict=True):
            trie.insert(text.as_py(), doc_id)
        is_duplicate = trie.smallest_ids() < ids
        is_resolved = is_duplicate | ~group["is_spread"].to_numpy()
        texts = group["text"].take(pa.array(np.arange(len(ids)), mask=is_resolved))
        columns = {
            "id": ids,
            "text": texts,
            "row": group["row"],
            "is_duplicate": is_duplicate,
        }
        yield from pa.table(columns).to_batches()
