"""Benchmark decontamination: detection of document passages that overlap benchmark items.

The items' word windows (n-grams) are compiled into Wu-Manber tables and broadcast, so documents
are scanned without a shuffle. A benchmark too large for a single broadcast is split into
size-limited shards, each scanned separately.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import named
from shelfcast.llm import arrays, rows, tokens
from shelfcast.llm.wu_manber import PatternIndex
from shelfcast.operators.frames import union_all
from shelfcast.sources.storage import materialize

# The table lowercases A-Z and maps non-alphanumeric ASCII bytes to spaces.
WORD_BYTES = tokens.ASCII_WORD_BYTES + tokens.NON_ASCII_BYTES
NORMALIZATION_TABLE = bytes(
    byte if byte in WORD_BYTES else 0x20 for byte in range(256)
).lower()

# Windows are deduplicated and compiled into tables in batches of about this size.
WINDOWS_PER_TABLE = 900_000

HITS_SCHEMA = "struct<n_words: long, spans: array<struct<start: int, end: int>>, items: array<string>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = 13,
    words_per_hit: int = 20,
    shard_bytes: int = 32 << 20,
    name: str = "contamination",
) -> DataFrame:
    """Add or replace a struct column `name` with contamination results for every row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is `window_words` consecutive words of an item, or the whole item if it is shorter. The struct
    holds `n_words`; `spans`, the word ranges that match a window; `n_hit`, the number of words they
    cover; the matching `item_ids`, sorted as strings; and `contaminated`, which is true if at least
    one in `words_per_hit` words is matched.

    Duplicate rows are preserved, and null texts have no words. Items with a null id still match but
    are not listed. Empty input gives empty output. Each text is searched in one piece, using about
    ten times its size in memory. Each scan covers `shard_bytes` of the benchmark, and its tables
    take about nine times that.
    """
    if not 1 <= window_words < 256:
        raise ValueError("A window must have from 1 to 255 words")
    item_id = named(item_id_col).cast("string").alias("id")
    items = benchmark.select(
        item_id, rows.clean_text(item_text_col).alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 32)).first()[0] or 1
    n_shards = math.ceil(total_bytes / shard_bytes)
    text = rows.clean_text(text_col)

    def scan_shard(shard: int) -> Column:
        in_shard = F.pmod(F.xxhash64("id", "text"), F.lit(n_shards)) == shard
        return _scan(items.filter(in_shard), window_words, text)

    first_hits_col, extra_hits_col = (
        rows.unique_column_name(docs, f"{name}_{suffix}") for suffix in ("own", "more")
    )
    hits = F.array(first_hits_col)
    if n_shards > 1:
        key = rows.content_hash(text).alias("key")
        scans = (
            docs.select(key, scan_shard(shard).alias("hits"))
            for shard in range(1, n_shards)
        )
        extra_hits = union_all(
            materialize(scan.filter("size(hits.spans) > 0")) for scan in scans
        )
        extra_hits = extra_hits.groupBy("key").agg(
            F.collect_set("hits").alias("entries")
        )
        docs = rows.join_by_content_hash(docs, text_col, extra_hits, extra_hits_col)
        hits = F.concat(hits, F.coalesce(extra_hits_col, F.array()))
    scanned = docs.withColumn(first_hits_col, scan_shard(0))
    return scanned.withColumn(name, _summary(hits, words_per_hit)).drop(
        first_hits_col, extra_hits_col
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, leaving the rest unchanged."""
    result_col = rows.unique_column_name(docs, "contamination")
    annotated = find_contamination(docs, benchmark, name=result_col, **options)
    return annotated.filter(~F.col(result_col)["contaminated"]).drop(result_col)


class _WindowIndex(NamedTuple):
    """Index of distinct windows of one length, each mapped to the `items` that contain it."""

    tables: tuple
    item_offsets: np.ndarray
    items: np.ndarray


def _summary(hits: Column, words_per_hit: int) -> Column:
    """Combine the hits of all shards."""
    spans = F.sort_array(F.flatten(hits["spans"]))
    n_words = hits[0]["n_words"]

    def accumulate_coverage(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc[0], span["end"])
        return F.array(max_end, acc[1] + max_end - F.greatest(acc[0], span["start"]))

    n_hit = F.aggregate(spans, F.lit([0, 0]), accumulate_coverage)[1].cast("long")
    return F.struct(
        n_words.alias("n_words"),
        spans.alias("spans"),
        n_hit.alias("n_hit"),
        F.sort_array(F.array_distinct(F.array_compact(F.flatten(hits["items"])))).alias(
            "item_ids"
        ),
        ((n_hit > 0) & (n_hit * words_per_hit >= n_words)).alias("contaminated"),
    )


def _scan(items: DataFrame, window_words: int, text: Column) -> Column:
    shard = items.toArrow()
    words, owners = _tokenize(shard["text"])
    encoded = words.dictionary_encode()
    windows = _build_window_indexes(encoded.indices.to_numpy(), owners, window_words)
    # Use plain tuples so that executors can deserialize them without this package installed.
    index = (
        shard["id"].combine_chunks(),
        encoded.dictionary,
        [tuple(entry) for entry in windows],
    )
    index = items.sparkSession.sparkContext.broadcast(index)

    def scan_batch(texts: pa.Array) -> pa.Array:
        blocks = list(tokens.iter_text_blocks(texts, 4 * tokens.BLOCK_BYTES)) or [
            slice(0)
        ]
        return pa.concat_arrays(
            [_find_hits(texts[block], *index.value) for block in blocks]
        )

    return F.arrow_udf(scan_batch, HITS_SCHEMA)(text)


def _tokenize(texts: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return all normalized words and the index of the text that each belongs to."""
    data, offsets = arrays.unpack_texts(texts)
    data = data.translate(NORMALIZATION_TABLE)
    starts, ends, owners = tokens.split_runs(
        np.frombuffer(data, np.uint8) != 0x20, offsets
    )
    return (
        arrays.pack_texts(
            data.translate(None, b" "), arrays.lengths_to_offsets(ends - starts)
        ),
        owners,
    )


def _build_window_indexes(
    words: np.ndarray, owners: np.ndarray, window_words: int
) -> list[_WindowIndex]:
    """Index each window length separately, so short items do not shorten all Wu-Manber shifts."""
    bounds = arrays.run_boundaries(owners)
    lengths = np.minimum(np.diff(bounds), window_words)
    indexes = []
    for length in np.unique(lengths).tolist():
        range_starts = bounds[:-1][lengths == length]
        range_ends = bounds[1:][lengths == length] - length + 1
        for _, starts in arrays.expand_ranges_in_batches(
            range_starts, range_ends, WINDOWS_PER_TABLE
        ):
            windows = np.lib.stride_tricks.sliding_window_view(words, length)[starts]
            _, unique_indices, window_ids = np.unique(
                windows, axis=0, return_index=True, return_inverse=True
            )
            window_item_pairs, _ = arrays.unique_counts(
                window_ids.ravel() << 32 | owners[starts]
            )
            tables = tuple(PatternIndex.compile(words, starts[unique_indices], length))
            postings = (
                arrays.run_boundaries(window_item_pairs >> 32),
                window_item_pairs & 0xFFFFFFFF,
            )
            indexes.append(
                _WindowIndex(tables, *(array.astype(np.int32) for array in postings))
            )
    return indexes


def _find_hits(
    texts: pa.Array, item_ids: pa.Array, vocabulary: pa.Array, windows: list
) -> pa.Array:
    words, owners = _tokenize(texts)
    word_ids = pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
    text_offsets = np.searchsorted(owners, np.arange(len(texts) + 1))
    starts, ends, text_item_pairs = ([np.zeros(0, np.int64)] for _ in range(3))
    for tables, item_offsets, items in windows:
        patterns = PatternIndex(*tables)
        length = patterns.length
        for positions, window_ids in patterns.search(word_ids):
            in_one_text = owners[positions] == owners[positions + length - 1]
            positions = positions[in_one_text]
            window_ids = window_ids[in_one_text]
            starts.append(positions)
            ends.append(positions + length)
            text_window_pairs, _ = arrays.unique_counts(
                owners[positions] << 32 | window_ids
            )
            window_ids = text_window_pairs & 0xFFFFFFFF
            for row, item in arrays.expand_ranges_in_batches(
                *item_offsets[[window_ids, window_ids + 1]]
            ):
                text_item_pairs.append(
                    arrays.unique_counts(
                        text_window_pairs[row] - window_ids[row] + items[item]
                    )[0]
                )

    starts = np.concatenate(starts)
    ends = np.concatenate(ends)
    base_offsets = text_offsets[owners[starts]]
    hit_texts, starts, ends = arrays.merge_spans(
        owners[starts], starts - base_offsets, ends - base_offsets
    )
    text_item_pairs, _ = arrays.unique_counts(np.concatenate(text_item_pairs))
    fields = {
        "n_words": pa.array(np.diff(text_offsets)),
        "spans": arrays.build_list_array(
            hit_texts, len(texts), arrays.build_span_array(starts, ends)
        ),
        "items": arrays.build_list_array(
            text_item_pairs >> 32,
            len(texts),
            item_ids.take(text_item_pairs & 0xFFFFFFFF),
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
