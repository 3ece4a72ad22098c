"""Exact substring deduplication across documents using suffix arrays.

A window is a substring of `min_length` bytes. Identical windows are adjacent in the suffix array
of a string collection, which `collection_bwt` builds column by column. A single suffix array for
the whole corpus would run in one task, so Spark first partitions the text into small collections
that co-locate identical windows:

1. Compute each window's anchor (minimizer): the minimum hash over its substrings of about half its
   length. Identical windows share an anchor, and consecutive windows with the same anchor form a
   segment.
2. Count anchors across all documents. An anchor found in only one document cannot mark a duplicate.
3. Shuffle the remaining segments by anchor. To avoid skew, segments with a hot anchor are split
   into individual windows, which are shuffled by their own hash.
4. Sort the suffixes of segments that share a shuffle key with another document, and emit the
   windows that share a run of long common prefixes with an earlier document.

Each string enters a collection only once: identical documents (by SHA-256) and identical segments
are deduplicated first, and later copies are marked as duplicates in full. All other hashes only
determine where bytes are compared, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm import arrays, collection_bwt, files, rows, tokens
from shelfcast.operators.frames import union_all
from shelfcast.sources import storage

SLICE_BYTES = 1 << 16
STRINGS_PER_COLLECTION = 16_384

# An anchor packs a bucket into the upper 32 bits and a tag into the lower 32. Its weight within a
# group is twice its segment count, plus one if the segments come from multiple documents.
ANCHOR_COUNTS_SCHEMA = "bucket long, group long, tags array<int>, weights array<int>"
SHARED_ANCHORS_SCHEMA = "group long, shared array<long>, crowded array<long>"
SPANS_SCHEMA = "id long, start int, end int"
RESULTS_SCHEMA = (
    "id long, n_bytes long, removed array<struct<start: int, end: int>>, kept binary"
)

# A string and its offsets in the first document that contains it. `route` is the shuffle key. A
# null string marks spans of `length` bytes that are already known to be duplicates.
SEGMENTS_SCHEMA = pa.schema(
    {
        "route": pa.int64(),
        "string": pa.binary(),
        "id": pa.int64(),
        "length": pa.int32(),
        "starts": pa.list_(pa.int32()),
    }
)


def remove_repeated_substrings(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_length: int = 50,
    group_bytes: int = 8 << 20,
    max_anchor_count: int = 20_000,
) -> DataFrame:
    """Remove substrings of at least `min_length` bytes that occur in a document with a smaller id.

    Returns one row per document with its id, `n_bytes`, the maximal `removed` spans as
    end-exclusive byte offsets, and the `kept` bytes. `kept` is binary because a span may end
    mid-character. Duplicates are detected on the original input and never cross document
    boundaries; repeats within a single document are retained. `group_bytes` is the amount of text
    a task holds at a time, and `max_anchor_count` is the segment count above which an anchor is
    treated as hot. Neither affects the result.

    Null text is treated as empty. Rows with a null id are dropped, rows are deduplicated by id (see
    `rows.deduplicate_by_id`), and other columns are ignored. Empty input returns no rows. A task
    loads each text in full, along with several working arrays of the same length, so a text must be
    well under 2 GB.
    """
    if not 16 <= min_length <= collection_bwt.MAX_PREFIX:
        raise ValueError(
            f"min_length must be from 16 to {collection_bwt.MAX_PREFIX} bytes"
        )
    spark = docs.sparkSession
    texts = rows.select_unique_by_id(
        docs, id_col, text=rows.clean_text(text_col).cast("binary")
    )
    digests = texts.select(
        "id", F.length("text").alias("end"), F.sha2("text", 256).alias("key")
    )
    digests = storage.materialize(digests)
    total_bytes = digests.agg(F.sum(F.col("end") + 32)).first()[0] or 1
    eligible = digests.where(F.col("end") >= min_length)
    first_ids = rows.aggregate_duplicate_keys(
        eligible, "key", F.min("id").alias("first")
    )
    duplicates = (
        digests.join(first_ids, "key")
        .where("id > first")
        .selectExpr("id", "0 AS start", "end")
    )
    duplicates = storage.materialize(duplicates)
    scratch_path = files.qualify_path(
        spark, storage.make_unique_path(spark, "suffixes")
    )
    tasks = _DedupTasks(
        min_length, math.ceil(total_bytes / group_bytes), max_anchor_count, scratch_path
    )
    n_partitions = rows.estimate_partition_count(docs, total_bytes)

    def with_group(df: DataFrame) -> DataFrame:
        return df.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(tasks.n_groups)))

    def cogroup_with_texts(
        other_df: DataFrame, func: Callable, schema: StructType | str
    ) -> DataFrame:
        """Cogroup the texts with `other_df` and apply `func`. The texts are shuffled only once."""
        left, right = (
            side.repartition(n_partitions, "group").toDF(*side.columns).groupBy("group")
            for side in (with_group(texts), other_df)
        )
        return left.cogroup(right).applyInArrow(
            lambda docs, other: func(docs, other), schema
        )

    anchor_counts = cogroup_with_texts(
        with_group(duplicates), tasks.count_anchors, ANCHOR_COUNTS_SCHEMA
    )
    shared_anchors = anchor_counts.groupBy("bucket").applyInArrow(
        lambda bucket: tasks.find_shared(bucket), SHARED_ANCHORS_SCHEMA
    )
    group_metadata = union_all([shared_anchors, with_group(duplicates)])
    segments = cogroup_with_texts(
        group_metadata, tasks.cut_segments, from_arrow_schema(SEGMENTS_SCHEMA)
    )
    spans = rows.repartition_and_sort(
        segments, "route", n_bytes=total_bytes
    ).mapInArrow(tasks.find_repeats, SPANS_SCHEMA)
    cleaned = cogroup_with_texts(
        with_group(spans.union(duplicates)), _remove_spans, RESULTS_SCHEMA
    )
    return cleaned.withColumnRenamed("id", id_col)


class _Segments(NamedTuple):
    """Runs of windows sharing an anchor, with their document index and byte range in the group."""

    anchors: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class _DedupTasks:
    """Executor-side steps. The number of anchor buckets equals the number of document groups."""

    min_length: int
    n_groups: int
    max_anchor_count: int
    scratch: str

    def count_anchors(self, docs: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Return a group's distinct anchors and their weights, one row per bucket."""
        segments = self._segments(
            *arrays.unpack_texts(_anti_join_by_id(docs, duplicates)["text"])
        )
        order = np.argsort(segments.anchors)
        bounds = arrays.run_boundaries(segments.anchors[order])
        doc_idx = segments.owners[order]
        run_starts = bounds[:-1]
        is_multi_doc = np.minimum.reduceat(doc_idx, run_starts) != np.maximum.reduceat(
            doc_idx, run_starts
        )
        anchors = segments.anchors[order[run_starts]]
        weights = 2 * np.diff(bounds) + is_multi_doc
        buckets, bucket_idx = np.unique(anchors >> 32, return_inverse=True)
        return pa.table(
            {
                "bucket": buckets,
                "group": np.full(len(buckets), docs["group"][0].as_py()),
                "tags": arrays.build_list_array(
                    bucket_idx, len(buckets), anchors.astype(np.int32)
                ),
                "weights": arrays.build_list_array(
                    bucket_idx, len(buckets), weights.astype(np.int32)
                ),
            }
        )

    def find_shared(self, bucket: pa.Table) -> pa.Table:
        """Return each group's anchors in this bucket that occur in multiple documents."""
        tags = pc.list_flatten(bucket["tags"]).to_numpy().view(np.uint32)
        weights = pc.list_flatten(bucket["weights"]).to_numpy()
        row_idx = pc.list_parent_indices(bucket["tags"].combine_chunks()).to_numpy()
        _, tag_codes = np.unique(tags, return_inverse=True)
        is_shared = (np.bincount(tag_codes, 1 + (weights & 1)) > 1)[tag_codes]
        is_hot = (np.bincount(tag_codes, weights >> 1) > self.max_anchor_count)[
            tag_codes
        ]
        anchors = tags.astype(np.int64) + (bucket["bucket"][0].as_py() << 32)
        anchor_lists = {
            name: arrays.build_list_array(row_idx[mask], len(bucket), anchors[mask])
            for name, mask in {
                "shared": is_shared,
                "crowded": is_shared & is_hot,
            }.items()
        }
        return pa.table({"group": bucket["group"], **anchor_lists}).take(
            np.unique(row_idx[is_shared])
        )

    def cut_segments(self, docs: pa.Table, group_metadata: pa.Table) -> pa.Table:
        """Return a group's distinct segments that have a shared anchor.

        `group_metadata` holds the shared and hot anchors and the ids of duplicate documents.
        """
        shared_anchors, hot_anchors = (
            np.sort(pc.list_flatten(group_metadata[name]).to_numpy())
            for name in ("shared", "crowded")
        )
        docs = _anti_join_by_id(docs, group_metadata)
        data, offsets = arrays.unpack_texts(docs["text"])
        segments = self._segments(data, offsets)
        is_shared = arrays.find_sorted(shared_anchors, segments.anchors) >= 0
        routes, doc_idx, starts, ends = (column[is_shared] for column in segments)
        strings = arrays.slice_texts(data, starts, ends)
        ids = docs["id"].to_numpy()[doc_idx]
        candidates = _build_segment_table(
            routes, strings, ids, ends - starts, starts - offsets[doc_idx]
        )
        distinct, duplicates = _deduplicate_segments(candidates)
        is_hot = arrays.find_sorted(hot_anchors, distinct["route"].to_numpy()) >= 0
        windows, duplicate_windows = _deduplicate_segments(
            self._windows(distinct.filter(is_hot))
        )
        resolved = _to_resolved_segments(
            pa.concat_tables([duplicates, duplicate_windows])
        )
        return pa.concat_tables([distinct.filter(~is_hot), windows, resolved])

    def find_repeats(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the duplicate spans in batches of segments, which must be sorted by route."""
        scratch_fs = files.open_filesystem(self.scratch, create=True)
        collection = SEGMENTS_SCHEMA.empty_table()
        for segments in arrays.rebatch_by_key(batches, "route"):
            is_resolved = pc.is_null(segments["string"])
            distinct, duplicates = _deduplicate_segments(
                segments.filter(pc.invert(is_resolved))
            )
            yield _full_segment_spans(
                pa.concat_tables([segments.filter(is_resolved), duplicates])
            )
            collection = pa.concat_tables(
                [collection, _filter_multi_doc_routes(distinct)]
            )
            if len(collection) >= STRINGS_PER_COLLECTION:
                yield self._repeated_parts(collection, scratch_fs)
                collection = SEGMENTS_SCHEMA.empty_table()
        if len(collection):
            yield self._repeated_parts(collection, scratch_fs)

    def _repeated_parts(
        self, segments: pa.Table, scratch_fs: fs.FileSystem
    ) -> pa.RecordBatch:
        """Return the spans of substrings that also occur in an earlier document's segment."""
        data, offsets = arrays.unpack_texts(segments["string"])
        bwt, lcp = collection_bwt.build_bwt(data, offsets, scratch_fs)
        segment_idx, starts = collection_bwt.recover_suffix_array(bwt, np.diff(offsets))
        ids = segments["id"].to_numpy()[segment_idx]
        run_starts = np.flatnonzero(lcp < self.min_length)
        min_ids = np.repeat(
            np.minimum.reduceat(ids, run_starts), np.diff(run_starts, append=len(ids))
        )
        is_duplicate = ids > min_ids
        spans = arrays.merge_spans(
            segment_idx[is_duplicate],
            starts[is_duplicate],
            starts[is_duplicate] + self.min_length,
        )
        return _to_document_spans(segments, *spans)

    def _segments(self, data: bytes, offsets: np.ndarray) -> _Segments:
        anchor_length = 8 * (self.min_length // 16)
        n_candidates = self.min_length - anchor_length + 1
        positions = [np.zeros(0, np.int64)]
        minima = [np.zeros(0, np.uint64)]
        for low in range(0, len(data) - self.min_length + 1, SLICE_BYTES):
            chunk = data[low : low + SLICE_BYTES + self.min_length - 1]
            min_hashes = _sliding_minimum(
                _substring_hashes(chunk, anchor_length), n_candidates
            )
            run_starts = arrays.run_boundaries(min_hashes)[:-1]
            positions.append(run_starts + low)
            minima.append(min_hashes[run_starts])
        positions = np.concatenate(positions)
        minima = np.concatenate(minima)
        # Merge runs split at chunk boundaries so a document's segments depend only on its own text.
        run_starts = arrays.run_boundaries(minima)[:-1]
        positions = np.append(positions[run_starts], len(data))
        minima = minima[run_starts]

        docs = np.flatnonzero(np.diff(offsets) >= self.min_length)
        window_start = offsets[docs]
        window_stop = offsets[docs + 1] - self.min_length + 1
        row_idx, run_idx = arrays.expand_ranges(
            np.searchsorted(positions, window_start, "right") - 1,
            np.searchsorted(positions, window_stop),
        )
        low = np.maximum(positions[run_idx], window_start[row_idx])
        high = np.minimum(positions[run_idx + 1], window_stop[row_idx])
        # Runs are unbounded in periodic text, so split them at the normal maximum run length.
        range_idx, split_idx = arrays.expand_ranges(
            np.zeros_like(low), -((low - high) // n_candidates)
        )
        starts = low[range_idx] + split_idx * n_candidates
        ends = np.minimum(starts + n_candidates, high[range_idx]) + self.min_length - 1
        anchors = arrays.hash_integers(minima[run_idx[range_idx]]) % np.uint64(
            self.n_groups << 32
        )
        return _Segments(anchors.view(np.int64), docs[row_idx[range_idx]], starts, ends)

    def _windows(self, segments: pa.Table) -> pa.Table:
        """Explode segments into one row per window, routed by the hash of the full window."""
        data, offsets = arrays.unpack_texts(segments["string"])
        segment_idx, window_starts = arrays.expand_ranges(
            offsets[:-1], offsets[1:] - self.min_length + 1
        )
        starts = segments["starts"].combine_chunks().take(segment_idx)
        window_idx = pc.list_parent_indices(starts).to_numpy()
        return _build_segment_table(
            tokens.hash_spans(
                data, window_starts, window_starts + self.min_length
            ).view(np.int64),
            arrays.slice_texts(data, window_starts, window_starts + self.min_length),
            segments["id"].to_numpy()[segment_idx],
            np.full(len(segment_idx), self.min_length),
            starts.flatten().to_numpy()
            + (window_starts - offsets[segment_idx])[window_idx],
            window_idx,
        )


def _anti_join_by_id(docs: pa.Table, excluded: pa.Table) -> pa.Table:
    return docs.filter(pc.invert(pc.is_in(docs["id"], excluded["id"].combine_chunks())))


def _filter_multi_doc_routes(segments: pa.Table) -> pa.Table:
    """Keep the segments whose route is shared by multiple documents."""
    routes = segments.group_by("route", use_threads=False).aggregate(
        [("id", "min"), ("id", "max")]
    )
    multi_doc = routes.filter(pc.not_equal(routes["id_min"], routes["id_max"]))
    return segments.filter(
        pc.is_in(segments["route"], multi_doc["route"].combine_chunks())
    )


def _substring_hashes(data: bytes, length: int) -> np.ndarray:
    """Hash the `length`-byte substring at each position. `length` must be a multiple of eight."""
    words = arrays.sliding_uint64(data) * arrays.GOLDEN_GAMMA
    words ^= words >> 29
    count = len(data) - length + 1
    hashes = words[:count].copy()
    for offset in range(8, length, 8):
        hashes *= arrays.HASH_MULTIPLIERS[0]
        hashes += words[offset : offset + count]
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _build_segment_table(
    routes, strings, ids, lengths, starts, parent_indices=None
) -> pa.Table:
    row_idx = np.arange(len(ids)) if parent_indices is None else parent_indices
    start_lists = arrays.build_list_array(row_idx, len(ids), starts.astype(np.int32))
    return pa.table(
        [routes, strings, ids, lengths.astype(np.int32), start_lists], SEGMENTS_SCHEMA
    )


def _deduplicate_segments(segments: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Deduplicate segments by string, returning `(distinct, duplicates)`.

    `distinct` has one row per string with all its offsets in the first document that contains it.
    `duplicates` holds the rows from later documents.
    """
    codes = segments["string"].combine_chunks().dictionary_encode().indices.to_numpy()
    ids = segments["id"].to_numpy()
    min_ids = np.full(codes.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ids, codes, ids)
    is_duplicate = ids > min_ids[codes]
    kept_idx = np.flatnonzero(~is_duplicate)
    kept_idx = kept_idx[np.argsort(codes[kept_idx], kind="stable")]
    starts = segments["starts"].combine_chunks().take(kept_idx)
    start_codes = codes[kept_idx][pc.list_parent_indices(starts).to_numpy()]
    start_lists = arrays.build_list_array(start_codes, len(min_ids), starts.flatten())
    distinct = segments.drop_columns("starts").take(
        kept_idx[arrays.run_boundaries(codes[kept_idx])[:-1]]
    )
    return distinct.append_column("starts", start_lists), segments.filter(is_duplicate)


def _to_document_spans(segments: pa.Table, segment_idx, starts, ends) -> pa.RecordBatch:
    """Convert segment-relative spans to document spans, one per occurrence of the segment."""
    start_lists = segments["starts"].combine_chunks().take(segment_idx)
    span_idx = pc.list_parent_indices(start_lists).to_numpy()
    segment_starts = start_lists.flatten().to_numpy()
    return pa.record_batch(
        {
            "id": segments["id"].to_numpy()[segment_idx[span_idx]],
            "start": (segment_starts + starts[span_idx]).astype(np.int32),
            "end": (segment_starts + ends[span_idx]).astype(np.int32),
        }
    )


def _full_segment_spans(segments: pa.Table) -> pa.RecordBatch:
    lengths = segments["length"].to_numpy()
    return _to_document_spans(
        segments, np.arange(len(lengths)), np.zeros_like(lengths), lengths
    )


def _to_resolved_segments(duplicates: pa.Table) -> pa.Table:
    """Merge the spans covered by duplicate segments into rows with a null `string`."""
    spans = _full_segment_spans(duplicates)
    ids, doc_idx = np.unique(spans["id"].to_numpy(), return_inverse=True)
    doc_idx, starts, ends = arrays.merge_spans(
        doc_idx, spans["start"].to_numpy(), spans["end"].to_numpy()
    )
    routes = arrays.hash_integers(ids[doc_idx]).view(np.int64)
    null_strings = pa.nulls(len(doc_idx), pa.binary())
    return _build_segment_table(
        routes, null_strings, ids[doc_idx], ends - starts, starts
    )


def _remove_spans(docs: pa.Table, spans: pa.Table) -> pa.Table:
    data, offsets = arrays.unpack_texts(docs["text"])
    doc_idx = pc.index_in(spans["id"], docs["id"].combine_chunks()).to_numpy()
    doc_idx, starts, ends = arrays.merge_spans(
        doc_idx, spans["start"].to_numpy(), spans["end"].to_numpy()
    )
    bounds = np.column_stack([starts, ends]) + offsets[doc_idx, None]
    run_lengths = np.diff(bounds.ravel(), prepend=0, append=len(data))
    is_kept = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    n_removed = np.bincount(doc_idx, ends - starts, len(docs)).astype(np.int64)
    kept_offsets = arrays.lengths_to_offsets(np.diff(offsets) - n_removed)
    return pa.table(
        {
            "id": docs["id"],
            "n_bytes": np.diff(offsets),
            "removed": arrays.build_list_array(
                doc_idx, len(docs), arrays.build_span_array(starts, ends)
            ),
            "kept": arrays.pack_texts(
                np.frombuffer(data, np.uint8)[is_kept], kept_offsets
            ),
        }
    )
