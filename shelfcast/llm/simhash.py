"""Near-duplicate document detection using SimHash and a pivot distance table.

Each distinct fingerprint gets a row of Hamming distances to 64 reference fingerprints (pivots). By
the triangle inequality, the difference between two rows in any column is a lower bound on the
distance between their fingerprints. Candidate pairs are pruned by this bound before the exact
Hamming distance is computed.

The table also determines partitioning. In addition to a base pivot and 31 random pivots, there are
32 pivots that each differ from the base in one two-bit strip. The distance to such a pivot minus
the distance to the base depends only on that strip. By the pigeonhole principle, fingerprints
within d bits agree on every strip in at least one of any d + 1 disjoint sets of strips. Rows that
agree on a set form a cell, and oversized cells are split again on their remaining strips. No step
loses a matching pair.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import named
from shelfcast.llm import arrays, components, rows
from shelfcast.operators.frames import union_all
from shelfcast.sources.storage import materialize

SHINGLE_SEED = 42
PIECE_BYTES = 1 << 20
WHITESPACE = re.compile(rb"[\x20\x09-\x0D]")

# The base pivot and 31 random pivots, followed by the base with each two-bit strip flipped.
RANDOM_PIVOTS = arrays.hash_integers(np.arange(32))
STRIP_PIVOTS = RANDOM_PIVOTS[0] ^ (np.uint64(3) << np.arange(0, 64, 2, dtype=np.uint64))
PIVOTS = np.concatenate([RANDOM_PIVOTS, STRIP_PIVOTS]).view(np.int64)

# Four rounds of splitting constrain about 30 bits of a row. Cells still oversized are then tiled.
MAX_DIVISIONS = 4

# Approximate in-memory size of one row of the pivot distance table.
ROW_BYTES = 128


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a non-null text as a signed 64-bit integer.

    Text is split on ASCII whitespace and ASCII letters are lowercased. Every shingle, including
    duplicates, is hashed with XXH64, and a bit is set if more than half of the hashes have it set.
    A text with fewer than `shingle_words` words is a single shingle, and a text with no words has
    fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def simhash_batch(texts: pa.Array) -> pa.Array:
        values = (_simhash(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.fromiter(values, np.int64, len(texts)))

    return F.arrow_udf(simhash_batch, "long")(text.cast("binary"))


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    max_cell_rows: int = 2048,
) -> DataFrame:
    """Return each document's id, hex `fingerprint` and `component_id` (its cluster's smallest id).

    Fingerprints within Hamming distance `max_distance` are linked, and clusters are the connected
    components. `max_cell_rows` limits how many rows are compared together and does not affect the
    result.

    Null text is treated as empty, and all texts with no words fall in the same cluster. Rows with a
    null id are dropped, rows are deduplicated by id (see `rows.deduplicate_by_id`), and other
    columns are ignored. Empty input returns no rows. Long texts are shingled in 1 MB chunks, using
    about 20 MB of additional memory.
    """
    texts = rows.select_unique_by_id(docs, id_col, text=rows.clean_text(text_col))
    fingerprints = texts.select(
        "id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints)
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    distinct = materialize(distinct)
    edges = find_near_duplicate_links(
        distinct.drop("copies"), max_distance, max_cell_rows
    )
    roots = components.connected_components(edges)
    clusters = distinct.withColumnRenamed("id", "node").join(roots, "node", "left")
    duplicate_clusters = materialize(
        clusters.filter("copies > 1 OR component IS NOT NULL")
    )
    return rows.lookup_join(fingerprints, duplicate_clusters, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.coalesce("component", "node", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns.

    Rows are first deduplicated by id. Rows with a null id are not clustered and are all kept.
    """
    docs = rows.deduplicate_by_id(docs, id_col, text_col)
    clusters = find_near_duplicates(docs, id_col, text_col, shingle_words, max_distance)
    duplicate_id_col = rows.unique_column_name(docs, "copy_id")
    duplicate_ids = clusters.filter(named(id_col) != F.col("component_id")).select(
        named(id_col).alias(duplicate_id_col)
    )
    duplicate_ids = rows.broadcast_if_small(materialize(duplicate_ids))
    return docs.join(
        duplicate_ids, named(id_col) == F.col(duplicate_id_col), "left_anti"
    )


def add_pivot_distances(fingerprints: DataFrame) -> DataFrame:
    """Add a `distances` array with the Hamming distance from `fingerprint` to each pivot."""
    distances = [
        F.bit_count(F.col("fingerprint").bitwiseXOR(pivot)) for pivot in PIVOTS.tolist()
    ]
    return fingerprints.withColumn(
        "distances", F.array(*distances).cast("array<tinyint>")
    )


def find_near_duplicate_links(
    fingerprints: DataFrame, max_distance: int = 3, max_cell_rows: int = 2048
) -> DataFrame:
    """Return edges between the `id`s of distinct fingerprints.

    The edges produce the same connected components as the full set of near-duplicate pairs. Pivot
    distances are recomputed where needed rather than shuffled.
    """
    if not 0 <= max_distance < len(STRIP_PIVOTS):
        raise ValueError(f"The distance must be from 0 to {len(STRIP_PIVOTS) - 1} bits")
    strips = F.sequence(F.lit(len(RANDOM_PIVOTS)), F.lit(len(PIVOTS) - 1))
    pending = fingerprints.withColumns({"cell": F.lit(0), "strips": strips})
    completed = []
    n_bytes = 0
    for _ in range(MAX_DIVISIONS):
        n_bytes += pending.count() * (max_distance + 1) * ROW_BYTES
        subcells = _split_cells(add_pivot_distances(pending), max_distance + 1)
        oversized = components.find_oversized_cells(subcells, max_cell_rows)
        if oversized.isEmpty():
            pending = subcells.withColumn("size", F.lit(None).cast("long"))
            break
        oversized = rows.broadcast_if_small(oversized)
        completed.append(subcells.join(oversized, "cell", "left_anti"))
        pending = materialize(subcells.join(oversized, "cell"))
    tiled = components.assign_tiles(
        union_all([*completed, pending]).drop("strips"), max_cell_rows
    )
    base_distance = F.bit_count(F.col("fingerprint").bitwiseXOR(int(PIVOTS[0])))
    sorted_df = add_pivot_distances(
        rows.repartition_and_sort(
            tiled.drop("side"), "tile", base_distance, n_bytes=n_bytes
        )
    )
    return sorted_df.mapInArrow(
        partial(_link_tiles, max_distance=max_distance), components.EDGES_SCHEMA
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return np.packbits(2 * bit_counts > n_shingles).view("<i8")[0]


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles one chunk of text at a time to limit memory use on long texts."""
    words, start, n_words = [], 0, 0
    while start < len(text):
        separator = WHITESPACE.search(text, start + PIECE_BYTES)
        end = separator.end() if separator else len(text)
        chunk_words = text[start:end].lower().split()
        words = words[max(0, len(words) - shingle_words + 1) :] + chunk_words
        start, n_words = end, n_words + len(chunk_words)
        yield map(
            b" ".join,
            zip(*(words[offset:] for offset in range(shingle_words)), strict=False),
        )
    if 0 < n_words < shingle_words:
        yield iter([b" ".join(words)])


def _split_cells(df: DataFrame, n_sets: int) -> DataFrame:
    """Explode each row into `n_sets` subcells, one per disjoint set of its remaining strips."""
    distances = F.col("distances")
    set_idx = F.col("set")
    selected_strips = F.filter(
        "strips", lambda _, position: position % n_sets == set_idx
    )
    signature = F.transform(
        selected_strips, lambda strip: distances[strip] - distances[0]
    )
    return df.withColumn("set", F.explode(F.lit(list(range(n_sets))))).select(
        F.xxhash64("cell", set_idx, signature).alias("cell"),
        "id",
        "fingerprint",
        F.filter("strips", lambda _, position: position % n_sets != set_idx).alias(
            "strips"
        ),
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for table in arrays.rebatch_by_key(batches, "tile"):
        ids = table["id"].to_numpy()
        fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
        distances = table["distances"].chunk(0).flatten().to_numpy()
        base_distances, *other_distances = distances.reshape(len(ids), -1).T.copy()
        # Rows are sorted by tile and base distance, so each row's candidates are contiguous.
        tile_sizes = np.diff(arrays.run_boundaries(table["tile"].to_numpy()))
        sort_keys = (
            np.repeat(np.arange(len(tile_sizes)) * 128, tile_sizes) + base_distances
        )
        ends = np.searchsorted(sort_keys, sort_keys + max_distance, "right")
        for left, right in arrays.expand_ranges_in_batches(
            np.arange(1, len(ids) + 1), ends
        ):
            for pivot_distances in other_distances:
                is_candidate = (
                    np.abs(pivot_distances[left] - pivot_distances[right])
                    <= max_distance
                )
                left = left[is_candidate]
                right = right[is_candidate]
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= max_distance
            )
            nodes, parents = components.contract_edges(
                ids[left[is_match]], ids[right[is_match]]
            )
            yield pa.record_batch({"node": nodes, "parent": parents})
