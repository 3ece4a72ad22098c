"""Near-duplicate detection for embeddings by collision counting on sorted projections.

Unit vectors are projected onto random directions, and each projection is sorted. A vector collides
with those in the window centered on it. Pairs that collide on enough projections are verified by
cosine similarity (query-aware LSH; Huang et al., VLDB 2015). The minimum collision count is
calibrated from the binomial distribution to meet the target recall.

A window covers a fixed fraction of the sorted rows, so a global sort would produce a quadratic
number of collisions. Collisions are therefore counted within cells (random-hyperplane LSH buckets)
of a few hundred vectors, repeated over as many sweeps as the recall requires. Each sweep shuffles
one byte per projection. Full vectors are only sent to tiles where they have a pair to verify.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import named
from shelfcast.llm import arrays, components, rows
from shelfcast.llm.collisions import SearchConfig, count_collisions
from shelfcast.sources.storage import materialize

SKETCH_SCHEMA = "digest binary, projections binary, cells array<int>"
TILE_RESULTS_SCHEMA = "node long, n_links long, parent long"

# Estimated row sizes: a sketch in one sweep, and a row with its full vector.
SKETCH_BYTES = 256
VECTOR_BYTES = 4096


def find_near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.95,
    recall: float = 0.999,
    n_projections: int = 64,
    cell_rows: int = 512,
    sample_rows: int = 1024,
    seed: int = 42,
) -> DataFrame:
    """Return each vector's id, `n_links`, `component_id` (smallest reachable id) and `kept` flag.

    Two vectors are linked if their double-precision cosine similarity is at least `threshold`.
    `recall` applies to pairs exactly at the threshold; more similar pairs are found more often.
    Hyperplanes are fitted on a sample of `sample_rows` vectors, and all vectors are searched. Exact
    duplicates are searched once and always linked. A large cluster of near duplicates is split into
    tiles, which return counts rather than pairs. Misses within a cluster are correlated because its
    pairs share the same hyperplanes, so a single cluster may fall below the target recall.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are vectors of different dimensions. Rows with a null id are dropped, rows that share an id
    are deduplicated (see `rows.deduplicate_by_id`), and other columns are ignored. Empty input gives
    empty output.
    """
    vector = named(vector_col)
    records = rows.select_unique_by_id(
        vectors, id_col, vector=F.when(_is_valid_vector(vector), vector)
    )
    raw_sample = (
        records.dropna()
        .orderBy(F.xxhash64("id"))
        .limit(sample_rows)
        .toArrow()["vector"]
    )
    sample = [
        np.unique(matrix, axis=0)
        for _, matrix in _unit_vectors_by_length(raw_sample.combine_chunks())
    ]
    n_cells = records.count() / cell_rows
    search = SearchConfig.calibrated(
        sample, n_cells, threshold, recall, n_projections, seed
    )

    sketches = records.select(
        "id", _compute_sketch(F.col("vector"), search).alias("sketch")
    )
    sketches = materialize(sketches.select("id", "sketch.*"))
    digest_groups = sketches.dropna().groupBy("digest")
    digest_groups = digest_groups.agg(
        F.min("id").alias("node"), F.count("*").alias("copies")
    )
    sketches = rows.lookup_join(
        sketches, materialize(digest_groups.filter("copies > 1")), "digest"
    )
    sketches = sketches.withColumn("node", F.coalesce("node", "id")).fillna(
        {"copies": 1}
    )

    n_bytes = int(n_cells * cell_rows) * search.n_sweeps * SKETCH_BYTES
    tiled = _assign_sweep_tiles(sketches.filter("id = node"), 4 * cell_rows)
    candidates = rows.repartition_and_sort(tiled, "tile", n_bytes=n_bytes)
    candidates = materialize(
        candidates.mapInArrow(
            partial(_filter_candidate_rows, search=search), tiled.schema
        )
    )
    with_vectors = records.join(rows.broadcast_if_small(candidates), "id")
    with_vectors = rows.repartition_and_sort(
        with_vectors, "tile", "id", n_bytes=candidates.count() * VECTOR_BYTES
    )
    tile_results = materialize(
        with_vectors.mapInArrow(
            partial(_link_tiles, search=search), TILE_RESULTS_SCHEMA
        )
    )

    link_counts = tile_results.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    roots = components.connected_components(
        tile_results.select("node", "parent").filter("node > parent")
    )
    linked = rows.lookup_join(
        sketches, materialize(link_counts.join(roots, "node", "left")), "node"
    )
    component = F.coalesce("component", "node")
    return linked.select(
        F.col("id").alias(id_col),
        (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    # Spark orders NaN above infinity, so checking the min and max catches any non-finite value.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    return (max_abs > 0) & (max_abs < math.inf) & ~F.exists(vector, F.isnull)


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to doubles, scaled by powers of two so squares cannot overflow."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _unit_vectors_by_length(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension, and yield each group's row indices and unit vectors."""
    dims = pc.list_value_length(vectors).fill_null(0).to_numpy()
    for dim in np.unique(dims[dims > 0]):
        indices = np.flatnonzero(dims == dim)
        matrix = _to_scaled_matrix(vectors.take(indices))
        yield indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_sketch(vector: Column, search: SearchConfig) -> Column:
    """Compute a vector's digest, projections and cells. All fields are null for a null vector."""

    def sketch_batch(vectors: pa.Array) -> pa.Array:
        sketches = [(None, None, None)] * len(vectors)
        for indices, unit_vectors in _unit_vectors_by_length(vectors):
            digests = (
                hashlib.sha256(unit_vector).digest()[:16]
                for unit_vector in unit_vectors
            )
            fields = (
                digests,
                map(bytes, search.projections(unit_vectors)),
                search.cells(unit_vectors),
            )
            for index, *sketch in zip(indices, *fields, strict=True):
                sketches[index] = tuple(sketch)
        field_types = {
            "digest": pa.binary(),
            "projections": pa.binary(),
            "cells": pa.list_(pa.int32()),
        }
        return pa.array(sketches, pa.struct(field_types))

    return F.arrow_udf(sketch_batch, SKETCH_SCHEMA)(vector)


def _assign_sweep_tiles(sketches: DataFrame, max_cell_rows: int) -> DataFrame:
    """Assign each sketch to its `tile`s in every sweep. `earlier` holds its cells in prior sweeps."""
    exploded = sketches.select(
        "*", F.posexplode("cells").alias("sweep", "bits")
    ).select(
        F.xxhash64("sweep", "bits").alias("cell"),
        "id",
        "copies",
        "projections",
        F.slice("cells", 1, F.col("sweep")).alias("earlier"),
    )
    oversized_cells = rows.broadcast_if_small(
        components.find_oversized_cells(exploded, max_cell_rows)
    )
    return components.assign_tiles(
        exploded.join(oversized_cells, "cell", "left"), max_cell_rows // 4
    )


def _filter_candidate_rows(
    batches: Iterator[pa.RecordBatch], search: SearchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the rows that belong to a candidate pair in their tile."""
    for tile in arrays.iter_groups(batches, "tile"):
        if len(candidate_indices := np.unique(_find_candidate_pairs(tile, search))):
            yield from tile.take(candidate_indices).to_batches()


def _link_tiles(
    batches: Iterator[pa.RecordBatch], search: SearchConfig
) -> Iterator[pa.RecordBatch]:
    for group in arrays.iter_groups(batches, "tile"):
        dims = pc.list_value_length(group["vector"]).to_numpy()
        for tile in (group.filter(dims == dim) for dim in np.unique(dims)):
            left, right = _verify_pairs(
                tile, *_find_candidate_pairs(tile, search), search.threshold
            )
            if not len(left):
                continue
            ids = tile["id"].to_numpy()
            copies = tile["copies"].to_numpy()
            n_links = np.zeros(len(tile), np.int64)
            np.add.at(n_links, np.r_[left, right], copies[np.r_[right, left]])
            parents = ids.copy()
            children, roots = components.contract_edges(left, right)
            parents[children] = ids[roots]
            result = pa.record_batch(
                {"node": ids, "n_links": n_links, "parent": parents}
            )
            yield result.filter(n_links > 0)


def _find_candidate_pairs(
    tile: pa.Table, search: SearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return row pairs with enough collisions, unless another tile or prior sweep covers them."""
    earlier_cells = tile["earlier"].chunk(0).flatten().to_numpy().reshape(len(tile), -1)
    if (earlier_cells == earlier_cells[0]).all(axis=0).any():
        return np.empty(0, int), np.empty(0, int)
    projections = np.frombuffer(arrays.unpack_texts(tile["projections"])[0], np.uint8)
    counts = count_collisions(projections.reshape(len(tile), -1), search.half_window)
    left, right = np.divmod(np.flatnonzero(counts >= search.min_collisions), len(tile))

    side = tile["side"].to_numpy()
    is_new = (left < right) & (side[left] == -side[right])
    for cells in earlier_cells.T:
        left, right = left[is_new], right[is_new]
        is_new = cells[left] != cells[right]
    return left[is_new], right[is_new]


def _verify_pairs(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    matrix = _to_scaled_matrix(tile["vector"].chunk(0))
    norms = np.linalg.norm(matrix, axis=1)
    dot_products = np.empty(len(left))
    for batch in arrays.batch_slices(np.full(len(left), matrix.shape[1]), 1 << 18):
        dot_products[batch] = np.vecdot(matrix[left[batch]], matrix[right[batch]])
    is_similar = dot_products / (norms[left] * norms[right]) >= threshold
    return left[is_similar], right[is_similar]
