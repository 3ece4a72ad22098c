"""Connected components of an edge list, and tiling to split skewed cells across tasks."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.storage import materialize

# Each edge points from a node to a parent with a smaller id.
EDGES_SCHEMA = "node long, parent long"

# Contracting more edges per task reduces the number of iterations.
LINKS_PER_TASK = 500_000
BATCHES_PER_CONTRACTION = 100


def contract_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to one edge from each non-root node to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(node_indices, 2)
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the smallest reachable node. Roots are omitted.

    Each iteration contracts the edges within each partition, hooks every node to its smallest
    neighbor and halves the paths by pointer jumping. High-degree nodes only affect min aggregations,
    which are partially aggregated before the shuffle, and joins, which Spark splits when skewed.
    """
    edges = materialize(edges)
    n_tasks = max(1, math.ceil(edges.count() / LINKS_PER_TASK))
    while True:
        edges = materialize(
            edges.distinct()
            .coalesce(n_tasks)
            .mapInArrow(_contract_batches, EDGES_SCHEMA)
        )
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "component")
        edges = _hook_and_jump(edges)


def find_oversized_cells(rows: DataFrame, limit: int) -> DataFrame:
    """Return a materialized table of each `cell` with more than `limit` rows, and its `size`."""
    sizes = rows.groupBy("cell").agg(F.count("*").alias("size"))
    return materialize(sizes.filter(F.col("size") > limit))


def assign_tiles(rows: DataFrame, limit: int) -> DataFrame:
    """Replace `cell` with `tile`, so that any two rows of a cell share a tile of bounded size.

    A cell with a null `size` is a single tile. Other cells are hash-partitioned by `id` into blocks
    of about `limit` rows, with one tile per block (`side` 0) and per block pair (`side` -1 and 1).
    """
    n_blocks = F.coalesce(F.ceil(F.col("size") / limit), F.lit(1))
    block = F.pmod(F.xxhash64("id"), n_blocks)
    other_block = F.col("other_block")
    replicated = rows.withColumn(
        "other_block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    columns = {
        "tile": F.xxhash64(
            "cell", F.least(block, other_block), F.greatest(block, other_block)
        ),
        "side": F.signum(block - other_block).cast("byte"),
    }
    return replicated.withColumns(columns).drop("cell", "size", "other_block")


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, BATCHES_PER_CONTRACTION):
        edges = pa.Table.from_batches(batch_group)
        nodes, parents = contract_edges(
            edges["node"].to_numpy(), edges["parent"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "parent": parents})


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every child node has exactly one parent and no children of its own."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.filter("is_child = 1 AND n > 1").isEmpty()


def _hook_and_jump(edges: DataFrame) -> DataFrame:
    hooks = materialize(edges.groupBy("node").agg(F.min("parent").alias("hook")))
    joined = edges.join(hooks, "node").join(
        hooks.toDF("parent", "above"), "parent", "left"
    )
    # Keep each node's edge to its smallest parent, and reattach its other edges to that parent.
    src = F.when(F.col("parent") == F.col("hook"), F.col("node")).otherwise(
        F.col("hook")
    )
    dst = F.coalesce("above", "parent")
    rewired = joined.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
    return rewired.filter("node != parent")
