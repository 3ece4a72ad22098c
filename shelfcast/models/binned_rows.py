"""Pack training rows into compact blocks and aggregate histograms over them with Spark.

A block holds tens of thousands of rows in random order, each with its feature bins and residual.
Any contiguous range of rows is therefore a random sample. Trees that request the same node share
the work of counting its rows, even though each tree samples its own range.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.models.batch_scoring import VectorizedForest
from shelfcast.models.bin_counting import Path, make_histogram_builder, make_row_router
from shelfcast.models.tree_nodes import Tree

BLOCK_SCHEMA = "block int, bins binary, residuals binary, magnitude double"

# A batch of sparse histograms: a bitmap of the non-empty cells, and the totals of those cells.
HISTOGRAM_SCHEMA = "first int, is_filled binary, totals binary"

BLOCK_ROWS = 65_536
MAX_BLOCKS_PER_TASK = 64

# Approximate sample size for estimating the quantile bin edges, which are then applied to all rows.
QUANTILE_SAMPLE_ROWS = 50_000

# Blocks that a task processes together, and histograms that it emits per `HISTOGRAM_SCHEMA` row.
BLOCKS_PER_BATCH = 6
HISTOGRAMS_PER_BATCH = 32

# Up to this total size, collecting all partial histograms to the driver is cheaper than a shuffle.
MAX_FETCHED_BYTES = 64 << 20

LOSSES = {"squared": np.square, "absolute": np.abs}


@dataclass(frozen=True)
class FeatureBins:
    """Ascending bin edges (`cuts`) for each feature. Bin k covers (cuts[k - 1], cuts[k]]."""

    cuts: list[np.ndarray]

    @classmethod
    def of(cls, rows: DataFrame, n_rows: int, max_bins: int, seed: int) -> FeatureBins:
        """Fit quantile bins to `_features`, with one bin per value for low-cardinality features."""
        sample_df = rows.sample(
            min(max(QUANTILE_SAMPLE_ROWS, max_bins**2) / n_rows, 1.0), seed
        )
        values = _to_matrix(sample_df.select(vector_to_array("_features")).toArrow()[0])
        return cls([_compute_bin_edges(feature, max_bins) for feature in values.T])

    @property
    def shape(self) -> tuple[int, int]:
        """The histogram shape: (number of features, maximum number of bins per feature)."""
        return len(self.cuts), max(map(len, self.cuts)) + 1

    def pack(
        self,
        rows: DataFrame,
        n_rows: int,
        n_partitions: int,
        seed: int,
        is_train: bool = True,
    ) -> DataFrame:
        """Pack `label` and `_features` into `BLOCK_SCHEMA` blocks, partitioned evenly across cores.

        Features are only required to be finite for training rows.
        """
        blocks_per_partition = math.ceil(n_rows / n_partitions / BLOCK_ROWS)

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = []
            for batch in batches:
                first_block_id = batch["partition"][0].as_py() * blocks_per_partition
                binned = map(
                    np.searchsorted, self.cuts, _to_matrix(batch["values"], is_train).T
                )
                chunks.append(
                    (np.array([*binned], self._dtype), batch["label"].to_numpy().copy())
                )
            if chunks:
                bins, labels = map(np.hstack, zip(*chunks, strict=True))
                order = np.random.default_rng([seed, first_block_id]).permutation(
                    len(labels)
                )
                for block_id, indices in enumerate(
                    np.array_split(order, blocks_per_partition), first_block_id
                ):
                    yield _encode_block(block_id, bins[:, indices], labels[indices])

        values = vector_to_array("_features").alias("values")
        input_df = rows.select(
            "label", values, F.spark_partition_id().alias("partition")
        )
        n_blocks = blocks_per_partition * n_partitions
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        n_tasks = min(
            n_blocks, n_cores * math.ceil(n_blocks / n_cores / MAX_BLOCKS_PER_TASK)
        )
        return input_df.mapInArrow(pack_partition, BLOCK_SCHEMA).repartitionById(
            n_tasks, F.col("block") % n_tasks
        )

    def subtract(
        self, blocks: DataFrame, stages: Sequence[Mapping[Path, float]]
    ) -> DataFrame:
        """Return the blocks with each stage's leaf values subtracted from the residuals."""

        def update_residuals(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            leaves = [leaf for stage in stages for leaf in sorted(stage.items())]
            for block_ids, offsets, bins, residuals in _concat_blocks(
                self._unpack(batches)
            ):
                get_node_rows = make_row_router(bins)
                for path, value in leaves:
                    np.subtract.at(residuals, get_node_rows(path), value)
                for block_id, block_slice in zip(
                    block_ids, map(slice, offsets, offsets[1:]), strict=True
                ):
                    yield _encode_block(
                        block_id, bins[:, block_slice], residuals[block_slice]
                    )

        return blocks.mapInArrow(update_residuals, BLOCK_SCHEMA)

    def histograms(
        self,
        blocks: DataFrame,
        nodes: Sequence[tuple[Path, float]],
        subsample: float,
        quantization_step: float,
    ) -> np.ndarray:
        """Compute the sampled row count and residual sum for each node, feature and bin.

        Each node is a (path, sample start) pair, with the start in [0, 1). Its sample is the next
        `subsample` fraction of every block, wrapping around. Residuals are rounded to multiples of
        `quantization_step` before summing; see `compute_quantization_step`.
        """
        n_nodes = len(nodes)
        n_cells = math.prod(self.shape)

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = _compute_partial_histograms(
                self._unpack(batches), nodes, subsample, quantization_step, self.shape
            ).view(complex)
            for first in range(0, n_nodes, HISTOGRAMS_PER_BATCH):
                yield _encode_histograms(
                    first, totals[first : first + HISTOGRAMS_PER_BATCH]
                )

        def merge_partials(parts: pa.Table) -> pa.Table:
            first = parts["first"][0].as_py()
            merged = _merge_histograms(
                parts, first, min(HISTOGRAMS_PER_BATCH, n_nodes - first), n_cells
            )
            return pa.Table.from_batches([_encode_histograms(first, merged)])

        partials_df = blocks.mapInArrow(aggregate_partition, HISTOGRAM_SCHEMA)
        if blocks.rdd.getNumPartitions() * n_nodes * n_cells * 16 > MAX_FETCHED_BYTES:
            partials_df = partials_df.groupBy("first").applyInArrow(
                merge_partials, HISTOGRAM_SCHEMA
            )
        totals = _merge_histograms(partials_df.toArrow(), 0, n_nodes, n_cells)
        return totals.view(float).reshape(n_nodes, *self.shape, 2)

    def losses(
        self, blocks: DataFrame, trees: Sequence[Tree], loss: str
    ) -> list[float]:
        """Return the total loss after each successive tree is subtracted from the residuals.

        Split thresholds must be bin edges. Each block is summed separately, so the result does not
        depend on partitioning.
        """
        forest = VectorizedForest(trees)
        loss_fn = LOSSES[loss]
        upper_edges = [np.append(cuts, math.inf) for cuts in self.cuts]

        def compute_block_losses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, bins, residuals in self._unpack(batches):
                errors, sums = residuals.copy(), []
                for tree_scores in forest.leaf_values(
                    [*map(np.take, upper_edges, bins)]
                ):
                    errors -= tree_scores
                    sums.append(loss_fn(errors).sum())
                yield pa.record_batch({"sums": [sums]})

        block_losses = (
            blocks.mapInArrow(compute_block_losses, "sums array<double>")
            .toArrow()["sums"]
            .to_pylist()
        )
        return [*map(math.fsum, zip(*block_losses, strict=True))]

    @property
    def _dtype(self) -> np.dtype:
        return np.min_scalar_type(self.shape[1] - 1)

    def _unpack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield each block's ID, feature-major bin matrix and residuals."""
        for batch in batches:
            for block_id, bins, residuals, _ in zip(*batch.columns, strict=True):
                bin_matrix = np.frombuffer(bins.as_buffer(), self._dtype).reshape(
                    len(self.cuts), -1
                )
                yield block_id.as_py(), bin_matrix, np.frombuffer(residuals.as_buffer())


def compute_quantization_step(blocks: DataFrame) -> float:
    """Return a power of two close to the rounding error of the sum of all residuals.

    Multiples of this step sum exactly, so histograms do not depend on partitioning or task order.
    """
    bound = blocks.agg(F.max("magnitude") * F.count("*")).first()[0]
    if not math.isfinite(bound):
        raise ValueError("The target holds infinite values")
    return math.ulp(4 * bound)


def _to_matrix(
    list_array: pa.Array | pa.ChunkedArray, must_be_finite: bool = True
) -> np.ndarray:
    combined = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    values = combined.flatten().to_numpy().reshape(len(list_array), -1)
    if must_be_finite and not np.isfinite(values).all():
        raise ValueError("The features hold infinite values")
    return values


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) > max_bins:
        ranks = np.arange(1, max_bins) * len(values) / max_bins
        midpoints = midpoints.take(np.searchsorted(counts.cumsum(), ranks), mode="clip")
    return np.unique(midpoints)


def _encode_block(
    block_id: int, bins: np.ndarray, residuals: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "block": pa.array([block_id], pa.int32()),
            "bins": [bins.tobytes()],
            "residuals": [residuals.tobytes()],
            "magnitude": [np.abs(residuals).sum()],
        }
    )


def _encode_histograms(first: int, totals: np.ndarray) -> pa.RecordBatch:
    is_filled = totals.real > 0
    return pa.record_batch(
        {
            "first": pa.array([first], pa.int32()),
            "is_filled": [np.packbits(is_filled).tobytes()],
            "totals": [totals.compress(is_filled.ravel()).tobytes()],
        }
    )


def _merge_histograms(
    parts: pa.Table, start: int, n_nodes: int, n_cells: int
) -> np.ndarray:
    """Sum `HISTOGRAM_SCHEMA` rows into dense histograms for `n_nodes` nodes from index `start`."""
    merged = np.zeros(n_nodes * n_cells, complex)
    for first, is_filled, totals in zip(*parts.columns, strict=True):
        mask = np.unpackbits(np.frombuffer(is_filled.as_buffer(), np.uint8)).view(bool)
        target = merged[(first.as_py() - start) * n_cells :]
        np.add.at(target, mask.nonzero()[0], np.frombuffer(totals.as_buffer(), complex))
    return merged


def _concat_blocks(blocks: Iterator[tuple]) -> Iterator[tuple]:
    """Concatenate blocks in batches, yielding their IDs, row offsets, bins and residuals."""
    for group in batched(blocks, BLOCKS_PER_BATCH):
        block_ids, bins, residuals = zip(*group, strict=True)
        yield block_ids, np.cumsum([0, *map(len, residuals)]), np.hstack(
            bins
        ), np.hstack(residuals)


def _compute_partial_histograms(
    blocks: Iterator[tuple],
    nodes: Sequence[tuple[Path, float]],
    subsample: float,
    quantization_step: float,
    shape: tuple[int, int],
) -> np.ndarray:
    """Compute one partition's contribution to `FeatureBins.histograms`.

    For each path, the sample boundaries divide the blocks into disjoint segments. Each row is
    counted once, in its segment, and a node's histogram is the sum of the segments that its sample
    covers.
    """
    nodes_by_path = defaultdict(list)
    for index, (path, _) in enumerate(nodes):
        nodes_by_path[path].append(index)

    @cache
    def compute_segments(starts: tuple[float, ...]) -> tuple[np.ndarray, np.ndarray]:
        boundaries = np.array(
            sorted({0.0, 1.0, *starts, *((start + subsample) % 1 for start in starts)})
        )
        coverage = (
            (boundaries[:-1] + boundaries[1:]) / 2 - np.array(starts)[:, None]
        ) % 1 <= subsample
        is_used = coverage.any(axis=0)
        return np.column_stack([boundaries[:-1], boundaries[1:]])[
            is_used, None
        ], coverage[:, is_used].astype(float)

    plans = [
        (
            path,
            node_indices,
            *compute_segments(tuple(nodes[index][1] for index in node_indices)),
        )
        for path, node_indices in sorted(nodes_by_path.items())
    ]
    n_features, n_bins = shape
    histograms = np.zeros((len(nodes), n_features * n_bins * 2))
    for _, offsets, bins, residuals in _concat_blocks(blocks):
        get_node_rows, build_histogram = make_row_router(bins), make_histogram_builder(
            bins, np.rint(residuals / quantization_step) * quantization_step, n_bins
        )
        block_starts = offsets[:-1, None]
        block_sizes = np.diff(offsets)[:, None]
        for path, node_indices, bounds, coverage in plans:
            rows = get_node_rows(path)
            ranges = rows.searchsorted(
                block_starts + (bounds * block_sizes).astype(np.intp)
            )
            if len(node_indices) == 1:
                histograms[node_indices[0]] += build_histogram(
                    _select_ranges(rows, ranges)
                )
            else:
                histograms[node_indices] += coverage @ [
                    build_histogram(_select_ranges(rows, segment)) for segment in ranges
                ]
    return histograms


def _select_ranges(rows: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [rows[low:high] for low, high in ranges.reshape(-1, 2).tolist()]
    )
