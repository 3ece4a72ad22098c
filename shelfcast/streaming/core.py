"""Shared helpers for the streaming jobs.

No job sets a watermark: a line that arrives months late, or a duplicate sent a year later, must be
processed like any other. State therefore grows with the number of distinct keys, so use the
RocksDB state store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfcast.sources.stored import TableFolder

NUM_SALT_BUCKETS = 64


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, regardless of how late its duplicates arrive.

    Streaming deduplication does no partial aggregation before its shuffle. Rows are therefore
    deduplicated on a salted key first, which spreads a hot key over many tasks.
    """
    salted_df = stream_df.withColumn("_salt", F.spark_partition_id() % NUM_SALT_BUCKETS)
    return (
        salted_df.dropDuplicates([*keys, "_salt"])
        .drop("_salt")
        .dropDuplicates(list(keys))
    )


def start(
    writer: DataStreamWriter, output: TableFolder, name: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint for `name` in `output`.

    If `every` is a trigger interval such as '5 minutes', the query keeps running. Otherwise it
    processes all available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_path = f"{output.path}/progress/{name}"
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def upsert_aggregate(
    agg_df: DataFrame,
    keys: Sequence[str],
    output: TableFolder,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Upsert the changed rows of a streaming aggregate into the stored table `name`.

    The write is idempotent: a micro-batch replayed after a restart upserts the same rows again.
    """
    table = output.table(name)
    writer = agg_df.writeStream.foreachBatch(
        lambda batch_df, _: table.upsert(batch_df, keys)
    )
    return start(writer.outputMode("update"), output, name, every)
