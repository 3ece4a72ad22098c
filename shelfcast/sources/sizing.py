"""Partition sizing that bounds the number of rows per task as input tables grow.

Sales tables compress about 25x in Parquet. At Spark's default partition size of 128 MB, a task
would read over ten million rows and need gigabytes of memory to deduplicate them.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

FILE_BYTES_PER_TASK = 8 << 20
FILES_PER_TASK = 32
MAX_SHUFFLE_PARTITIONS = 100_000

INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Auto-tuned values are recorded under this prefix to distinguish them from user overrides.
AUTO_TUNED_KEY_PREFIX = "spark.shelfcast.chosen."
LARGEST_INPUT_BYTES_KEY = "spark.shelfcast.largestInputBytes"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    initial_partitions = spark.conf.get(INITIAL_PARTITIONS_KEY, None)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_min_tasks(spark: SparkSession) -> int:
    """Return the task count for widening rows of the largest input so far: two per scan task."""
    return math.ceil(
        2 * int(spark.conf.get(LARGEST_INPUT_BYTES_KEY, "0")) / FILE_BYTES_PER_TASK
    )


def tune_partitioning(spark: SparkSession, n_bytes: int) -> None:
    """Tune scan and shuffle partitioning for a table of `n_bytes` on disk.

    Spark only supports these options at session level. User-set values are preserved, and nothing
    changes if the table fits in a single task.
    """
    if n_bytes <= FILE_BYTES_PER_TASK:
        return
    spark.conf.set(
        LARGEST_INPUT_BYTES_KEY,
        str(max(n_bytes, int(spark.conf.get(LARGEST_INPUT_BYTES_KEY, "0")))),
    )
    options = {
        "spark.sql.files.maxPartitionBytes": FILE_BYTES_PER_TASK,
        "spark.sql.files.openCostInBytes": FILE_BYTES_PER_TASK // FILES_PER_TASK,
    }
    n_tasks = min(math.ceil(n_bytes / FILE_BYTES_PER_TASK), MAX_SHUFFLE_PARTITIONS)
    if n_tasks > get_shuffle_partitions(spark):
        options[INITIAL_PARTITIONS_KEY] = n_tasks
    for key, value in options.items():
        if spark.conf.get(key, None) in (
            None,
            spark.conf.get(AUTO_TUNED_KEY_PREFIX + key, None),
        ):
            spark.conf.set(key, str(value))
            spark.conf.set(AUTO_TUNED_KEY_PREFIX + key, str(value))
