"""Shared storage for intermediate results, and small-file I/O on any Hadoop file system."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import IngestionError
from shelfcast.session import is_local_mode


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-"))
        root = sc.getCheckpointDir()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def get_output_root(spark: SparkSession) -> str:
    """Where results go that were given no folder, as named by `spark.shelfcast.output.dir`.

    Unlike intermediate results they are meant to last. Without the setting, a cluster keeps them
    in its warehouse, and a single machine beside its intermediate results.
    """
    if root := spark.conf.get("spark.shelfcast.output.dir", None):
        return root.rstrip("/")
    if is_local_mode(spark):
        return f"{get_shared_root(spark)}/shelfcast-outputs"
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/shelfcast-outputs"


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark)}/shelfcast/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back, so it is computed once and survives executor loss."""
    path = make_unique_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Like `materialize`, but for consumers that need every column and the same partitioning."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return `path`, raising `IngestionError` if it does not exist."""
    if not exists(spark, path):
        raise IngestionError(f"No such file or folder: {path}")
    return path


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, raising `FileExistsError` if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"Another job has written {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
