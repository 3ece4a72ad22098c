"""Helpers for direct file I/O from tasks, on storage shared by all executors."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so every task resolves it the way Spark does."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem.makeQualified(hadoop_path).toString()


def open_filesystem(uri: str, create: bool = False) -> fs.FileSystem:
    """Return a PyArrow filesystem rooted at a directory URI from `qualify_path`."""
    if uri.startswith("file:"):
        filesystem = fs.LocalFileSystem()
        path = re.sub("^file:(//)?", "", uri)
    else:
        filesystem, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    if create:
        filesystem.create_dir(path)
    return fs.SubTreeFileSystem(path, filesystem)
