"""Parquet tables with atomic overwrite, append and upsert.

Each write goes to its own directory and becomes visible once a versioned commit references it:

    <table>/_writes/commit_id=<id>/part-*.parquet
    <table>/_commits/<version>   the writes that make up the table at this version
    <table>/_labels/<label>      the version of the commit with this label

A job that fails mid-write therefore leaves the table unchanged. Readers unaware of the commit log
see no data rather than a mix of stale and current rows; `StoredTable.folders` returns the paths
they should read. Files are never deleted; `StoredTable.superseded` lists the directories that can
be expired. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.errors import IngestionError
from shelfcast.session import run_concurrently
from shelfcast.sources import storage

# Tiered compaction: this many same-level writes in a partition are merged into one at the next
# level. Directories per partition and write amplification grow logarithmically with write count.
WRITES_PER_MERGE = 8


class _FileGroup(NamedTuple):
    """The files from one write to one partition, along with their compaction level."""

    write: str
    partition: str
    level: int


class _Commit(NamedTuple):
    """A table snapshot. `whole` lists the writes with no file group replaced by compaction."""

    label: str
    kind: str
    write: str
    schema: dict
    keys: list[str]
    properties: dict
    parts: list[_FileGroup]
    whole: list[str]


class StoredTable:
    """A table at `path`, partitioned by `partition_by` and sorted within files by `sort_by`.

    A `label` is an idempotency key that identifies the source batch of a write, so a rerun can
    detect which batches it has already applied.

    Rows are shuffled by the partition columns before writing to avoid small files. With
    `bulk_load`, the initial full-history write skips this shuffle and each task writes directly.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        bulk_load: bool = False,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self.bulk_load = bulk_load

    def exists(self) -> bool:
        return storage.exists(self.spark, self._commit_path(0))

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self._labelled(label) is not None

    def replace(self, rows: DataFrame, properties: Mapping | None = None) -> None:
        """Overwrite the table with `rows`, storing `properties` as JSON commit metadata."""
        self._commit(rows, "full", "", properties=properties)

    def append(self, rows: DataFrame, label: str) -> None:
        """Append rows idempotently, skipping the write if this label is already committed."""
        if not self.has(label):
            self._commit(rows, "append", label)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        label: str = "",
        properties: Mapping | None = None,
    ) -> None:
        """Insert rows, replacing existing rows with the same keys.

        Keys must be unique and non-null, and a key must always map to the same partition.
        """
        if not keys:
            raise ValueError("An upsert needs key columns")
        self._commit(rows, "upsert", label, keys, properties)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        latest = self._latest()
        return self._current_rows(latest, latest.parts)

    def written_by(self, label: str) -> DataFrame:
        """Read the rows written under this label, even if they have since been superseded."""
        if not (commit := self._labelled(label)):
            raise IngestionError(f"No write labelled {label!r} at {self.path}")
        return self._scan(commit, [self._folder(commit.write)]).drop("commit_id")

    def properties(self) -> dict:
        """Return the properties of the latest commit."""
        return self._latest().properties

    def folders(self) -> list[str]:
        """Return the Parquet directories of the current snapshot, for external readers.

        An overwritten table has exactly one. After upserts, the current row for a key is in the
        last directory that contains the key.
        """
        latest = self._latest()
        return self._folders(latest, latest.parts) or [self._folder(latest.write)]

    def superseded(self) -> list[str]:
        """Return the directories that the current snapshot no longer references."""
        latest = self._latest()
        referenced_ids = {latest.write, *(part.write for part in latest.parts)}
        dir_names = storage.list_names(self.spark, f"{self.path}/_writes")
        write_ids = (name.removeprefix("commit_id=") for name in dir_names)
        return [
            self._folder(write_id)
            for write_id in write_ids
            if write_id not in referenced_ids
        ]

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:08d}"

    def _label_path(self, label: str) -> str:
        if not re.fullmatch(r"[A-Za-z0-9_-]+", label):
            raise ValueError(
                f"A label may hold only letters, digits, '_' and '-': {label!r}"
            )
        return f"{self.path}/_labels/{label}"

    def _folder(self, write_id: str) -> str:
        return f"{self.path}/_writes/commit_id={write_id}"

    def _n_commits(self) -> int:
        """Count commits using exponential search to avoid a directory listing."""

        def is_missing(version: int) -> bool:
            return not storage.exists(self.spark, self._commit_path(version))

        upper_bound = next(
            2**power - 1 for power in count() if is_missing(2**power - 1)
        )
        return bisect_left(
            range(upper_bound), True, (upper_bound + 1) // 2, key=is_missing
        )

    def _load(self, version: int) -> _Commit:
        commit = _Commit(
            **json.loads(storage.read_text(self.spark, self._commit_path(version)))
        )
        return commit._replace(parts=[_FileGroup(*part) for part in commit.parts])

    def _latest(self) -> _Commit:
        if not (n_commits := self._n_commits()):
            raise IngestionError(f"No stored table at {self.path}")
        return self._load(n_commits - 1)

    def _labelled(self, label: str) -> _Commit | None:
        if storage.exists(self.spark, marker_path := self._label_path(label)):
            return self._load(int(storage.read_text(self.spark, marker_path)))
        return (
            latest
            if self.exists() and (latest := self._latest()).label == label
            else None
        )

    def _folders(self, commit: _Commit, parts: Sequence[_FileGroup]) -> list[str]:
        """Return the minimal list of directories that contain exactly these file groups."""
        whole_writes = set(commit.whole) - {
            part.write for part in set(commit.parts) - set(parts)
        }
        locations = {
            (part.write, "" if part.write in whole_writes else part.partition)
            for part in parts
        }
        return [
            f"{self._folder(write_id)}/{subdir}".rstrip("/")
            for write_id, subdir in sorted(locations)
        ]

    def _scan(self, commit: _Commit, paths: Sequence[str]) -> DataFrame:
        schema = (
            StructType.fromJson(commit.schema).add("commit_id", "string").toNullable()
        )
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/_writes"
        )
        return reader.parquet(*paths).to(schema)

    def _current_rows(self, commit: _Commit, parts: Sequence[_FileGroup]) -> DataFrame:
        base_parts = {part.partition: part for part in reversed(parts)}
        delta_parts = [part for part in parts if part != base_parts[part.partition]]
        if not (commit.keys and delta_parts):
            return self._scan(commit, self._folders(commit, parts)).drop("commit_id")
        updated_partitions = {part.partition for part in delta_parts}
        base_df = self._scan(
            commit,
            self._folders(commit, [base_parts[name] for name in updated_partitions]),
        )
        updates_df = self._scan(commit, self._folders(commit, delta_parts))
        # Include the partition columns in the keys so partition filters push down to the scans.
        keys = list(dict.fromkeys([*self.partition_by, *commit.keys]))
        row_number = F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.desc("commit_id"))
        )
        latest_df = (
            updates_df.withColumn("_age", row_number)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )
        unchanged_df = base_df.join(updates_df.select(*keys), keys, "left_anti")
        current_df = latest_df.unionByName(unchanged_df)
        # Partitions with a single write bypass the join to avoid a possible shuffle.
        if unchanged_parts := [
            part for part in parts if part.partition not in updated_partitions
        ]:
            current_df = current_df.unionByName(
                self._scan(commit, self._folders(commit, unchanged_parts))
            )
        return current_df.drop("commit_id")

    def _write(
        self, commit: _Commit, rows: DataFrame, write_id: str, level: int
    ) -> _Commit:
        """Write the rows and return a snapshot that includes the new file groups."""
        if self.partition_by and (commit.parts or not self.bulk_load):
            rows = rows.hint("rebalance", *self.partition_by)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        rows.write.partitionBy(*self.partition_by).parquet(self._folder(write_id))
        partitions = [""]
        if self.partition_by:
            names = storage.list_names(self.spark, self._folder(write_id))
            partitions = [name for name in names if "=" in name]
        new_parts = [_FileGroup(write_id, partition, level) for partition in partitions]
        whole_writes = [*commit.whole, write_id] if new_parts else commit.whole
        return commit._replace(parts=commit.parts + new_parts, whole=whole_writes)

    def _merge_crowded(self, commit: _Commit) -> _Commit:
        """Compact, level by level, the partitions that have reached `WRITES_PER_MERGE` writes."""
        for level in count():
            by_partition: dict[str, list[_FileGroup]] = {}
            for part in commit.parts:
                if part.level == level:
                    by_partition.setdefault(part.partition, []).append(part)
            to_compact = [
                part
                for tier in by_partition.values()
                if len(tier) >= WRITES_PER_MERGE
                for part in tier
            ]
            if not to_compact:
                return commit
            base_commit = commit._replace(
                parts=sorted(set(commit.parts) - set(to_compact)),
                whole=sorted(set(commit.whole) - {part.write for part in to_compact}),
            )
            compacted_df = self._current_rows(commit, to_compact)
            commit = self._write(
                base_commit,
                compacted_df,
                f"{commit.write}-merged{level + 1}",
                level + 1,
            )

    def _commit(
        self,
        rows: DataFrame,
        kind: str,
        label: str,
        keys: Sequence[str] = (),
        properties: Mapping | None = None,
    ) -> None:
        if label:
            self._label_path(label)
        version = self._n_commits()
        retained_state = ([], [])
        if version:
            previous = self._load(version - 1)
            if {kind, previous.kind} == {"append", "upsert"}:
                raise ValueError(f"Appends and upserts cannot be mixed in {self.path}")
            # Defer each label marker until the next commit, so committing is one atomic file write.
            if previous.label and not storage.exists(
                self.spark, self._label_path(previous.label)
            ):
                storage.create_text_file(
                    self.spark, self._label_path(previous.label), str(version - 1)
                )
            if kind != "full":
                retained_state = previous.parts, previous.whole
        write_id = f"{version:08d}-{uuid.uuid4().hex[:12]}"
        metadata = rows.schema.jsonValue(), list(keys), dict(properties or {})
        commit = self._write(
            _Commit(label, kind, write_id, *metadata, *retained_state),
            rows,
            write_id,
            0,
        )
        commit_json = json.dumps(self._merge_crowded(commit)._asdict())
        storage.create_text_file(self.spark, self._commit_path(version), commit_json)


class TableFolder:
    """A directory of named tables, such as the outputs of one job.

    The directory is created on the first write. If `path` is omitted, a unique path is generated
    under `storage.get_output_root`.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(
            path or f"{storage.get_output_root(spark)}/run-{uuid.uuid4().hex}"
        ).rstrip("/")

    def folder(self, name: str) -> TableFolder:
        return TableFolder(self.spark, f"{self.path}/{name}")

    def table(
        self,
        name: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        bulk_load: bool = False,
    ) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.path}/{name}", partition_by, sort_by, bulk_load
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the named table and read it back."""
        self.table(name).replace(rows)
        return self.read(name)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and read them back."""
        stored_dfs = run_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, stored_dfs, strict=True))
