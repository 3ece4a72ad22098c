"""A two-level CDX index mapping URLs to their capture records.

Each capture is a line that starts with its URL key. The host is reversed in the key so that a
site and its subdomains sort together. Spark sorts all lines and writes them in compressed blocks:

    <shard>.cdx.gz   blocks of lines, one gzip member per block
    <shard>.idx      sparse block index: the first line, offset and length of each block
    shards/          manifest with the first line of each shard; written last to commit the index

A lookup runs a binary search on the block index, reads only the candidate blocks, and runs
another binary search within each.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import files, rows, warc_records

LINES_PER_SHARD = 3_000_000

# Capped because the shard list is sent to every task. Enough for 300 billion captures.
MAX_SHARDS = 100_000

# 0xFF never occurs in UTF-8, so `prefix + sentinel` sorts after every string with that prefix.
PREFIX_END_SENTINEL = b"\xff"

BLOCKS_SCHEMA = "prefix binary, shard string, offset long, length long"
URL_PARTS_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#:]*)(:\d+)?([^?#]*)(?:\?([^#]*))?"
)


def url_key(url: Column) -> Column:
    """Convert a whitespace-free URL to a SURT-style key, such as `com,example,m)/page?a=1&b=2`.

    Lowercases the URL, sorts its query parameters, and strips the scheme, user info, leading
    `www.`, default port and fragment.
    """
    host, port, path, query = (
        F.regexp_extract(F.lower(url), URL_PARTS_PATTERN, n) for n in (1, 2, 3, 4)
    )
    labels = F.split(F.regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")
    return F.concat(
        F.array_join(F.reverse(labels), ","),
        F.when(port.isin(":80", ":443"), "").otherwise(port),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query == "", "").otherwise("?"),
        F.array_join(F.sort_array(F.split(query, "&")), "&"),
    )


def write_index(lines_df: DataFrame, folder: str, block_lines: int = 1000) -> None:
    """Sort the strings in the `line` column and write them as a new index in `folder`."""
    n_shards = max(
        rows.estimate_partition_count(lines_df),
        math.ceil(lines_df.count() / LINES_PER_SHARD),
    )
    sorted_df = lines_df.repartitionByRange(min(n_shards, MAX_SHARDS), "line")
    sorted_df = sorted_df.sortWithinPartitions("line").select(
        F.col("line").cast("binary")
    )
    write_shard = partial(_write_shard, folder=folder, block_lines=block_lines)
    sorted_df.mapInArrow(write_shard, "first binary, shard string").write.parquet(
        f"{folder}/shards"
    )


def search_index(prefixes_df: DataFrame, folder: str) -> DataFrame:
    """Return each distinct `prefix` paired with every indexed `line` that starts with it.

    Prefixes are range-partitioned and sorted, so each task loads few block indexes. Candidates are
    then repartitioned by block, so a broad prefix is spread across many tasks and each block is
    read only once.
    """
    manifest_rows = prefixes_df.sparkSession.read.parquet(f"{folder}/shards").collect()
    shards = sorted((bytes(first_line), shard) for first_line, shard in manifest_rows)
    lookup_df = prefixes_df.select(F.col("prefix").cast("binary")).dropna().distinct()
    lookup_df = lookup_df.repartitionByRange(
        rows.estimate_partition_count(lookup_df), "prefix"
    )
    locate_blocks = partial(_locate_blocks, folder=folder, shards=shards)
    blocks_df = lookup_df.sortWithinPartitions("prefix").mapInArrow(
        locate_blocks, BLOCKS_SCHEMA
    )
    blocks_df = blocks_df.withColumn("block", F.xxhash64("shard", "offset"))
    matches_df = rows.repartition_and_sort(blocks_df, "block").drop("block")
    matches_df = matches_df.mapInArrow(
        partial(_search_blocks, folder=folder), "prefix binary, line binary"
    )
    return matches_df.select(
        F.col("prefix").cast("string"), F.col("line").cast("string")
    )


def iter_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as Python tuples, converting `chunk_size` rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            columns = batch[start : start + chunk_size].columns
            yield from zip(*(column.to_pylist() for column in columns), strict=True)


def _to_record_batches(
    records: Iterable[tuple], *column_names: str
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(records, 10_000):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*chunk, strict=True)], column_names
        )


def _find_prefix_range(first_lines: Sequence[bytes], prefix: bytes) -> slice:
    """Return the slice of shards or blocks that may contain `prefix`, given sorted first lines."""
    return slice(
        max(bisect_left(first_lines, prefix) - 1, 0),
        bisect_left(first_lines, prefix + PREFIX_END_SENTINEL),
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, block_lines: int
) -> Iterator[pa.RecordBatch]:
    lines = (line for (line,) in iter_rows(batches))
    if (first_line := next(lines, None)) is None:
        return
    fs = files.open_filesystem(folder, create=True)
    temp_name = f"_{uuid.uuid4().hex}"
    with (
        fs.open_output_stream(f"{temp_name}.cdx.gz", compression=None) as data_file,
        fs.open_output_stream(f"{temp_name}.idx") as index_file,
    ):
        for block in batched(chain([first_line], lines), block_lines):
            gzip_member = warc_records.compress(b"\n".join(block) + b"\n")
            index_file.write(
                b"%b\t%d\t%d\n" % (block[0], data_file.tell(), len(gzip_member))
            )
            data_file.write(gzip_member)
    # Retries are idempotent: every attempt writes the same bytes, so they can share a final name.
    shard = hashlib.sha256(first_line).hexdigest()[:24]
    for suffix in (".cdx.gz", ".idx"):
        fs.move(temp_name + suffix, shard + suffix)
    yield from _to_record_batches([(first_line, shard)], "first", "shard")


def _locate_blocks(
    batches: Iterator[pa.RecordBatch], folder: str, shards: Sequence[tuple[bytes, str]]
) -> Iterator[pa.RecordBatch]:
    fs = files.open_filesystem(folder)
    shard_first_lines = [first_line for first_line, _ in shards]

    @lru_cache(maxsize=2)
    def load_block_index(shard: str) -> tuple[list[bytes], list[tuple[int, int]]]:
        with fs.open_input_stream(f"{shard}.idx") as index_file:
            entries = [
                entry.rsplit(b"\t", 2) for entry in index_file.read().split(b"\n")[:-1]
            ]
        return [first_line for first_line, *_ in entries], [
            (int(offset), int(length)) for _, offset, length in entries
        ]

    def iter_candidate_blocks() -> Iterator[tuple]:
        for (prefix,) in iter_rows(batches):
            for _, shard in shards[_find_prefix_range(shard_first_lines, prefix)]:
                first_lines, byte_ranges = load_block_index(shard)
                yield from (
                    (prefix, shard, *byte_range)
                    for byte_range in byte_ranges[
                        _find_prefix_range(first_lines, prefix)
                    ]
                )

    return _to_record_batches(
        iter_candidate_blocks(), "prefix", "shard", "offset", "length"
    )


def _search_blocks(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs = files.open_filesystem(folder)

    def iter_matches() -> Iterator[tuple]:
        for (shard, offset, length), lookups in groupby(
            iter_rows(batches), lambda row: row[1:]
        ):
            with fs.open_input_file(f"{shard}.cdx.gz") as data_file:
                lines = warc_records.decompress(
                    data_file.read_at(length, offset)
                ).split(b"\n")[:-1]
            for prefix, *_ in lookups:
                start, end = bisect_left(lines, prefix), bisect_left(
                    lines, prefix + PREFIX_END_SENTINEL
                )
                yield from ((prefix, line) for line in lines[start:end])

    return _to_record_batches(iter_matches(), "prefix", "line")
