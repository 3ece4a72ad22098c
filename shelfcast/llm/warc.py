"""Write pages to WARC files and retrieve them through a capture index.

Tasks write files directly to shared storage. Each completed file is renamed using its content
hash, and the index references only files from successful tasks, so failed or retried task
attempts are harmless.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.functions.values import named
from shelfcast.llm import capture_index, files, rows, warc_records
from shelfcast.sources import storage

# Capture location stored in each index line. For revisits, `payload_*` locates the original record.
LOCATION_COLUMNS = (
    "file",
    "offset",
    "length",
    "payload_file",
    "payload_offset",
    "payload_length",
)
CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "uri": pa.string(),
        "digest": pa.string(),
        "record_id": pa.string(),
        **{
            name: pa.string() if name.endswith("file") else pa.int64()
            for name in LOCATION_COLUMNS
        },
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)

# Size of the file byte ranges assigned to read tasks, and the target size of their output batches.
READ_BUFFER_BYTES = 4 << 20


class WebArchive:
    """A WARC archive in `folder`, which must be accessible to both Spark and PyArrow."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)

    def write(
        self,
        pages: DataFrame,
        id_col: str = "page_id",
        url_col: str = "url",
        html_col: str = "html",
        min_revisit_bytes: int = 1000,
        file_bytes: int = 1 << 30,
        block_lines: int = 1000,
        captured_at: datetime | None = None,
    ) -> WebArchive:
        """Write and index one record per row, including duplicate rows. The folder must be new.

        The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of
        at least `min_revisit_bytes` are deduplicated: pages with the largest ID are written as
        responses, and the rest as revisit records without a payload. A page with a null ID is
        always a response. A null URL is stored as `about:blank`, and whitespace in URLs is
        percent-encoded. Other columns are ignored. Empty input produces an empty archive. Each
        task holds a few copies of its largest page in memory at once.
        """
        if storage.list_names(self.spark, self.folder):
            raise FileExistsError(f"An archive needs a new folder: {self.folder}")
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        write_partition = partial(
            _write_files, folder=self.folder, date=date, file_bytes=file_bytes
        )

        def write_records(df: DataFrame) -> DataFrame:
            missing_cols = [
                name for name in _PendingRecord._fields if name not in df.columns
            ]
            df = df.withColumns(dict.fromkeys(missing_cols, F.lit(None).cast("string")))
            df = df.select(*_PendingRecord._fields)
            return storage.materialize(
                df.mapInArrow(write_partition, from_arrow_schema(CAPTURE_SCHEMA))
            )

        payload = rows.clean_text(html_col).cast("binary")
        join_keys = ["page_id", "digest"]
        entries = pages.select(
            named(id_col).cast("long").alias("page_id"),
            _escape_uri(named(url_col)).alias("uri"),
            F.sha1(payload).alias("digest"),
            F.length(payload).alias("size"),
            payload.alias("payload"),
        )
        candidates = entries.drop("payload").where(F.col("size") >= min_revisit_bytes)
        candidates = storage.materialize(candidates.dropna(subset="page_id"))
        max_ids = rows.aggregate_duplicate_keys(
            candidates, "digest", F.max("page_id").alias("newest")
        )
        revisits = storage.materialize(
            candidates.join(max_ids, "digest").where("page_id < newest")
        )
        revisit_keys = rows.broadcast_if_small(revisits.select(*join_keys))
        responses = write_records(entries.join(revisit_keys, join_keys, "left_anti"))

        original = F.min(
            F.struct("page_id", "uri", "record_id", "file", "offset", "length")
        )
        referenced = responses.join(max_ids, "digest").where("page_id = newest")
        originals = storage.materialize(
            referenced.groupBy("digest").agg(original.alias("original"))
        )
        captures = responses.union(write_records(revisits.join(originals, "digest")))

        line = F.concat(
            _index_prefix(F.col("uri"), F.col("page_id")),
            F.to_json(F.struct(*LOCATION_COLUMNS)),
        )
        lines = storage.materialize(captures.select(line.alias("line")))
        capture_index.write_index(lines, f"{self.folder}/index", block_lines)
        return self

    def find(
        self, lookup_df: DataFrame, url_col: str = "url", id_col: str | None = None
    ) -> DataFrame:
        """Return the distinct capture locations for the given URLs, filtered by `id_col` if set.

        URLs match if they have the same `capture_index.url_key`. Unmatched URLs produce no rows.
        """
        prefix = _index_prefix(
            _escape_uri(named(url_col)), named(id_col).cast("long") if id_col else None
        )
        return self._locations(lookup_df.select(prefix.alias("prefix")))

    def find_domains(
        self, lookup_df: DataFrame, domain_col: str = "domain"
    ) -> DataFrame:
        """Return the distinct capture locations for the given hosts and all their subdomains."""
        host = F.substring_index(capture_index.url_key(named(domain_col)), ")", 1)
        prefixes = F.explode(
            F.array(*(F.concat(host, F.lit(delimiter)) for delimiter in "),:"))
        )
        return self._locations(lookup_df.select(prefixes.alias("prefix"))).distinct()

    def find_all(self) -> DataFrame:
        """Return the locations of all captures."""
        return self._locations(self.spark.range(1).select(F.lit("").alias("prefix")))

    def read(self, locations: DataFrame) -> DataFrame:
        """Fetch records by range read as `page_id`, `url`, `record_type`, `refers_to`, `payload`.

        Revisits resolve to the payload of the response they reference. The read fails if a payload
        does not match its record's digest.
        """
        range_key = F.xxhash64("file", F.floor(F.col("offset") / READ_BUFFER_BYTES))
        partitioned = rows.repartition_and_sort(
            locations.withColumn("stretch", range_key), "stretch", "offset"
        )
        read_partition = partial(_read_records, folder=self.folder)
        return partitioned.select(*LOCATION_COLUMNS).mapInArrow(
            read_partition, from_arrow_schema(RECORD_SCHEMA)
        )

    def _locations(self, prefixes: DataFrame) -> DataFrame:
        index_path = f"{self.folder}/index"
        storage.require_path(self.spark, f"{index_path}/shards")
        lines = capture_index.search_index(prefixes, index_path)
        metadata = F.from_json(
            F.substring_index("line", " ", -1), from_arrow_schema(CAPTURE_SCHEMA)
        )
        return lines.select(metadata.alias("about")).select(
            *(f"about.{name}" for name in LOCATION_COLUMNS)
        )


class _PendingRecord(NamedTuple):
    """A page to write, with either its `payload` or a reference to the `original` record."""

    page_id: int | None
    uri: str
    digest: str
    size: int
    payload: bytes | None
    original: dict | None


def _escape_uri(url: Column) -> Column:
    """Percent-encode spaces and control characters so the URL is safe in headers and index lines."""
    url = F.make_valid_utf8(F.coalesce(url, F.lit("about:blank")))
    unsafe_pattern = r"[\x00-\x20\x7F]"

    def encode_char(char: Column) -> Column:
        return F.when(
            char.rlike(unsafe_pattern), F.concat(F.lit("%"), F.hex(char))
        ).otherwise(char)

    escaped = F.array_join(F.transform(F.split(url, ""), encode_char), "")
    return F.when(url.rlike(unsafe_pattern), escaped).otherwise(url)


def _index_prefix(uri: Column, page_id: Column | None) -> Column:
    """Build the index line prefix for a URI, optionally narrowed to one page ID."""
    id_parts = (
        [] if page_id is None else [F.coalesce(page_id.cast("string"), F.lit("-"))]
    )
    return F.concat_ws(
        " ", rows.bind_once(uri, capture_index.url_key), *id_parts, F.lit("")
    )


def _format_digest(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def _encode_record(entry: _PendingRecord, record_id: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "revisit" if entry.original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": entry.uri,
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(entry.digest)),
        "Page-ID": entry.page_id,
    }
    if entry.original:
        headers |= {
            "WARC-Profile": warc_records.REVISIT_PROFILE,
            "WARC-Refers-To": entry.original["record_id"],
            "WARC-Refers-To-Target-URI": entry.original["uri"],
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": entry.original["page_id"],
        }
    return warc_records.encode(headers, entry.payload or b"", entry.size)


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    entries = enumerate(map(_PendingRecord._make, capture_index.iter_rows(batches)))
    # Both loops share one iterator: the outer loop opens a new file and the inner loop fills it.
    for first_entry in entries:
        fs = files.open_filesystem(folder, create=True)
        temp_name = f"_{uuid.uuid4().hex}.open"
        content_hash = hashlib.sha256()
        captures = []
        offset = 0
        with fs.open_output_stream(temp_name, buffer_size=1 << 20) as stream:
            for row_index, entry in chain([first_entry], entries):
                record_key = f"{folder}/{partition_id}/{row_index}/{entry.page_id}/{entry.digest}"
                record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"
                member = _encode_record(entry, record_id, date)
                stream.write(member)
                content_hash.update(member)
                payload_location = [
                    (entry.original or {}).get(name) for name in LOCATION_COLUMNS[:3]
                ]
                captures.append(
                    (
                        *entry[:3],
                        record_id,
                        None,
                        offset,
                        len(member),
                        *payload_location,
                    )
                )
                offset += len(member)
                if offset >= file_bytes:
                    break
        file_name = f"part-{partition_id:05d}-{content_hash.hexdigest()[:24]}.warc.gz"
        fs.move(temp_name, file_name)
        columns = dict(
            zip(CAPTURE_SCHEMA.names, zip(*captures, strict=True), strict=True)
        )
        yield pa.record_batch(
            columns | {"file": [file_name] * len(captures)}, CAPTURE_SCHEMA
        )


def _read_records(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    open_file = lru_cache(maxsize=16)(files.open_filesystem(folder).open_input_file)

    def read_record(
        file: str, offset: int, length: int
    ) -> tuple[dict[str, str], bytes]:
        return warc_records.decode(open_file(file).read_at(length, offset))

    read_original = lru_cache(maxsize=8)(read_record)
    records = []
    buffered_bytes = 0
    for location in capture_index.iter_rows(batches):
        headers, payload = read_record(*location[:3])
        if headers["WARC-Type"] == "revisit":
            _, payload = read_original(*location[3:])
        if (
            _format_digest(hashlib.sha1(payload).digest())
            != headers["WARC-Payload-Digest"]
        ):
            raise ValueError(
                f"The payload of the record at {location[:2]} has another digest"
            )
        page_id, refers_to = (
            headers.get(name) for name in ("Page-ID", "Refers-To-Page-ID")
        )
        records.append(
            {
                "page_id": page_id and int(page_id),
                "url": headers["WARC-Target-URI"],
                "record_type": headers["WARC-Type"],
                "refers_to": refers_to and int(refers_to),
                "payload": payload,
            }
        )
        buffered_bytes += len(payload) + location[2]
        if buffered_bytes >= READ_BUFFER_BYTES:
            yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
            records, buffered_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
