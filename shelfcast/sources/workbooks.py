"""Ingestion of invoice lines from uploaded Excel workbooks.

An upload is a row of `workbook_id`, `file_name` and `content`. Zip archives are not splittable,
but decompression is cheap compared with parsing. Uploads are therefore repartitioned while still
compressed, and each task parses the first chunk of each sheet itself. Only the remaining chunks of
large sheets are shuffled again. Python only extracts raw cell values; Spark casts them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.errors import format_error
from shelfcast.fields import LINE_FIELDS, find_field_indices, normalize_name
from shelfcast.functions.parsing import parse_timestamp, serial_to_timestamp
from shelfcast.operators.frames import repartition_for_compute, union_all
from shelfcast.sources import storage
from shelfcast.sources.xlsx import CORRUPT_WORKBOOK_ERRORS, SheetChunk, Workbook

PIECE_BYTES = 2**20
HEADER_BYTES = 2**12

# Load status emitted for each upload after splitting and for each chunk after parsing.
LOAD_STATUS_TYPE = pa.struct(
    {
        "file_name": pa.string(),
        "n_sheets": pa.int32(),
        "n_rows": pa.int64(),
        "error": pa.string(),
    }
)

# A record is a load status, an invoice line or an unparsed chunk. Lists are in `LINE_FIELDS` order.
SHEET_CHUNK_TYPE = pa.struct(
    {
        "positions": pa.list_(pa.int32()),
        "xml": pa.binary(),
        "strings": pa.map_(pa.int64(), pa.string()),
        "rows_before": pa.int64(),
        "is_last": pa.bool_(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "workbook_id": pa.int64(),
        "outcome": LOAD_STATUS_TYPE,
        "sheet_name": pa.string(),
        "row_no": pa.int32(),
        "texts": pa.list_(pa.string()),
        "numbers": pa.list_(pa.string()),
        "piece": SHEET_CHUNK_TYPE,
    }
)

RESOLVED_COLUMNS_SCHEMA = pa.schema(
    {
        "workbook_id": pa.int64(),
        "sheet_name": pa.string(),
        "field": pa.string(),
        "column_no": pa.int32(),
        "header": pa.string(),
        "normalized_name": pa.string(),
    }
)


@dataclass(frozen=True)
class WorkbookLoadResult:
    """Raw invoice lines from all sheets (`lines`) and the load status of each upload (`ledger`)."""

    lines: DataFrame
    ledger: DataFrame

    @property
    def damaged(self) -> DataFrame:
        """The corrupt uploads and their error messages."""
        corrupt_df = self.ledger.where(F.col("status") == "damaged")
        return corrupt_df.select("workbook_id", "file_name", "error")


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read one .xlsx file, or all those under a directory, as uploads keyed by path hash."""
    reader = spark.read.format("binaryFile")
    files_df = reader.options(
        pathGlobFilter="*.[xX][lL][sS][xX]", recursiveFileLookup=True
    ).load(storage.require_path(spark, str(path)))
    nonempty_df = files_df.select(F.input_file_name().alias("file_name"), "content")
    # Spark lists zero-byte files but returns no rows for them. Add them back as corrupt uploads.
    empty_df = _list_input_files(files_df).join(
        nonempty_df.select("file_name"), "file_name", "left_anti"
    )
    return union_all([nonempty_df, empty_df]).select(
        F.xxhash64("file_name").alias("workbook_id"), "*"
    )


def load_workbooks(uploads_df: DataFrame) -> WorkbookLoadResult:
    """Parse each upload once. Corrupt uploads produce no lines and do not fail the load."""
    schema = from_arrow_schema(RECORD_SCHEMA)
    files_df = repartition_for_compute(
        uploads_df.select("workbook_id", "file_name", "content"), ["workbook_id"]
    )
    records_df = storage.materialize(
        files_df.mapInArrow(partial(_cut, size=PIECE_BYTES), schema)
    )
    chunks_df = records_df.where(F.isnotnull("piece.rows_before"))
    if not chunks_df.isEmpty():
        chunks_df = repartition_for_compute(
            chunks_df, ["workbook_id", "sheet_name", "piece.rows_before"]
        )
        records_df = records_df.union(
            storage.materialize(chunks_df.mapInArrow(_unpack_batches, schema))
        )

    statuses_df = records_df.where(F.isnotnull("outcome")).select(
        "workbook_id", "outcome.*"
    )
    has_no_errors = F.count("error") == 0
    load_report_df = statuses_df.groupBy("workbook_id").agg(
        F.max("file_name").alias("file_name"),
        F.when(has_no_errors, "loaded").otherwise("damaged").alias("status"),
        F.when(has_no_errors, F.max("n_sheets")).otherwise(0).alias("n_sheets"),
        F.when(has_no_errors, F.sum("n_rows")).otherwise(0).alias("n_rows"),
        F.min("error").alias("error"),
    )
    lines_df = records_df.where(F.isnotnull("row_no")).select(
        "workbook_id",
        "sheet_name",
        "row_no",
        *[_cast_field(name).alias(name) for name in LINE_FIELDS],
    )
    # Each upload is all-or-nothing. Materialize the corrupt IDs so the planner knows their size.
    corrupt_ids_df = storage.materialize(
        statuses_df.where(F.isnotnull("error")).select("workbook_id")
    )
    return WorkbookLoadResult(
        lines_df.join(corrupt_ids_df, "workbook_id", "left_anti"), load_report_df
    )


def resolve_headers(uploads_df: DataFrame) -> DataFrame:
    """Return the source column, if any, that each invoice line field maps to in each sheet."""
    uploads_df = repartition_for_compute(
        uploads_df.select("workbook_id", "content"), ["workbook_id"]
    )
    return uploads_df.mapInArrow(
        _resolve_header_batches, from_arrow_schema(RESOLVED_COLUMNS_SCHEMA)
    )


def _list_input_files(files_df: DataFrame) -> DataFrame:
    """Return the paths in a scan's file index as a DataFrame without copying them to Python."""
    spark = files_df.sparkSession
    jvm = files_df.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files_df._jdf.inputFiles()
    )
    java_dataset = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).toDF("file_name")


def _cast_field(field: str) -> Column:
    index = LINE_FIELDS.index(field)
    text = F.get("texts", index)
    number = F.get("numbers", index)
    integer_value = number.try_cast("decimal(38,0)")
    if field == "quantity":
        return integer_value.try_cast("long")
    if field == "price":
        return number.try_cast("double")
    if field == "invoicedate":
        return F.coalesce(
            serial_to_timestamp(number.try_cast("double")), parse_timestamp(text)
        )
    return F.coalesce(text, integer_value.cast("string"))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for index in range(batch.num_rows):
            yield batch.slice(index, 1).to_pylist()[0]


def _iter_chunk_records(workbook: Workbook, size: int) -> Iterator[dict]:
    for sheet_name in workbook.sheet_names:
        for chunk in workbook.pieces(sheet_name, size):
            if not chunk.rows_before:
                column_indices = list(
                    map(find_field_indices(chunk.headers()).get, LINE_FIELDS)
                )
            yield {
                "sheet_name": sheet_name,
                "piece": {"positions": column_indices, **chunk._asdict()},
            }


def _cut(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for upload in _iter_rows(batches):
        key = {"workbook_id": upload["workbook_id"]}
        status = {"file_name": upload["file_name"], "n_rows": 0}
        try:
            workbook = Workbook(upload["content"])
            status["n_sheets"] = len(workbook.sheet_names)
            for record in _iter_chunk_records(workbook, size):
                if record["piece"]["rows_before"]:
                    yield pa.RecordBatch.from_pylist([key | record], RECORD_SCHEMA)
                else:
                    yield _unpack(key | record)
        except CORRUPT_WORKBOOK_ERRORS as error:
            status["error"] = format_error(error)
        yield pa.RecordBatch.from_pylist([key | {"outcome": status}], RECORD_SCHEMA)


def _parse_line_records(record: dict) -> list[dict]:
    fields = record["piece"]
    column_indices = record["piece"]["positions"]
    chunk = SheetChunk(
        fields["xml"], dict(fields["strings"]), fields["rows_before"], fields["is_last"]
    )
    return [
        {
            "workbook_id": record["workbook_id"],
            "sheet_name": record["sheet_name"],
            "row_no": row.number,
            "texts": list(map(row.texts.get, column_indices)),
            "numbers": list(map(row.numbers.get, column_indices)),
        }
        for row in chunk.rows()
        if row.number > 1
    ]


def _unpack(record: dict) -> pa.RecordBatch:
    """Parse a chunk into its invoice line records and a load status record."""
    key = {"workbook_id": record["workbook_id"]}
    try:
        lines = _parse_line_records(record)
        status_record = key | {"outcome": {"n_rows": len(lines)}}
        return pa.RecordBatch.from_pylist([*lines, status_record], RECORD_SCHEMA)
    except CORRUPT_WORKBOOK_ERRORS as error:
        return pa.RecordBatch.from_pylist(
            [key | {"outcome": {"error": format_error(error)}}], RECORD_SCHEMA
        )


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(_unpack, _iter_rows(batches))


def _iter_header_records(workbook_id: int, workbook: Workbook) -> Iterator[dict]:
    for sheet_name in workbook.sheet_names:
        headers = next(workbook.pieces(sheet_name, HEADER_BYTES)).headers()
        column_indices = find_field_indices(headers)
        for field in LINE_FIELDS:
            record = {
                "workbook_id": workbook_id,
                "sheet_name": sheet_name,
                "field": field,
            }
            if field in column_indices:
                record["column_no"] = column_indices[field] + 1
                record["header"] = headers[column_indices[field]]
                record["normalized_name"] = normalize_name(record["header"])
            yield record


def _resolve_header_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for upload in _iter_rows(batches):
        try:
            records = list(
                _iter_header_records(upload["workbook_id"], Workbook(upload["content"]))
            )
        except CORRUPT_WORKBOOK_ERRORS:
            continue
        yield pa.RecordBatch.from_pylist(records, RESOLVED_COLUMNS_SCHEMA)
