"""Catalog of named raw transaction datasets under a common root directory."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfcast.errors import IngestionError
from shelfcast.fields import LINE_FIELDS, normalize_name
from shelfcast.functions.parsing import number_to_id, parse_timestamp
from shelfcast.functions.values import named, nan_to_null
from shelfcast.operators.frames import normalize_column_names, replace_nans_with_nulls
from shelfcast.sources import storage
from shelfcast.sources.tables import SCHEMAS
from shelfcast.sources.workbooks import load_workbooks, read_uploads

# Column headers of a transaction file, in `LINE_FIELDS` order.
HEADER = (
    "Invoice",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "Price",
    "Customer ID",
    "Country",
)

FORMATS = ("csv", "parquet", "xlsx")

# Escape quotes by doubling them and preserve whitespace so that any string round-trips.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Multiline CSV files are not splittable (one task reads each file), so cap the file size.
MAX_ROWS_PER_FILE = 1_000_000


class DatasetCatalog:
    """Catalog of datasets, each stored under `<root>/<name>` in its configured file format."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        formats: Mapping[str, str],
        line_ending: str = "\n",
    ):
        if unknown_formats := set(formats.values()) - set(FORMATS):
            raise ValueError(
                f"Unknown formats {sorted(unknown_formats)}; choose from {FORMATS}"
            )
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.formats = dict(formats)
        self._dialect = {**CSV_DIALECT, "lineSep": line_ending}

    def locate(self, name: str) -> str:
        """Return the dataset's path, raising `IngestionError` if it is unknown or missing."""
        return storage.require_path(self.spark, self._path(name))

    def load(self, name: str) -> DataFrame:
        """Read the dataset's raw invoice lines with declared types and normalized column names."""
        path = self.locate(name)
        if self.formats[name] == "xlsx":
            return load_workbooks(read_uploads(self.spark, path)).lines.select(
                *LINE_FIELDS
            )
        if self.formats[name] == "parquet":
            return _normalize_raw_schema(
                self.spark.read.option("mergeSchema", True).parquet(path), path
            )
        data_types = [
            field.dataType for field in StructType.fromDDL(SCHEMAS["invoice_lines"])
        ]
        reader = self.spark.read.schema(
            StructType(list(map(StructField, HEADER, data_types)))
        )
        # With the default `nullValue`, Spark would also read quoted empty strings as null.
        lines_df = reader.options(**self._dialect).csv(
            path,
            nullValue=uuid.uuid4().hex,
            multiLine=True,
            enforceSchema=False,
            mode="FAILFAST",
        )
        return replace_nans_with_nulls(normalize_column_names(lines_df))

    def export(self, name: str, lines_df: DataFrame) -> None:
        """Write raw invoice lines to a new CSV or Parquet dataset, failing if it already exists."""
        path = self._path(name)
        writer = (
            replace_nans_with_nulls(lines_df.select(*LINE_FIELDS)).toDF(*HEADER).write
        )
        if self.formats[name] == "csv":
            writer.options(
                **self._dialect,
                timestampNTZFormat=CSV_TIME_FORMAT,
                maxRecordsPerFile=MAX_ROWS_PER_FILE,
            ).csv(path)
        elif self.formats[name] == "parquet":
            writer.parquet(path)
        else:
            raise ValueError(
                f"Dataset {name!r} holds spreadsheets, which are only read"
            )

    def _path(self, name: str) -> str:
        if name not in self.formats:
            raise IngestionError(
                f"Unknown dataset {name!r}; known are {sorted(self.formats)}"
            )
        return f"{self.root}/{name}"


def _normalize_raw_schema(raw_df: DataFrame, path: str) -> DataFrame:
    """Conform to the invoice line schema, reconciling column names and types across files."""

    def cast_column(name: str, source_type: str, target_type: str) -> Column:
        if source_type in ("float", "double"):
            value = nan_to_null(named(name))
            return (
                number_to_id(value)
                if target_type == "string"
                else value.cast(target_type)
            )
        is_timestamp_string = (source_type, target_type) == ("string", "timestamp_ntz")
        return (
            parse_timestamp(named(name))
            if is_timestamp_string
            else named(name).cast(target_type)
        )

    columns = []
    for field in StructType.fromDDL(SCHEMAS["invoice_lines"]):
        matches = [
            column
            for column in raw_df.dtypes
            if normalize_name(column[0]) == field.name
        ]
        if not matches:
            raise IngestionError(
                f"No column {field.name!r} among {raw_df.columns} in {path}"
            )
        values = (
            cast_column(*column, field.dataType.simpleString()) for column in matches
        )
        columns.append(F.coalesce(*values).alias(field.name))
    return raw_df.select(*columns)
