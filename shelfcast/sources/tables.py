"""Schemas and readers for input tables, each a file or directory at `<data_dir>/<name>.parquet`."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.sources import sizing, storage

SCHEMAS = {
    # Raw invoice lines. There is no primary key, and every column is nullable.
    "invoice_lines": (
        "invoice string, stockcode string, description string, quantity bigint, "
        "invoicedate timestamp_ntz, price double, customer_id string, country string"
    ),
    # Invoice lines delivered in batches, with string dates and numeric customer IDs.
    "line_feed": (
        "batch_no int, received_at timestamp_ntz, invoice string, stockcode string, "
        "description string, quantity bigint, invoicedate string, price double, "
        "customer_id double, country string"
    ),
    # Uploaded .xlsx files of invoice lines.
    "workbooks": "workbook_id bigint, file_name string, content binary",
    # Daily unit sales per store and item. Multiple rows for the same day are exact duplicates.
    "store_days": (
        "store bigint, item_nbr bigint, sale_date date, sales bigint, unit_price double, "
        "is_promotion int, is_holiday int, category string"
    ),
    # Incremental unit sales delivered after the history cutoff, in batches numbered from 1.
    "store_day_updates": (
        "batch_no int, store bigint, item_nbr bigint, sale_date date, sales bigint"
    ),
    # Planned promotions and prices.
    "promo_plan": (
        "store bigint, item_nbr bigint, plan_date date, is_promotion int, unit_price double"
    ),
    "holidays": "holiday_date date, holiday_type string",
    # Backtest results exported from other planning tools.
    "scored_pairs": (
        "model string, store bigint, item_nbr bigint, fold int, sale_date date, "
        "y_true double, y_pred double"
    ),
    # Forecasts issued by those tools. A forecast date may appear under multiple issue dates.
    "issued_forecasts": (
        "model string, store bigint, item_nbr bigint, issued_on date, forecast_date date, "
        "forecast double, forecast_lower double, forecast_upper double"
    ),
}

# Approximate input size per micro-batch when a stream processes a backlog.
BYTES_PER_MICRO_BATCH = 256 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, raising `IngestionError` if it is missing."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        _prepare_read(spark, data_dir, name)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream of existing and newly arriving files."""
    _prepare_read(spark, data_dir, name)
    # The file source treats a plain path as a directory; a glob also matches a single file.
    glob_pattern = (
        re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir)) + f"/{{{name}.parquet}}"
    )
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", BYTES_PER_MICRO_BATCH).parquet(
        glob_pattern
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. settings or statuses) that needs no Python worker to read."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def _prepare_read(spark: SparkSession, data_dir: str, name: str) -> str:
    """Check that the table exists, tune session partitioning for its size and return its path."""
    path = storage.require_path(spark, f"{data_dir}/{name}.parquet")
    sizing.tune_partitioning(spark, storage.get_size_bytes(spark, path))
    return path
