"""Jobs for ingesting invoice lines from spreadsheets and loosely typed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.fields import LINE_FIELDS
from shelfcast.operators import cleaning
from shelfcast.operators.demand import daily_demand
from shelfcast.operators.frames import union_all
from shelfcast.plans import inputs
from shelfcast.sources.stored import TableFolder
from shelfcast.sources.tables import read_table
from shelfcast.sources.workbooks import load_workbooks, resolve_headers


def read_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw lines from all sheets of all workbooks, plus a table of corrupt workbooks."""
    load_result = load_workbooks(read_table(spark, data_dir, "workbooks"))
    tables = {"raw_lines": load_result.lines, "damaged_workbooks": load_result.damaged}
    return TableFolder(spark, output_dir).write_all(tables)["raw_lines"]


def resolve_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's column-to-field mapping, for checking an unfamiliar schema."""
    return resolve_headers(read_table(spark, data_dir, "workbooks"))


def workbooks_to_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean lines from all workbooks and their daily demand per product."""
    output = TableFolder(spark, output_dir)
    load_result = load_workbooks(read_table(spark, data_dir, "workbooks"))
    clean_df = cleaning.clean_lines(load_result.lines.select(*LINE_FIELDS))
    written_tables = output.write_all(
        {"clean_lines": clean_df, "damaged_workbooks": load_result.damaged}
    )
    return output.write("daily_demand", daily_demand(written_tables["clean_lines"]))


def parse_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the feed to the raw line schema, flagging rows with an unparseable date."""
    return cleaning.cast_feed(read_table(spark, data_dir, "line_feed"))


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the historical raw lines with all feed batches. Historical rows have a null batch."""
    history = cleaning.standardize(inputs.raw_lines(spark, data_dir))
    return union_all([history, parse_feed(spark, data_dir).drop("bad_date")])
