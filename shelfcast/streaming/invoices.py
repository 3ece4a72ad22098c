"""Streaming jobs for spreadsheet uploads and invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.fields import LINE_FIELDS
from shelfcast.operators import cleaning
from shelfcast.operators.incremental import DemandTable, batch_label
from shelfcast.operators.quality import violation_counts
from shelfcast.sources.stored import TableFolder
from shelfcast.sources.tables import SCHEMAS
from shelfcast.sources.workbooks import load_workbooks
from shelfcast.streaming.core import deduplicate_stream, upsert_aggregate, start

LATE_ARRIVAL_THRESHOLD = "INTERVAL '24' HOUR"


def load_uploads(
    uploads_df: DataFrame, output: TableFolder, every: str | None = None
) -> StreamingQuery:
    """Append each upload's lines to `raw_lines` and its load status to `workbook_ledger`."""
    lines_table = output.table("raw_lines")
    ledger_table = output.table("workbook_ledger")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        result = load_workbooks(batch_df)
        lines_table.append(result.lines, batch_label(batch_id))
        ledger_table.append(result.ledger, batch_label(batch_id))

    return start(
        uploads_df.writeStream.foreachBatch(write_batch),
        output,
        "workbook_ledger",
        every,
    )


def clean_feed(
    feed_df: DataFrame, output: TableFolder, every: str | None = None
) -> StreamingQuery:
    """Clean and deduplicate the feed, and append the new lines; see `read_clean_feed`.

    Invalid lines are dropped before deduplication, and the state store holds only a digest of each
    valid line.
    """
    valid_df = cleaning.drop_invalid(cleaning.standardize(feed_df).select(*LINE_FIELDS))
    digest = F.unhex(F.sha2(F.to_json(F.struct(*LINE_FIELDS)), 256))
    new_df = deduplicate_stream(
        valid_df.withColumn("_digest", digest), ["_digest"]
    ).drop("_digest")
    writer = cleaning.fill_missing(cleaning.cast_lines(new_df)).writeStream.format(
        "parquet"
    )
    return start(
        writer.option("path", f"{output.path}/clean_feed"), output, "clean_feed", every
    )


def read_clean_feed(output: TableFolder) -> DataFrame:
    """Read the lines that `clean_feed` has committed so far."""
    return output.spark.read.schema(SCHEMAS["invoice_lines"]).parquet(
        f"{output.path}/clean_feed"
    )


def monitor_feed(
    feed_df: DataFrame, output: TableFolder, every: str | None = None
) -> StreamingQuery:
    """Maintain `feed_quality`: rule violations, unparseable dates and late lines by arrival day."""
    lines_df = cleaning.cast_feed(feed_df)
    is_late = F.col("received_at") - F.col("invoicedate") > F.expr(
        LATE_ARRIVAL_THRESHOLD
    )
    counts_df = lines_df.groupBy(
        F.col("received_at").cast("date").alias("received_on")
    ).agg(
        F.count("*").alias("n_rows"),
        *violation_counts(lines_df),
        F.count_if("bad_date").alias("bad_dates"),
        F.count_if(is_late).alias("late_rows"),
    )
    return upsert_aggregate(counts_df, ["received_on"], output, "feed_quality", every)


def maintain_demand(
    lines_df: DataFrame, output: TableFolder, every: str | None = None
) -> StreamingQuery:
    """Incrementally update `daily_demand` from raw lines.

    The full sales history would not fit in a state store. It is persisted in a table instead, from
    which each micro-batch reads only the affected days.
    """
    table = DemandTable(output)
    writer = lines_df.writeStream.foreachBatch(
        lambda df, batch_id: table.apply(batch_id, df)
    )
    return start(writer, output, "daily_demand", every)
