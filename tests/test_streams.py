"""Streaming output is independent of arrival order, micro-batch boundaries and restarts."""

import time
from pathlib import Path

import pytest

from shelfcast.plans import inputs_sql, streams, streams_sql
from shelfcast.sources.tables import stream_table
from shelfcast.streaming.invoices import monitor_feed
from tests.awkward import make_edge_case_tables
from tests.spreadsheets import make_workbook
from tests.support import (
    assert_rows,
    assert_same_table,
    collect_column,
    run_sql,
    write_tables,
)

REFERENCE_QUERIES = {
    streams.stream_clean_feed: ("line_feed", streams_sql.CLEAN_FEED),
    streams.stream_feed_quality: ("line_feed", streams_sql.FEED_QUALITY),
    streams.stream_daily_demand: ("invoice_lines", inputs_sql.DAILY_DEMAND),
    streams.stream_next_features: ("store_days", streams_sql.NEXT_FEATURES),
    streams.stream_forecast_errors: ("store_days", streams_sql.WEEKLY_ERRORS),
}


def delete_first_commit(output):
    """Simulate a crash after the first micro-batch is written but before it is committed."""
    commit_files = list(Path(output.path, "progress").glob("*/commits/*0*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_matches_sql_with_out_of_order_input_and_batch_replay(
    spark, tmp_path, output, job
):
    source, reference_sql = REFERENCE_QUERIES[job]
    tables = make_edge_case_tables()
    data_dir = write_tables(
        tmp_path / "data", issued_forecasts=tables["issued_forecasts"]
    )
    job(spark, write_tables(data_dir, **{source: tables[source][::2]}), output.path)
    delete_first_commit(output)
    result = job(
        spark, write_tables(data_dir, **{source: tables[source][1::2]}), output.path
    )
    assert_same_table(result, run_sql(reference_sql, data_dir))


def test_each_upload_is_loaded_exactly_once(spark, tmp_path, output):
    content = make_workbook({"Lines": [["Invoice"], [1], [2]], "Empty": []})
    data_dir = write_tables(
        tmp_path / "data", workbooks=[(1, "a", content), (2, "b", None)]
    )
    streams.stream_workbook_intake(spark, data_dir, output.path)
    delete_first_commit(output)
    write_tables(data_dir, workbooks=[(3, "a", content)])
    ledger = streams.stream_workbook_intake(spark, data_dir, output.path)
    expected = [
        (1, "a", "loaded", 2, 2),
        (2, "b", "damaged", 0, 0),
        (3, "a", "loaded", 2, 2),
    ]
    assert_rows(ledger, expected)
    assert collect_column(output.read("raw_lines"), "workbook_id") == [1, 1, 3, 3]


def test_running_stream_picks_up_new_files(spark, tmp_path, output):
    def wait_for_row_count(n_rows):
        deadline = time.monotonic() + 60
        table = output.table("feed_quality")
        while not (
            table.exists() and sum(collect_column(table.read(), "n_rows")) == n_rows
        ):
            assert time.monotonic() < deadline and not query.awaitTermination(1)

    feed = make_edge_case_tables()["line_feed"]
    data_dir = write_tables(tmp_path / "data", line_feed=feed[:10])
    query = monitor_feed(
        stream_table(spark, data_dir, "line_feed"), output, every="1 second"
    )
    try:
        wait_for_row_count(10)
        write_tables(data_dir, line_feed=feed[10:25])
        wait_for_row_count(25)
    finally:
        query.stop()
