"""Task count scales with input size while partition size stays bounded."""

from datetime import datetime

import pytest

from shelfcast.operators.frames import get_target_parallelism
from shelfcast.plans import cleaning, inputs
from shelfcast.sources import sizing
from tests.support import get_executed_plan, write_tables


@pytest.fixture
def session(spark, monkeypatch):
    monkeypatch.setattr(sizing, "FILE_BYTES_PER_TASK", 16_384)
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return session


def add_files(data_dir, file_ids):
    for file_id in file_ids:
        values = "A", "mug", 1, datetime(2023, 1, 2), 1.0, "12", "North"
        write_tables(
            data_dir, invoice_lines=[(f"{file_id}-{n}", *values) for n in range(1000)]
        )
    return str(data_dir)


def test_larger_input_increases_partition_count_not_size(session, tmp_path):
    max_partition_sizes = []
    for file_ids in (range(6), range(6, 48)):
        lines_df = inputs.raw_lines(session, add_files(tmp_path, file_ids))
        counts_df = (
            lines_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        max_partition_sizes.append(max(n_rows for _, n_rows in counts_df.collect()))
    assert max_partition_sizes[1] <= max_partition_sizes[0] <= 3000

    distinct_df = cleaning.distinct_rows(session, str(tmp_path))
    n_partitions = sizing.get_shuffle_partitions(session)
    assert (
        get_target_parallelism(session) >= n_partitions > 8
        and distinct_df.count() == 48_000
    )
    assert f", {n_partitions}), ENSURE_REQUIREMENTS" in get_executed_plan(distinct_df)


def test_tuning_skips_small_tables_and_preserves_user_config(session):
    original_conf = session.conf.getAll
    sizing.tune_partitioning(session, 16_384)
    assert session.conf.getAll == original_conf
    user_conf = {
        "spark.sql.files.maxPartitionBytes": "1g",
        sizing.INITIAL_PARTITIONS_KEY: "9",
    }
    for key, value in user_conf.items():
        session.conf.set(key, value)
    sizing.tune_partitioning(session, 10**7)
    assert {key: session.conf.get(key) for key in user_conf} == user_conf
