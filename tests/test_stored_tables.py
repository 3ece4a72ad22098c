from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shelfcast.errors import IngestionError
from shelfcast.sources import storage, stored
from shelfcast.sources.experiment_log import ExperimentLog, ModelRun
from tests.support import assert_rows, collect_column

KEY_VALUE_SCHEMA = "k int, v string"


def test_overwrite_keeps_previous_version_readable(table, output):
    before = output.write("t", table([(1, "a")], KEY_VALUE_SCHEMA))
    after = output.write("t", table([(2.5,)], "other double"))
    assert_rows(before, [(1, "a")])
    assert_rows(after, [(2.5,)])
    (superseded_path,) = output.table("t").superseded()
    assert Path(superseded_path).is_dir()


def test_direct_parquet_read_never_returns_duplicates(spark, table, output):
    for _ in range(2):
        output.write("t", table([(1, "a")], KEY_VALUE_SCHEMA))
    with pytest.raises(AnalysisException):
        spark.read.parquet(output.table("t").path)
    assert_rows(spark.read.parquet(*output.table("t").folders()), [(1, "a")])


def test_listing_and_scans_stay_bounded_after_many_appends(spark, output, monkeypatch):
    log = output.table("t")
    for batch_id in range(200):
        log.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), f"batch-{batch_id}"
        )
    exists, calls = storage.exists, []
    monkeypatch.setattr(
        storage, "exists", lambda *args: calls.append(args) or exists(*args)
    )
    monkeypatch.delattr(storage, "list_names")
    assert collect_column(log.read(), "id") == list(range(200)) and len(calls) <= 17
    assert len(log.folders()) == 4 and log.has("batch-7") and not log.has("batch-200")


def test_failed_write_leaves_table_unchanged(table, output):
    output.write("t", table([(1, "a")], KEY_VALUE_SCHEMA))
    with pytest.raises(Exception, match="stopped"):
        output.write(
            "t",
            output.read("t").withColumn("v", F.raise_error("stopped").cast("string")),
        )
    assert_rows(output.read("t"), [(1, "a")])


def test_append_is_idempotent(table, output):
    log = output.table("t", partition_by=["v"])
    log.append(table([], KEY_VALUE_SCHEMA), "empty")
    assert log.read().dtypes == [("k", "int"), ("v", "string")]
    for label in ("batch-1", "batch-2", "batch-1"):
        log.append(table([(1, label)], KEY_VALUE_SCHEMA), label)
    assert_rows(log.read(), [(1, "batch-1"), (1, "batch-2")])


def test_upserts_replace_by_key_and_are_compacted(table, output, monkeypatch):
    monkeypatch.setattr(stored, "WRITES_PER_MERGE", 4)
    target, expected = output.table("t"), {}
    for step in range(5):
        updates = {0: None if step % 2 else str(step), step + 1: "new"}
        target.upsert(table(updates.items(), KEY_VALUE_SCHEMA), ["k"], f"step-{step}")
        expected |= updates
        assert_rows(output.read("t"), list(expected.items()))
    assert len(target.superseded()) == 4
    assert target.has("step-0") and not target.has("step")
    assert_rows(target.written_by("step-0"), [(0, "0"), (1, "new")])


def test_invalid_table_operations_raise(table, output):
    with pytest.raises(IngestionError, match="absent"):
        output.read("absent")
    with pytest.raises(ValueError, match="label"):
        output.table("t").append(table([], KEY_VALUE_SCHEMA), "../elsewhere")
    output.table("t").append(table([], KEY_VALUE_SCHEMA), "first")
    with pytest.raises(ValueError, match="mixed"):
        output.table("t").upsert(table([], KEY_VALUE_SCHEMA), ["k"])


def test_shared_root_uses_session_checkpoint_dir():
    def mock_spark(checkpoint_dir):
        context = SimpleNamespace(
            master="yarn", getCheckpointDir=lambda: checkpoint_dir
        )
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    assert storage.make_unique_path(mock_spark("hdfs:///shared/"), "x").startswith(
        "hdfs:///shared/shelf"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_root(mock_spark(None))


def test_output_root_is_separate_from_checkpoint_dir():
    def mock_spark(**conf):
        conf = {
            "spark.checkpoint.dir": "/scratch",
            "spark.sql.warehouse.dir": "/house",
            **conf,
        }
        return SimpleNamespace(sparkContext=SimpleNamespace(master="yarn"), conf=conf)

    assert storage.get_output_root(mock_spark()) == "/house/shelfcast-outputs"
    assert (
        storage.get_output_root(mock_spark(**{"spark.shelfcast.output.dir": "/kept/"}))
        == "/kept"
    )


def test_experiment_log_nests_runs_and_preserves_history(table, output):
    log = ExperimentLog(output.table("log"), "trial")
    model_run = ModelRun(
        "m", {"depth": 3}, table([(1.5, None)], "mae double, bias double")
    )
    first_run_id = log.record({"folds": {"n": 2}}, [model_run])
    entries = log.entries(first_run_id).collect()
    second_run_id = log.record({}, [model_run])
    ExperimentLog(output.table("log"), "another").record({}, [model_run])

    columns = ["run_name", "name", "text_value", "number_value", "parent_run_id"]
    assert_rows(
        log.entries(first_run_id).select(*columns),
        [
            ("parent", "folds.n", "2", None, None),
            ("parent", "m_mae", None, 1.5, None),
            ("parent", "m_bias", None, None, None),
            ("m", "depth", "3", None, first_run_id),
            ("m", "mae", None, 1.5, first_run_id),
            ("m", "bias", None, None, first_run_id),
        ],
    )
    assert log.entries(first_run_id).collect() == entries
    assert second_run_id != first_run_id
    assert len(set(collect_column(log.entries(), "run_id"))) == 4
