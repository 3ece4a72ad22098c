"""Persistent experiment tracking for backtest parameters and metrics."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.frames import stack, union_all
from shelfcast.sources.stored import StoredTable
from shelfcast.sources.tables import literal_table

ENTRY_COLUMNS = [
    "run_name",
    "kind",
    "name",
    "text_value",
    "number_value",
    "run_id",
    "parent_run_id",
]


@dataclass(frozen=True)
class ModelRun:
    """A model's parameters and its metrics as a single-row DataFrame."""

    name: str
    params: Mapping
    metrics: DataFrame


class ExperimentLog:
    """Log of one experiment's runs, backed by an append-only table."""

    def __init__(self, table: StoredTable, experiment: str):
        self.table = table
        self.experiment = experiment

    def record(self, params: Mapping, model_runs: Sequence[ModelRun]) -> str:
        """Log a parent run with one nested run per model, and return the parent run ID.

        Each model's metrics are also logged on the parent as `<model>_<metric>` for side-by-side
        comparison. All entries are committed atomically.
        """
        parent_id = uuid.uuid4().hex
        parent_metrics = [
            _build_metric_entries(model.metrics, f"{model.name}_")
            for model in model_runs
        ]
        run_dfs = [self._run("parent", parent_id, None, params, parent_metrics)]
        for model in model_runs:
            metrics = [_build_metric_entries(model.metrics, "")]
            run_dfs.append(
                self._run(
                    model.name, uuid.uuid4().hex, parent_id, model.params, metrics
                )
            )
        self.table.append(union_all(run_dfs).coalesce(1), label=parent_id)
        return parent_id

    def entries(self, parent_id: str | None = None) -> DataFrame:
        """Return the experiment's entries, optionally only for a parent run and its nested runs."""
        entries_df = self.table.read().filter(F.col("experiment") == self.experiment)
        if parent_id is None:
            return entries_df
        return entries_df.filter(
            (F.col("run_id") == parent_id) | (F.col("parent_run_id") == parent_id)
        )

    def _run(
        self,
        name: str,
        run_id: str,
        parent_id: str | None,
        params: Mapping,
        metric_dfs: Sequence[DataFrame],
    ) -> DataFrame:
        params_df = literal_table(
            self.table.spark,
            [("param", key, value) for key, value in _flatten_params(params)],
            "kind string, name string, text_value string",
        ).withColumn("number_value", F.lit(None).cast("double"))
        return union_all([params_df, *metric_dfs]).withColumns(
            {
                "experiment": F.lit(self.experiment),
                "run_name": F.lit(name),
                "run_id": F.lit(run_id),
                "parent_run_id": F.lit(parent_id).cast("string"),
                "logged_at": F.current_timestamp(),
            }
        )


def _build_metric_entries(metrics_df: DataFrame, prefix: str) -> DataFrame:
    values = {prefix + name: F.col(name).cast("double") for name in metrics_df.columns}
    return metrics_df.select(
        F.lit("metric").alias("kind"), stack(values, "name", "number_value")
    )


def _flatten_params(params: Mapping, prefix: str = "") -> Iterator[tuple[str, str]]:
    for name, value in params.items():
        if isinstance(value, Mapping):
            yield from _flatten_params(value, f"{prefix}{name}.")
        else:
            yield prefix + name, str(value)
