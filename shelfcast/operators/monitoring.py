"""Per-batch monitoring and refitting of persisted trend-and-seasonality models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.metrics import mae
from shelfcast.layout import Layout
from shelfcast.models.seasonal_trend import SeasonalTrend
from shelfcast.operators.asof import add_earlier_value
from shelfcast.operators.frames import union_all, drop_missing
from shelfcast.operators.incremental import SalesHistory, batch_label, of_same_series
from shelfcast.sources.stored import TableFolder


class MonitoredModels:
    """Maintains one model per series, refitting it only when it underperforms the naive baseline.

    Each batch is merged into the history, then scored and logged to the `monitoring` table, and
    only then are models replaced. Each step is a single labelled, idempotent write, so a retry
    never scores a batch with a model trained on it. Rows with a missing target are ignored.
    """

    def __init__(
        self, folder: TableFolder, layout: Layout, model: SeasonalTrend, period: int = 7
    ):
        self.history = SalesHistory(folder, layout)
        self.monitoring = folder.table("monitoring")
        self.models = folder.table("seasonal_models")
        self.layout = layout
        self.model = model
        self.period = period

    def apply(self, batch_no: int, batch_df: DataFrame) -> None:
        label = batch_label(batch_no)
        if self.models.has(label):
            return
        self.history.apply(batch_no, batch_df)
        history_df = drop_missing(self.history.read(), self.layout.target)
        history_df = history_df.filter(F.col("batch_no") <= batch_no)
        self.monitoring.append(self._verdicts(batch_no, history_df), label)
        to_fit_df = self.monitoring.written_by(label).filter(
            F.col("model_batch") == batch_no
        )
        self.model.fit(of_same_series(history_df, to_fit_df, self.layout), self.layout)
        self.model.update(self.models, label, model_batch=F.lit(batch_no))

    def read(self) -> DataFrame:
        """Return the error metrics and `action` for each series and batch with new observations.

        `action` is 'too_short', 'fitted', 'refitted' or 'kept'. `model_batch` is the batch after
        which the series' current model was fitted.
        """
        return self.monitoring.read()

    def _verdicts(self, batch_no: int, history_df: DataFrame) -> DataFrame:
        layout = self.layout
        is_new = F.col("batch_no") == batch_no
        new_df = drop_missing(self.history.added_by(batch_no), layout.target)
        series_df = of_same_series(history_df, new_df, layout)
        series_df = add_earlier_value(
            series_df, layout, self.period, "_baseline", among=~is_new
        )
        actual = F.col(layout.target).cast("double")
        metrics = union_all([series_df, self._predicted(new_df)]).groupBy(*layout.keys)
        metrics = metrics.agg(
            F.lit(batch_no).alias("batch_no"),
            F.count_if(is_new).alias("n_new"),
            F.count("batch_no").alias("n_rows"),
            mae(actual, F.col("prediction")).alias("mae"),
            mae(actual, F.when(is_new, F.col("_baseline"))).alias("naive_mae"),
            F.max("model_batch").alias("_fitted_in"),
        )
        action = (
            F.when(F.col("n_rows") < self.model.min_history, "too_short")
            .when(F.isnull("mae"), "fitted")
            .when(F.col("mae") > F.col("naive_mae"), "refitted")
            .otherwise("kept")
        )
        needs_fit = action.isin("fitted", "refitted")
        result_cols = {
            "naive_mae": F.when(F.isnotnull("mae"), F.col("naive_mae")),
            "action": action,
            "model_batch": F.when(needs_fit, batch_no).otherwise(F.col("_fitted_in")),
        }
        return metrics.withColumns(result_cols).drop("_fitted_in")

    def _predicted(self, new_df: DataFrame) -> DataFrame:
        """Return `prediction` and `model_batch` for the series in `new_df` that have a model."""
        if not self.models.exists():
            return new_df.selectExpr(
                "*", "double(NULL) AS prediction", "int(NULL) AS model_batch"
            )
        predictions_df = SeasonalTrend.load(self.models, self.model.holidays).predict(
            new_df
        )
        model_batches_df = self.models.read().select(*self.layout.keys, "model_batch")
        model_batches_df = of_same_series(model_batches_df, new_df, self.layout)
        return union_all(
            [
                predictions_df.select(*self.layout.columns, "prediction"),
                model_batches_df,
            ]
        )
