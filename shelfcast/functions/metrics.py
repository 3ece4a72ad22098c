"""Forecast error metrics as aggregate expressions, so any set can be computed in a single pass.

A metric maps actual and prediction columns to an aggregate. Both are null on excluded rows, so
metrics built from Spark's null-skipping aggregates need no additional filter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

Metric = Callable[[Column, Column], Column]


def _to_percentage(ratio: Column) -> Column:
    return F.coalesce(100 * ratio, F.lit(0.0))


def mae(actual: Column, prediction: Column) -> Column:
    """Mean absolute error."""
    return F.avg(F.abs(actual - prediction))


def rmse(actual: Column, prediction: Column) -> Column:
    """Root mean squared error."""
    error = actual - prediction
    return F.sqrt(F.avg(error * error))


def mape(actual: Column, prediction: Column) -> Column:
    """Mean absolute percentage error over nonzero actuals; 0 if there are none."""
    return _to_percentage(
        F.avg(F.try_divide(F.abs(actual - prediction), F.abs(actual)))
    )


def smape(actual: Column, prediction: Column) -> Column:
    """Symmetric mean absolute percentage error (0 to 200), excluding pairs where both are zero."""
    denominator = F.abs(actual) + F.abs(prediction)
    return _to_percentage(
        F.avg(F.try_divide(2 * F.abs(actual - prediction), denominator))
    )


def wape(actual: Column, prediction: Column) -> Column:
    """Total absolute error as a percentage of total absolute actuals; 0 if the denominator is 0."""
    return _to_percentage(
        F.try_divide(F.sum(F.abs(actual - prediction)), F.sum(F.abs(actual)))
    )


def bias(actual: Column, prediction: Column) -> Column:
    """Mean signed error. Positive values indicate over-forecasting."""
    return F.avg(prediction - actual)


def forecast_accuracy(actual: Column, prediction: Column) -> Column:
    """100 minus the mean absolute percentage error, floored at 0."""
    return F.greatest(100 - mape(actual, prediction), F.lit(0.0))


def _unregistered(actual: Column, prediction: Column) -> Column:
    return F.lit(None)


@dataclass(frozen=True)
class MetricSet:
    """An ordered registry of the metrics to report, keyed by name."""

    by_name: Mapping[str, Metric]

    @property
    def names(self) -> list[str]:
        return list(self.by_name)

    def register(self, **metrics: Metric) -> MetricSet:
        """Return a new set with the given metrics added."""
        return MetricSet({**self.by_name, **metrics})

    def choose(self, names: Iterable[str]) -> MetricSet:
        """Return a new set with only the named metrics. Unregistered names evaluate to null."""
        return MetricSet(
            {name: self.by_name.get(name, _unregistered) for name in names}
        )


STANDARD_METRICS = MetricSet(
    {
        metric.__name__: metric
        for metric in (mae, rmse, mape, smape, wape, bias, forecast_accuracy)
    }
)
