"""Safety stock and reorder points based on the historical errors of the weekly naive baseline.

No distribution is assumed, because slow movers have zero sales on most days and occasional
spikes. Safety stock is instead an empirical quantile of each series' lead-time forecast errors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.layout import Layout
from shelfcast.operators.periods import fill_gaps

# The backtest calibrates safety stock on this leading fraction of errors and evaluates on the rest.
CALIBRATION_FRACTION = Fraction(4, 5)


@dataclass(frozen=True)
class StockPolicy:
    """Replenishment `lead_time` in days and target `service_level` (probability of no stockout)."""

    lead_time: int = 7
    service_level: float = 0.95

    def __post_init__(self):
        if self.lead_time < 1 or not 0 < self.service_level <= 1:
            raise ValueError(
                "The lead time must be a day or more, the service level in (0, 1]"
            )

    @property
    def look_back(self) -> int:
        """Lag in days to the latest completed lead-time window covering the same weekdays."""
        return 7 * math.ceil(self.lead_time / 7)


def plan_stock(
    daily_df: DataFrame, layout: Layout, policy: StockPolicy = StockPolicy()
) -> DataFrame:
    """Compute `safety_stock`, `reorder_point` and backtested `achieved_service` per series.

    Each series spans every calendar day from its first row to the table's last date, with missing
    days treated as zero demand. An error is the lead-time demand minus that of the previous window
    on the same weekdays, and `n` is the number of errors. `lead_demand` is the latest lead-time
    demand. Plan columns are null with fewer than two errors. `daily_df` is scanned twice.
    """
    days_df = daily_df.withColumn(layout.date, F.unix_date(layout.date))
    days_df = fill_gaps(days_df, layout, days_df.agg(F.max(layout.date)).first()[0])
    window = layout.in_date_order()
    demand = F.col(layout.target)
    lead_demand = F.col("_lead")
    frame = window.rowsBetween(1 - policy.lead_time, 0)
    is_full_window = F.row_number().over(window) >= policy.lead_time
    days_df = days_df.withColumn(
        "_lead", F.when(is_full_window, F.sum(demand).over(frame))
    )
    days_df = days_df.withColumn(
        "_error", lead_demand - F.lag(lead_demand, policy.look_back).over(window)
    )

    dated_error = F.when(F.isnotnull("_error"), F.struct(layout.date, "_error"))
    series_df = days_df.groupBy(*layout.keys).agg(
        F.count("*").alias("n_days"),
        F.count_if(demand == 0).alias("zero_days"),
        F.count("_error").alias("n"),
        F.sort_array(F.collect_list(dated_error))["_error"].alias("_errors"),
        F.max_by(lead_demand, layout.date).alias("_lead"),
    )

    n = F.col("n")
    errors = F.col("_errors")
    can_plan = F.col("n") >= 2
    n_calibration = F.floor(_fraction_of(n, CALIBRATION_FRACTION))
    calibration_errors = F.slice(errors, 1, n_calibration)
    holdout_errors = F.slice(errors, n_calibration + 1, n)
    plan_df = series_df.withColumns(
        {
            "safety_stock": F.when(can_plan, _safety_stock(errors, policy)),
            "lead_demand": F.when(can_plan, lead_demand),
            "_tried": F.when(can_plan, _safety_stock(calibration_errors, policy)),
        }
    )
    n_covered = F.size(F.filter(holdout_errors, lambda error: error <= F.col("_tried")))
    result_cols = {
        "reorder_point": F.col("lead_demand") + F.col("safety_stock"),
        "achieved_service": F.when(
            F.isnotnull("_tried"), n_covered / (n - n_calibration)
        ),
    }
    return plan_df.withColumns(result_cols).drop("_errors", "_lead", "_tried")


def _fraction_of(count: Column, fraction: Fraction) -> Column:
    """Scale `count` by `fraction`, multiplying before dividing so integer results are exact."""
    return count.cast("long") * fraction.numerator / fraction.denominator


def _safety_stock(errors: Column, policy: StockPolicy) -> Column:
    """Return the nearest-rank quantile of `errors` at the service level, floored at zero."""
    service_level = Fraction(policy.service_level).limit_denominator()
    rank = F.ceil(_fraction_of(F.size(errors), service_level)).cast("int")
    return F.greatest(F.element_at(F.sort_array(errors), rank), F.lit(0))
