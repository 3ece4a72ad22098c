"""Demand pattern classification by average demand interval (ADI) and demand size variability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.layout import Layout
from shelfcast.operators.evaluation import TIE_DECIMALS
from shelfcast.operators.periods import add_trading_day_age

# Thresholds from Syntetos, Boylan and Croston (2005).
ADI_THRESHOLD = 1.32
CV2_THRESHOLD = 0.49


def classify_demand(daily_df: DataFrame, layout: Layout) -> DataFrame:
    """Return each series' demand `pattern` and its counts of days with and without demand.

    Only trading days (dates present in any series) are counted, from the series' first row on.
    `mean_interval` is the ADI, and `cv2` is the squared coefficient of variation of positive
    demand. Frequent demand is 'smooth' (low `cv2`) or 'erratic' (high `cv2`); sporadic demand is
    likewise 'intermittent' or 'lumpy'. A series with no demand is 'none'.
    """
    has_demand = F.col(layout.target) > 0
    demand_size = F.when(has_demand, F.col(layout.target).cast("double"))
    n_days = F.max("age") + 1
    demand_days = F.count(demand_size)
    cv2 = F.when(F.min(demand_size) == F.max(demand_size), 0.0).otherwise(
        F.var_pop(demand_size) / F.avg(demand_size) ** 2
    )
    stats = add_trading_day_age(daily_df, layout.date).groupBy(*layout.keys)
    stats = stats.agg(
        n_days.alias("n_days"),
        demand_days.alias("demand_days"),
        (n_days - demand_days).alias("zero_days"),
        F.min(F.when(has_demand, F.col("age"))).alias("idle_days"),
        F.try_divide(n_days, demand_days).alias("mean_interval"),
        cv2.alias("cv2"),
    )
    is_frequent = F.round("mean_interval", TIE_DECIMALS) < ADI_THRESHOLD
    has_low_variability = F.round("cv2", TIE_DECIMALS) < CV2_THRESHOLD
    pattern = (
        F.when(F.col("demand_days") == 0, "none")
        .when(is_frequent, F.when(has_low_variability, "smooth").otherwise("erratic"))
        .otherwise(F.when(has_low_variability, "intermittent").otherwise("lumpy"))
    )
    return stats.withColumn("pattern", pattern)
