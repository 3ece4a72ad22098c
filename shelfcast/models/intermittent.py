"""Intermittent demand forecasting with Croston (1972) and TSB (Teunter, Syntetos and Babai, 2011).

Both methods forecast the smoothed demand size times the demand probability. Croston derives the
probability from inter-demand intervals, so its forecast stays constant when sales stop. TSB updates
it daily, so its forecast decays. A zero-demand day only scales the level by a constant factor, so
it does not need a row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.layout import Layout
from shelfcast.operators.frames import stack, drop_missing
from shelfcast.operators.periods import add_trading_day_age


@dataclass(frozen=True)
class IntermittentRates:
    """Croston and TSB demand rate estimator.

    Each level is initialized to the mean of its values and exponentially smoothed with factor
    `smoothing`. For evaluation, the last `held_out` trading days are also forecast from the
    preceding days.
    """

    smoothing: float = 0.1
    held_out: int = 30

    def __post_init__(self):
        if not 0 < self.smoothing <= 1 or self.held_out < 1:
            raise ValueError(
                "The smoothing must be in (0, 1], and at least one day held out"
            )

    def forecast(self, daily_df: DataFrame, layout: Layout) -> DataFrame:
        """Return `size`, `probability`, `forecast`, `mae` and `rmse` per series and `model`.

        Time is measured in trading days, i.e. dates on which any series has a row. A series starts
        at its first positive value, and days without one count as zero demand. The error metrics
        are null if the series starts within the holdout period. `daily_df` is scanned twice.
        """
        days_df = drop_missing(
            add_trading_day_age(daily_df, layout.date), layout.target
        )
        sale = F.struct("age", F.col(layout.target).cast("double").alias("units"))
        series = days_df.filter(F.col(layout.target) > 0).groupBy(*layout.keys)
        series = series.agg(
            F.sort_array(F.collect_list(sale), asc=False).alias("_sales")
        )
        series = series.withColumns(
            {
                "_earlier": F.filter(
                    "_sales", lambda sale: sale["age"] >= self.held_out
                ),
                "_actuals": F.filter(
                    "_sales", lambda sale: sale["age"] < self.held_out
                )["units"],
            }
        )
        holdout_rates = self._rates(F.col("_earlier"), self.held_out)
        has_history = F.size("_earlier") > 0
        rates = {
            model: rate.withField(
                "_tried", F.when(has_history, holdout_rates[model]["forecast"])
            )
            for model, rate in self._rates(F.col("_sales"), 0).items()
        }
        rates_df = series.select(
            *layout.keys, "_actuals", stack(rates, "model", "_rate")
        )
        metrics = {"mae": self._mean_error(1), "rmse": F.sqrt(self._mean_error(2))}
        return (
            rates_df.select("*", "_rate.*")
            .withColumns(metrics)
            .drop("_actuals", "_rate", "_tried")
        )

    def _rates(self, sales: Column, as_of_age: int) -> dict[str, Column]:
        """Return each model's estimates as of `as_of_age`. `sales` must be sorted oldest first."""
        ages = sales["age"]
        n_sales = F.size(sales)
        decay = F.lit(1 - self.smoothing)
        n_days = F.array_max(ages) - as_of_age + 1
        prev_ages = F.slice(ages, 1, n_sales - 1)
        next_ages = F.slice(ages, 2, n_sales)
        intervals = F.zip_with(
            prev_ages, next_ages, lambda prev_age, next_age: prev_age - next_age
        )
        smoothed_interval = F.when(n_sales > 1, self._smoothed(intervals)).otherwise(
            n_days
        )
        tsb_probability = F.aggregate(
            ages,
            decay**n_days * n_sales / n_days,
            lambda level, age: level + self.smoothing * decay ** (age - as_of_age),
        )
        size = self._smoothed(sales["units"])
        return {
            model: F.struct(
                size.alias("size"),
                probability.alias("probability"),
                (size * probability).alias("forecast"),
            )
            for model, probability in {
                "croston": 1 / smoothed_interval,
                "tsb": tsb_probability,
            }.items()
        }

    def _smoothed(self, values: Column) -> Column:
        mean = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x) / F.size(values)
        return F.aggregate(
            values, mean, lambda level, x: level + self.smoothing * (x - level)
        )

    def _mean_error(self, power: int) -> Column:
        """Return the mean of `abs(error) ** power` over the holdout period."""
        holdout_forecast = F.col("_tried")
        zero_demand_error = (
            self.held_out - F.size("_actuals")
        ) * holdout_forecast**power
        total_error = F.aggregate(
            "_actuals",
            zero_demand_error,
            lambda acc, actual: acc + F.abs(actual - holdout_forecast) ** power,
        )
        return total_error / self.held_out
