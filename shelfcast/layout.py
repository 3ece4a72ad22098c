"""Column layouts for tables containing multiple time series."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Window, WindowSpec


@dataclass(frozen=True)
class Layout:
    """The key, date and target column names of a time series table.

    Operators that take a layout expect one row per series and date. Series length is therefore
    bounded by the date range regardless of sales volume, so a full series can safely be processed
    in one window partition or model fit. With no keys, the table is treated as a single series.
    """

    keys: tuple[str, ...]
    date: str
    target: str

    def __post_init__(self):
        object.__setattr__(self, "keys", tuple(self.keys))

    @property
    def row_key(self) -> list[str]:
        """The columns that uniquely identify a row."""
        return [*self.keys, self.date]

    @property
    def columns(self) -> list[str]:
        """The row key columns followed by the target column."""
        return [*self.keys, self.date, self.target]

    def with_keys(self, *extra_keys: str) -> Layout:
        """Return a copy with `extra_keys`, such as a fold number, appended to the series keys."""
        return replace(self, keys=(*self.keys, *extra_keys))

    def whole_series(self) -> WindowSpec:
        """Return an unordered window partitioned by the series keys."""
        return Window.partitionBy(*self.keys)

    def in_date_order(self) -> WindowSpec:
        """Return a window partitioned by the series keys and ordered by date ascending."""
        return self.whole_series().orderBy(self.date)


PRODUCT_DEMAND = Layout(("stockcode",), "date", "daily_demand")
TOTAL_DEMAND_LAYOUT = Layout((), "date", "total_demand")
COUNTRY_HOURLY_LAYOUT = Layout(("country",), "hour_start", "units")
STORE_SALES = Layout(("store", "item_nbr"), "sale_date", "sales")
