"""Rolling clean invoice lines up to daily and hourly series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.fields import resolve_field_columns
from shelfcast.functions.dates import to_epoch_hours, from_epoch_hours
from shelfcast.functions.values import clamp, named
from shelfcast.layout import PRODUCT_DEMAND, Layout
from shelfcast.operators.cleaning import parse_date_columns
from shelfcast.operators.frames import (
    join_group_summary,
    repartition_for_compute,
    union_all,
    drop_missing,
)
from shelfcast.operators.outliers import iqr_fences
from shelfcast.operators.periods import fill_gaps
from shelfcast.operators.quantiles import exact_quantiles
from shelfcast.sources.storage import materialize

SALE_FIELDS = ("invoice", "invoicedate", "stockcode", "quantity", "price")


def sales(lines: DataFrame, **columns: str) -> DataFrame:
    """The lines that have a product and a day, under the standard field names and with `date`.

    Columns are recognised by name. A keyword such as `stockcode="sku"` names one explicitly.
    """
    columns = resolve_field_columns(lines.columns) | columns
    if missing := [field for field in SALE_FIELDS if field not in columns]:
        raise ValueError(f"No column for {missing} among {lines.columns}")
    picked = parse_date_columns(
        lines.select(*[named(columns[name]).alias(name) for name in SALE_FIELDS])
    )
    dated = drop_missing(picked, "stockcode", "invoicedate")
    return dated.withColumn("date", F.col("invoicedate").cast("date"))


def daily_demand(
    lines: DataFrame, *, shuffle_once: bool = False, **columns: str
) -> DataFrame:
    """Units, revenue, distinct invoices and the plain mean price per product and day with a sale.

    Every stage aggregates before it shuffles, and invoices are made distinct under their own
    number, so a product with a third of all lines is spread over all tasks. For
    `shuffle_once`, see `by_product_day`.
    """
    sold = sales(lines, **columns)
    sold = repartition_by_product_day(sold) if shuffle_once else sold
    return sold.groupBy("date", "stockcode").agg(*_demand_measures())


def repartition_by_product_day(lines: DataFrame) -> DataFrame:
    """Lines with a `date`, dealt so that sums per product and day need no further shuffle.

    That halves the traffic of counting invoices. A best seller is spread over its days, and the
    distinct lines of one product on one day meet in one task.
    """
    return repartition_for_compute(lines, ["date", "stockcode"])


def hourly_demand(lines: DataFrame, layout: Layout, min_hours: int = 1) -> DataFrame:
    """Units per clock hour, for each value of the layout's keys with lines in `min_hours` or more.

    A series has every hour from its first to the latest of all series, with 0 where nothing sold.
    Lines are summed before any shuffle, so the calendar bounds even the largest market.
    """
    hour = to_epoch_hours(F.col("invoicedate")).alias(layout.date)
    sums = drop_missing(lines, *layout.keys, "invoicedate").groupBy(*layout.keys, hour)
    sums = materialize(sums.agg(F.sum("quantity").alias(layout.target)))
    counted = sums.withColumn("_n_hours", F.count("*").over(layout.whole_series()))
    last = sums.agg(F.max(layout.date)).first()[0]
    hours = fill_gaps(counted.filter(F.col("_n_hours") >= min_hours), layout, last)
    return hours.withColumn(layout.date, from_epoch_hours(F.col(layout.date)))


def compute_demand_rollups(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """`daily_demand`, `daily_totals` and the `quantity` per `country`, from one pass over lines.

    Only the sums are staged, so a report does not need a copy of the lines.
    """
    date = F.col("invoicedate").cast("date").alias("date")
    has_product = F.isnotnull("stockcode")
    # Under a fresh name the key leaves both plans of the lines alike, so they share one shuffle.
    product = F.col("stockcode").alias("stockcode")
    n_lines = F.count("*").alias("n_lines")
    sold = repartition_by_product_day(
        lines.select(date, product, "invoice", "quantity", "price")
    )
    by_day = sold.groupBy("date", "stockcode").agg(*_demand_measures(), n_lines)
    by_country = lines.groupBy("country").agg(F.sum("quantity").alias("quantity"))
    sums = materialize(union_all([by_day, by_country]))
    days = drop_missing(sums, "date").select(*by_day.columns)
    totals = days.groupBy("date").agg(
        F.sum(F.when(has_product, F.col("daily_demand"))).alias("total_demand"),
        F.sum(F.when(has_product, F.col("revenue"))).alias("revenue"),
        F.count("stockcode").alias("active_skus"),
        F.sum("n_lines").alias("n_lines"),
    )
    return (
        days.filter(has_product).drop("n_lines"),
        drop_missing(totals, "total_demand"),
        sums.filter(F.isnull("n_lines")).select(*by_country.columns),
    )


def capped_demand(lines: DataFrame, multiplier: float = 1.5) -> DataFrame:
    """Daily demand beside what it is when each line is capped at its product's fences.

    Lines of equal product, day and quantity are counted first, so the join with the fences sees
    a few rows per day even of a product that has most of the lines.
    """
    by = ["stockcode"]
    quantity = F.col("quantity")
    weight = F.col("weight")
    counted = (
        sales(lines).groupBy("date", *by, quantity).agg(F.count("*").alias("weight"))
    )
    counted = materialize(counted)
    quartiles = exact_quantiles(
        counted, "quantity", {"q1": 0.25, "q3": 0.75}, by, weight
    )
    quartiles = materialize(quartiles)
    capped = clamp(quantity, *iqr_fences(F.col("q1"), F.col("q3"), multiplier).values())
    return (
        join_group_summary(counted, quartiles, by)
        .groupBy("date", *by)
        .agg(
            F.sum(weight * quantity).alias("daily_demand"),
            F.sum(weight * capped).alias("capped_demand"),
            F.sum(F.when(capped != quantity, weight).otherwise(0)).alias("n_capped"),
        )
    )


def aggregate_total_demand(
    daily: DataFrame, layout: Layout = PRODUCT_DEMAND
) -> DataFrame:
    """All series summed into one, with the columns `date` and `total_demand`."""
    by_date = daily.groupBy(F.col(layout.date).alias("date"))
    return by_date.agg(F.sum(layout.target).alias("total_demand"))


def daily_totals(lines: DataFrame) -> DataFrame:
    """Per day with a sale: units, revenue, distinct products, and the number of clean lines.

    A line without a product counts in `n_lines` only.
    """
    units = F.when(
        F.isnotnull("stockcode") & F.isnotnull("invoicedate"), F.col("quantity")
    )
    return (
        lines.groupBy(F.col("invoicedate").cast("date").alias("date"))
        .agg(
            F.sum(units).alias("total_demand"),
            F.sum(units * F.col("price")).alias("revenue"),
            F.count_distinct("stockcode").alias("active_skus"),
            F.count("*").alias("n_lines"),
        )
        .filter(F.isnotnull("total_demand"))
    )


def _demand_measures() -> list[Column]:
    return [
        F.sum("quantity").alias("daily_demand"),
        F.sum(F.col("quantity") * F.col("price")).alias("revenue"),
        F.count_distinct("invoice").alias("num_transactions"),
        F.avg("price").alias("avg_price"),
    ]
