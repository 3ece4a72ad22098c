"""Daily demand aggregates and their descriptive statistics."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.layout import PRODUCT_DEMAND, TOTAL_DEMAND_LAYOUT
from shelfcast.operators import demand, distributions, profiles, ranking
from shelfcast.operators.correlation import compute_correlations
from shelfcast.operators.features import add_moving_averages
from shelfcast.operators.frames import union_all
from shelfcast.operators.patterns import classify_demand
from shelfcast.operators.quantiles import value_counts
from shelfcast.plans import inputs
from shelfcast.sources.storage import materialize
from shelfcast.sources.stored import TableFolder

TOP_N = 20
PREVIEW_ROWS = 10

# The quantile at which the histogram of each measure is clipped.
CLIP_QUANTILES = {"price": 0.95, "total_demand": 0.99}


@dataclass(frozen=True)
class SalesTables:
    """Clean lines, daily product demand and daily totals, with methods for derived tables.

    Standalone jobs evaluate them lazily, while reports write them once and derive many tables.
    `countries` has `country` and `quantity` columns and may have multiple rows per country.
    """

    daily: DataFrame
    totals: DataFrame
    countries: DataFrame
    clean: DataFrame | None = None

    @classmethod
    def lazy(cls, spark: SparkSession, data_dir: str) -> SalesTables:
        clean = inputs.clean(spark, data_dir)
        return cls(demand.daily_demand(clean), demand.daily_totals(clean), clean, clean)

    @classmethod
    def stored(cls, clean: DataFrame, output: TableFolder) -> SalesTables:
        """Write the daily tables. The clean lines are scanned once and not retained."""
        daily, totals, countries = demand.compute_demand_rollups(clean)
        stored_tables = output.write_all(
            {"daily_demand": daily, "daily_totals": totals}
        )
        return cls(
            stored_tables["daily_demand"], stored_tables["daily_totals"], countries
        )

    def preview(self) -> DataFrame:
        return self.daily.orderBy(*PRODUCT_DEMAND.row_key).limit(PREVIEW_ROWS)

    def moving_averages(self) -> DataFrame:
        return add_moving_averages(
            self.totals.select(*TOTAL_DEMAND_LAYOUT.columns), TOTAL_DEMAND_LAYOUT
        )

    def top_skus(self) -> DataFrame:
        return ranking.top_by_total(
            self.daily, ["stockcode"], "daily_demand", TOP_N, "total_demand"
        )

    def top_countries(self) -> DataFrame:
        return ranking.top_by_total(
            self.countries, ["country"], "quantity", TOP_N, "total_quantity"
        )

    def value_counts(self, *measures: str) -> DataFrame:
        """Return the value counts of each `measure`, materialized for reuse."""
        df_by_measure = {
            "price": self.clean,
            "daily_demand": self.daily,
            "total_demand": self.totals,
        }
        counts = (
            value_counts(df_by_measure[name], name).withColumn("measure", F.lit(name))
            for name in measures
        )
        return materialize(union_all(counts))


def histograms(counts: DataFrame) -> DataFrame:
    """Build clipped histograms of price and total daily demand from their value counts."""
    histogram_dfs = []
    for name, clip_quantile in CLIP_QUANTILES.items():
        bins = distributions.clipped_histogram(
            counts.filter(F.col("measure") == name), clip_quantile
        )
        histogram_dfs.append(bins.select(F.lit(name).alias("measure"), "*"))
    return union_all(histogram_dfs)


def compute_box_plot_stats(counts: DataFrame) -> DataFrame:
    """Compute box plot statistics for the demand measures from their value counts."""
    return distributions.box_summary(
        counts.filter(F.col("measure") != "price"), by=["measure"]
    )


def daily_sku_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the forecasting input: units, revenue, invoice count and mean price per product-day."""
    return TableFolder(spark, output_dir).write(
        "daily_demand", inputs.daily(spark, data_dir)
    )


def ordered_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 10 daily demand rows, ordered by product and date."""
    return SalesTables.lazy(spark, data_dir).preview()


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total units, revenue, active products and line count per day."""
    return demand.daily_totals(inputs.clean(spark, data_dir))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return moving averages of total daily demand over 7, 30 and 90 trading days."""
    return SalesTables.lazy(spark, data_dir).moving_averages()


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average total demand for each day of the week."""
    return profiles.weekday_profile(SalesTables.lazy(spark, data_dir).totals)


def month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average total daily demand for each month of the year."""
    return profiles.month_profile(SalesTables.lazy(spark, data_dir).totals)


def top_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by total demand."""
    return SalesTables.lazy(spark, data_dir).top_skus()


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 countries by units sold."""
    return SalesTables.lazy(spark, data_dir).top_countries()


def keep_top_series(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the full daily history of the top `n` products, with a zero-based index per series."""
    top_series_df = ranking.top_series(
        materialize(inputs.daily(spark, data_dir)), PRODUCT_DEMAND, n
    )
    return top_series_df.withColumn(
        "position", F.row_number().over(PRODUCT_DEMAND.in_date_order()) - 1
    )


def best_seller_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily history of the product with the highest total demand."""
    return ranking.top_series(inputs.daily(spark, data_dir), PRODUCT_DEMAND, 1).drop(
        "rank"
    )


def clipped_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 50-bin histograms of unit price and total daily demand, with upper tails clipped."""
    return histograms(SalesTables.lazy(spark, data_dir).value_counts(*CLIP_QUANTILES))


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for demand per day and per product-day."""
    tables = SalesTables.lazy(spark, data_dir)
    # Derive the totals from the daily rows so both measures share one aggregation.
    tables = replace(tables, totals=demand.aggregate_total_demand(tables.daily))
    return compute_box_plot_stats(tables.value_counts("total_demand", "daily_demand"))


def daily_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of product-day units, revenue, invoice count and price."""
    return compute_correlations(inputs.daily(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 product categories by average daily store sales."""
    sales_df = inputs.read_store_sales(spark, data_dir, "category")
    return ranking.top_by_mean(sales_df, ["category"], "sales", TOP_N, "avg_sales")


def promotion_holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average daily store sales with and without a promotion, and on and off holidays."""
    return profiles.compare_promo_holiday_means(
        inputs.read_store_sales(spark, data_dir, "is_promotion", "is_holiday")
    )


def demand_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every product's demand as smooth, erratic, intermittent or lumpy."""
    return classify_demand(inputs.stage_daily_units(spark, data_dir), PRODUCT_DEMAND)
