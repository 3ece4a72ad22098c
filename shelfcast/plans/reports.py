"""Report jobs. Each report is a folder of named tables, with one table of data per chart."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.layout import TOTAL_DEMAND_LAYOUT
from shelfcast.operators import distributions, profiles, quality
from shelfcast.operators.backtest import BacktestResult
from shelfcast.operators.cleaning import clean_lines
from shelfcast.operators.correlation import compute_correlations
from shelfcast.operators.diagnostics import error_histogram, compute_residuals
from shelfcast.operators.frames import (
    join_group_summary,
    deduplicate_with_counts,
    stack,
    union_all,
)
from shelfcast.operators.quantiles import value_counts
from shelfcast.plans import inputs
from shelfcast.plans.baseline import best_sellers_baseline
from shelfcast.plans.quality import write_quality_report
from shelfcast.plans.sales import SalesTables, compute_box_plot_stats, histograms
from shelfcast.session import run_concurrently
from shelfcast.settings import Settings
from shelfcast.sources.storage import materialize
from shelfcast.sources.stored import TableFolder

# Maps the standard report's tables to the two axis columns of their charts.
CHART_AXES = {
    "daily_sales_trend": ("date", "total_demand"),
    "sales_distribution": ("bin", "n"),
    "weekly_seasonality": ("label", "avg_demand"),
    "monthly_seasonality": ("label", "avg_demand"),
    "top_skus": ("stockcode", "total_demand"),
    "country_distribution": ("country", "total_quantity"),
    "naive_actual_vs_forecast": ("date", "residual"),
}
BOX_PLOT_STATS = ("q1", "median", "q3", "whisker_low", "whisker_high")


def build_sales_charts(tables: SalesTables) -> dict[str, DataFrame]:
    """Build the sales tables of the standard report, keyed by table name."""
    counts = value_counts(tables.totals, "total_demand")
    return {
        "daily_sales_trend": tables.totals.select(*TOTAL_DEMAND_LAYOUT.columns),
        "sales_distribution": distributions.clipped_histogram(counts),
        "sales_box": distributions.box_summary(counts),
        "weekly_seasonality": profiles.weekday_profile(tables.totals),
        "monthly_seasonality": profiles.month_profile(tables.totals),
        "top_skus": tables.top_skus(),
        "country_distribution": tables.top_countries(),
    }


def build_forecast_charts(
    backtests: Mapping[str, BacktestResult],
) -> dict[str, DataFrame]:
    """Build the actual-vs-forecast table and the residual histogram for each model."""
    charts = {}
    for name, result in backtests.items():
        charts[f"{name}_actual_vs_forecast"] = compute_residuals(result.predictions)
        charts[f"{name}_residuals"] = error_histogram(
            result.predictions, "actual", "prediction"
        )
    return charts


def report_bundle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write the standard report and return its metrics, one row per `report` and `item`."""
    output = TableFolder(spark, output_dir)
    tables = SalesTables.stored(inputs.clean(spark, data_dir), output)
    baseline = best_sellers_baseline(tables.daily, settings).stored(output)
    chart_tables = build_sales_charts(tables) | build_forecast_charts(
        {"naive": baseline}
    )
    report = output.folder("report").write_all(chart_tables)

    unpivoted_box_stats = stack(
        {name: F.col(name) for name in BOX_PLOT_STATS}, "item", "value"
    )
    charts = {"sales_box": report["sales_box"].select(unpivoted_box_stats)}
    for name, (item_col, value_col) in CHART_AXES.items():
        axes = F.col(item_col).cast("string").alias("item"), F.col(value_col).cast(
            "double"
        ).alias("value")
        charts[name] = report[name].select(*axes)
    return union_all(
        df.select(F.lit(name).alias("report"), "*") for name, df in charts.items()
    )


def exploratory_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all exploratory analysis tables and return the summary metrics."""
    output = TableFolder(spark, output_dir)
    raw = inputs.raw_lines(spark, data_dir)
    # Cleaning and the quality report both need to find duplicates, so they share one shuffle.
    deduplicated_df = materialize(deduplicate_with_counts(raw, "copies"))
    clean_df = output.write("clean_lines", clean_lines(deduplicated_df, "copies"))
    tables = replace(SalesTables.stored(clean_df, output), clean=clean_df)

    def write_quality_tables() -> None:
        write_quality_report(quality.report(deduplicated_df, "copies"), output)

    def write_distribution_tables() -> None:
        counts = tables.value_counts("price", "total_demand", "daily_demand")
        output.write_all(
            {
                "clipped_histogram": histograms(counts),
                "box_summary": compute_box_plot_stats(counts),
            }
        )

    def write_sales_tables() -> None:
        output.write_all(
            {
                "rule_violations": quality.check_rules(raw),
                "dataset_overview": profiles.summarize_lines(tables.clean),
                "preview": tables.preview(),
                "moving_averages": tables.moving_averages(),
                "weekday_profile": profiles.weekday_profile(tables.totals),
                "month_profile": profiles.month_profile(tables.totals),
                "top_skus": tables.top_skus(),
                "top_countries": tables.top_countries(),
                "daily_correlations": compute_correlations(tables.daily),
            }
        )

    run_concurrently(
        spark,
        call,
        [write_quality_tables, write_distribution_tables, write_sales_tables],
    )
    return output.write("headline", _build_summary_metrics(raw, output))


def _build_summary_metrics(raw: DataFrame, output: TableFolder) -> DataFrame:
    """Join the key metrics of the stored tables into a single row."""
    daily_df = output.read("daily_demand")
    metric_dfs = [
        output.read("dataset_overview").select(F.col("n_rows").alias("clean_rows")),
        daily_df.agg(
            F.count("*").alias("panel_rows"),
            F.count_distinct("stockcode").alias("n_skus"),
        ),
        output.read("daily_totals").agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.avg("total_demand").alias("avg_daily_demand"),
        ),
        _get_top_ranked(output.read("top_skus")).toDF("top_sku", "top_sku_demand"),
        _get_top_ranked(output.read("top_countries")).toDF(
            "top_country", "top_country_quantity"
        ),
    ]
    summary_df = raw.agg(F.count("*").alias("raw_rows"))
    for metric_df in metric_dfs:
        summary_df = join_group_summary(summary_df, metric_df, ())
    return summary_df


def _get_top_ranked(ranked_df: DataFrame) -> DataFrame:
    return ranked_df.filter(F.col("rank") == 1).drop("rank")
