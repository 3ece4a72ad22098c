"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import cleaning, demand, outliers
from shelfcast.operators import quality as profiling
from shelfcast.plans import (
    baseline,
    evaluation,
    features,
    ingestion,
    quality,
    sales,
    validation,
)
from shelfcast.plans import cleaning as cleaning_jobs
from shelfcast.plans.reports import exploratory_report
from shelfcast.sources.tables import read_table
from tests.support import get_executed_plan

# Maps each job to (expected input scans, maximum shuffles).
PLAN_BUDGETS = {
    ingestion.parse_feed: (1, 0),
    quality.rule_violations: (1, 1),
    quality.approx_column_profile: (1, 1),
    evaluation.comparison_table: (1, 1),
    features.rolling_features: (1, 2),
    features.ema_features: (1, 2),
    validation.walk_forward_folds: (1, 2),
    validation.backtest_by_fold: (1, 1),
    baseline.asof_lookup: (1, 2),
    cleaning_jobs.cap_iqr: (1, 2),
    cleaning_jobs.cap_zscore: (1, 2),
    baseline.sku_naive_accuracy: (1, 3),
    baseline.naive_forecast: (1, 3),
    sales.top_skus: (1, 3),
    cleaning_jobs.outliers_iqr: (1, 6),
    cleaning_jobs.capped_daily_demand: (2, 1),
}


def get_executed_operators(df):
    """Execute `df` and return its physical operator names. A reused exchange counts once."""
    names = []
    stack = [df._jdf.queryExecution().executedPlan()]
    visited = set()
    df.collect()
    while stack:
        node = stack.pop()
        if node.id() in visited:
            continue
        visited.add(node.id())
        names.append(name := node.nodeName())
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        for subplans in (node.children(), node.subqueries()):
            stack += [subplans.apply(i) for i in range(subplans.size())]
    return names


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark session configs for the duration of one test."""
    changed_keys = []

    def set_conf(options):
        for key, value in options.items():
            changed_keys.append(key)
            spark.conf.set(key, value)

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.mark.parametrize("job", PLAN_BUDGETS, ids=lambda job: job.__name__)
def test_scans_and_shuffles_stay_within_budget(spark, sample_dir, job):
    operators = get_executed_operators(job(spark, sample_dir))
    expected_scans, max_shuffles = PLAN_BUDGETS[job]
    assert sum(name.startswith("Scan") for name in operators) == expected_scans
    assert operators.count("Exchange") <= max_shuffles
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", " ".join(operators)
    )


@pytest.mark.parametrize(
    ("module", "run"),
    [
        (profiling, profiling.report),
        (
            demand,
            lambda raw_df: demand.compute_demand_rollups(cleaning.clean_lines(raw_df)),
        ),
    ],
)
def test_reports_scan_invoice_lines_once(spark, sample_dir, monkeypatch, module, run):
    staged = []
    monkeypatch.setattr(module, "materialize", lambda df: staged.append(df) or df)
    run(read_table(spark, sample_dir, "invoice_lines"))
    assert [
        sum(name.startswith("Scan") for name in get_executed_operators(df))
        for df in staged
    ] == [1]


def test_exploratory_report_shuffles_full_rows_once(spark, sample_dir, writes):
    exploratory_report(spark, sample_dir)
    plans = (df._jdf.queryExecution().executedPlan().toString() for df in writes)
    assert (
        sum(bool(re.search(r"hashpartitioning\(.*description", plan)) for plan in plans)
        == 1
    )


def test_predicate_pushdown_and_column_pruning(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": 2000})
    filters = get_executed_plan(sales.top_skus(spark, sample_dir)).partition(
        "PushedFilters"
    )[2]
    assert "GreaterThan(quantity,0)" in filters and "IsNotNull(stockcode)" in filters
    read_schema = (
        "ReadSchema: struct<store:bigint,item_nbr:bigint,sale_date:date,sales:bigint>"
    )
    assert read_schema in get_executed_plan(features.lag_features(spark, sample_dir))


def test_hot_keys_and_duplicate_rows_do_not_skew_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    invoice_id = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    lines = spark.range(30_000, numPartitions=8).select(
        invoice_id.cast("string").alias("invoice"),
        F.when(invoice_id % 3 < 2, "hot")
        .otherwise(invoice_id.cast("string"))
        .alias("stockcode"),
        F.lit(1).alias("quantity"),
        F.lit("2023-01-01").alias("invoicedate"),
        F.lit(1.0).alias("price"),
    )
    daily = demand.daily_demand(cleaning.clean_lines(lines))
    assert max(row.num_transactions for row in daily.collect()) == 10_001

    node = daily._jdf.queryExecution().executedPlan().executedPlan().plan()
    max_shares = []
    while node.nodeName() == "ShuffleQueryStage" or node.children().size():
        if node.nodeName() == "ShuffleQueryStage":
            partition_sizes = list(node.mapStats().get().bytesByPartitionId())
            max_shares.append(max(partition_sizes) / sum(partition_sizes))
            node = node.plan()
        node = node.children().head()
    assert len(max_shares) == 3 and max(max_shares) < 1.5 / 8


def test_uses_skew_join_when_group_stats_cannot_be_broadcast(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    skewed_key = (
        F.when(F.col("id") % 4 > 0, -1).otherwise(F.col("id") % 1000).alias("group")
    )
    df = spark.range(100_000, numPartitions=8).select(skewed_key, "id")
    assert "skew=true" in get_executed_plan(outliers.flag_iqr(df, "id", by=["group"]))
