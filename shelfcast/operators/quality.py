"""Data quality profiling: missing values, duplicates, distinct counts and rule violations.

NaN is treated as missing throughout; an empty string is not.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.fields import resolve_field_columns
from shelfcast.functions.dates import whole_days_between
from shelfcast.functions.sketches import distinct_sketch
from shelfcast.functions.values import named
from shelfcast.operators.cleaning import rule_violations, parse_date_columns
from shelfcast.operators.frames import (
    join_group_summary,
    deduplicate_with_counts,
    replace_nans_with_nulls,
    stack,
)
from shelfcast.operators.quantiles import exact_quantiles
from shelfcast.sources.storage import materialize


def summarize_missing_values(df: DataFrame) -> DataFrame:
    """Return the missing count and percentage of each column with missing values, highest first."""
    missing_df = _profile(df, {}).filter(F.col("null_count") > 0)
    counts = missing_df.select(
        "column_name", F.col("null_count").alias("missing_count"), "missing_pct"
    )
    return counts.orderBy(F.desc("missing_count"), "column_name")


def profile_columns(df: DataFrame, approximate: bool = False) -> DataFrame:
    """Return each column's `dtype`, distinct count (`nunique`) and missing-value statistics.

    An exact count shuffles every distinct value. An approximate count, typically within 1%,
    shuffles only one small HyperLogLog sketch per task.
    """

    def estimate_distinct_count(column: Column) -> Column:
        return F.hll_sketch_estimate(distinct_sketch(column))

    return _profile(
        df, {"nunique": estimate_distinct_count if approximate else F.count_distinct}
    )


def count_duplicates(
    df: DataFrame, subsets: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Per named subset of columns, how many rows repeat another in them. Nulls equal nulls."""
    subsets = subsets or {"all": df.columns}
    distinct_counts = [
        F.count_distinct(F.struct(*map(named, columns))) for columns in subsets.values()
    ]
    totals = replace_nans_with_nulls(df).agg(
        F.count("*").alias("n_rows"), F.array(*distinct_counts).alias("groups")
    )
    counts_by_subset = {
        name: F.col("groups")[index] for index, name in enumerate(subsets)
    }
    return totals.select(
        "n_rows", stack(counts_by_subset, "subset", "n_groups")
    ).select(
        "subset",
        "n_rows",
        "n_groups",
        (F.col("n_rows") - F.col("n_groups")).alias("n_duplicates"),
    )


def violation_counts(lines: DataFrame) -> list[Column]:
    """Build aggregates that independently count violations of each rule the schema supports."""
    violations, checks = rule_violations(lines), {}
    if "return" in violations:
        checks["negative_quantity"] = violations["return"]
        checks["zero_quantity"] = violations["invalid_quantity"] & ~violations["return"]
    if "invalid_price" in violations:
        checks["invalid_price"] = violations["invalid_price"]
    if "cancelled" in violations:
        checks["cancelled_invoices"] = violations["cancelled"]
    return [F.count_if(check).alias(name) for name, check in checks.items()]


def check_rules(lines: DataFrame) -> DataFrame:
    """Return one row with the violation counts and the date range in days.

    A check is skipped if the column it requires is absent.
    """
    checks = violation_counts(lines)
    if date_col := resolve_field_columns(lines.columns).get("invoicedate"):
        lines = parse_date_columns(lines, [date_col])
        range_days = whole_days_between(F.min(named(date_col)), F.max(named(date_col)))
        checks.append(range_days.alias("date_range_days"))
    return lines.agg(F.count("*").alias("_rows"), *checks).drop("_rows")


def report(df: DataFrame, copies: str | None = None) -> DataFrame:
    """Build a data quality report with the columns `section`, `item` and `value`.

    The report covers shape, columns, missing values, duplicates and quantity statistics. The
    input is scanned once: rows are deduplicated with counts, which are then summed per quantity.
    If `df` comes from `deduplicate_with_counts`, pass the name of its count column as `copies`.
    """
    deduplicated_df = (
        df.withColumnRenamed(copies, "_copies")
        if copies
        else deduplicate_with_counts(df, "_copies")
    )
    df = deduplicated_df.drop("_copies")
    quantity_col = resolve_field_columns(df.columns).get("quantity")
    value, weight = F.col("value"), F.col("weight")
    null_weights = [
        F.when(named(name).isNull(), F.col("_copies")) for name in df.columns
    ]
    group_key = (
        (named(quantity_col) if quantity_col else F.lit(None))
        .cast("double")
        .alias("value")
    )
    counts = materialize(
        deduplicated_df.groupBy(group_key).agg(
            F.sum("_copies").alias("weight"),
            F.count("*").alias("distinct_rows"),
            F.array(*map(F.sum, null_weights)).alias("gaps"),
        )
    )
    n_values = F.sum(F.when(value.isNotNull(), weight))
    mean = F.try_divide(F.sum(weight * value), n_values)
    sum_of_squares = F.sum(weight * (value - F.col("centre")) ** 2)
    quantity_stats = {
        "mean": mean,
        "std": F.sqrt(F.try_divide(sum_of_squares, n_values - 1)),
        "min": F.min(value),
        "max": F.max(value),
    }
    summary_df = join_group_summary(counts, counts.agg(mean.alias("centre")), ()).agg(
        F.zeroifnull(F.sum(weight)).alias("rows"),
        F.zeroifnull(F.sum("distinct_rows")).alias("distinct_rows"),
        F.array(
            *[F.sum(F.col("gaps")[index]) for index in range(len(df.columns))]
        ).alias("gaps"),
        *[stat.alias(name) for name, stat in quantity_stats.items()],
    )

    n_rows = F.col("rows")
    missing_counts = {
        name: F.col("gaps")[index] for index, name in enumerate(df.columns)
    }
    sections = {
        "shape": {"rows": n_rows, "columns": F.lit(len(df.columns))},
        "columns": {
            name: F.lit(position) for position, name in enumerate(df.columns, 1)
        },
        "missing_count": missing_counts,
        "missing_pct": {
            name: 100 * F.try_divide(count, n_rows)
            for name, count in missing_counts.items()
        },
        "duplicates": {"rows": n_rows - F.col("distinct_rows")},
    }
    if quantity_col:
        median_df = exact_quantiles(counts, "value", {"median": 0.5}, weight=weight)
        summary_df = join_group_summary(summary_df, median_df, ())
        sections["quantity"] = {
            name: F.col(name) for name in ("median", *quantity_stats)
        }
    entries = [
        F.struct(
            F.lit(section).alias("section"),
            F.lit(item).alias("item"),
            value.cast("double").alias("value"),
        )
        for section, items in sections.items()
        for item, value in items.items()
    ]
    should_report = ~F.col("section").startswith("missing") | (F.col("value") > 0)
    return summary_df.select(F.inline(F.array(*entries))).filter(should_report)


def format_report(report_df: DataFrame, title: str = "dataset") -> str:
    """Format the output of `report` as human-readable text.

    The report has only a few rows per input column, so it is safe to collect to the driver.
    """
    sections: dict[str, dict[str, float | None]] = defaultdict(dict)
    for section, item, value in report_df.select("section", "item", "value").collect():
        sections[section][item] = value
    shape = sections["shape"]
    positions = sections["columns"]
    missing_counts = sections["missing_count"]
    output_lines = [
        f"Data quality of {title}",
        f"{shape['rows']:,.0f} rows, of which {sections['duplicates']['rows']:,.0f} repeat another",
        f"{shape['columns']:.0f} columns: {', '.join(sorted(positions, key=positions.get))}",
        "Gaps:" if missing_counts else "Gaps: none",
    ]
    for name in sorted(missing_counts, key=lambda name: (-missing_counts[name], name)):
        output_lines.append(
            f"  {name:<16}{missing_counts[name]:>16,.0f}{sections['missing_pct'][name]:>8.1f}%"
        )
    if sections["quantity"]:
        output_lines.append("Quantity:")
        for name in ("min", "median", "mean", "max", "std"):
            value = sections["quantity"][name]
            output_lines.append(
                f"  {name:<16}{'undefined' if value is None else f'{value:,.2f}':>16}"
            )
    return "\n".join(output_lines)


def _profile(df: DataFrame, extra: Mapping) -> DataFrame:
    """Compute null statistics and the `extra` aggregates in a single scan, one row per column."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("dtype"),
            F.count("*").alias("n_rows"),
            *[
                aggregate(named(name)).alias(label)
                for label, aggregate in extra.items()
            ],
            F.count_if(named(name).isNull()).alias("null_count"),
        )
        for name, dtype in df.dtypes
    ]
    profile_df = (
        replace_nans_with_nulls(df)
        .agg(F.array(*profiles).alias("all"))
        .select(F.inline("all"))
    )
    return profile_df.withColumn(
        "missing_pct", 100 * F.try_divide("null_count", "n_rows")
    )
