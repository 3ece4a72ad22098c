"""Clean raw invoice lines and report which rows were rejected and why.

Columns are resolved by name, and a step is skipped if its column is missing. Deduplication
always uses aggregation, so partial aggregation reduces even a heavily duplicated line to one row
per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.fields import resolve_field_columns
from shelfcast.functions.parsing import number_to_id, parse_timestamp
from shelfcast.functions.values import named
from shelfcast.operators.frames import (
    floating_columns,
    normalize_column_names,
    replace_nans_with_nulls,
    numeric_columns,
    repeat_rows,
    stack,
)

# Maps each rejection reason to its (field, predicate), in order of precedence.
CLEANING_RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "cancelled": ("invoice", lambda invoice: invoice.cast("string").startswith("C")),
    "return": ("quantity", lambda quantity: quantity < 0),
    "invalid_price": ("price", lambda price: price <= 0),
    "invalid_quantity": ("quantity", lambda quantity: quantity <= 0),
}

# Fill values for null string columns. Numeric nulls are filled with 0.
TEXT_FILL_VALUES = {"description": "unknown", "customer_id": "unknown"}

ID_FIELDS = ("invoice", "stockcode", "customer_id")


def rule_violations(lines: DataFrame) -> dict[str, Column]:
    """Return a boolean violation column per applicable rule, null where the input is null."""
    columns = resolve_field_columns(lines.columns)
    return {
        reason: predicate(named(columns[field]))
        for reason, (field, predicate) in CLEANING_RULES.items()
        if field in columns
    }


def drop_invalid(
    lines: DataFrame, reasons: Iterable[str] = tuple(CLEANING_RULES)
) -> DataFrame:
    """Drop lines that violate any of the given rules. Nulls do not count as violations."""
    columns = resolve_field_columns(lines.columns)
    for field, predicate in (CLEANING_RULES[reason] for reason in reasons):
        if field in columns:
            value = named(columns[field])
            lines = lines.filter(value.isNull() | ~predicate(value))
    return lines


def standardize(lines: DataFrame) -> DataFrame:
    """Normalize column names and replace NaN with null so that lines can be compared."""
    return replace_nans_with_nulls(normalize_column_names(lines))


def parse_date_columns(
    lines: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse string columns as local timestamps, by default those with 'date' in their name."""
    if columns is None:
        columns = [name for name in lines.columns if "date" in name.lower()]
    string_cols = [
        name for name, dtype in lines.dtypes if name in columns and dtype == "string"
    ]
    return lines.withColumns(
        {name: parse_timestamp(named(name)) for name in string_cols}
    )


def cast_ids_to_string(lines: DataFrame) -> DataFrame:
    """Cast numeric invoice numbers, product codes and customer IDs to strings."""
    columns = resolve_field_columns(lines.columns)
    float_cols = floating_columns(lines)
    id_cols = {columns.get(field) for field in ID_FIELDS}
    return lines.withColumns(
        {
            name: (
                number_to_id(named(name))
                if name in float_cols
                else named(name).cast("string")
            )
            for name in numeric_columns(lines)
            if name in id_cols
        }
    )


def cast_lines(lines: DataFrame) -> DataFrame:
    """Cast loosely typed lines to the raw schema: a parsed invoice timestamp and string IDs."""
    timestamp_col = resolve_field_columns(lines.columns).get("invoicedate")
    return cast_ids_to_string(
        parse_date_columns(lines, [timestamp_col] if timestamp_col else [])
    )


def cast_feed(feed: DataFrame) -> DataFrame:
    """Cast a feed to the raw schema and flag lines with unparseable dates as `bad_date`."""
    typed_df = cast_lines(
        replace_nans_with_nulls(feed).withColumn("_given", F.isnotnull("invoicedate"))
    )
    return typed_df.withColumn(
        "bad_date", F.col("_given") & F.isnull("invoicedate")
    ).drop("_given")


def _get_fill_values(lines: DataFrame) -> dict[str, str | int]:
    text_fills = {
        name: fill for name, fill in TEXT_FILL_VALUES.items() if name in lines.columns
    }
    return text_fills | {
        name: 0 for name in numeric_columns(lines) if name not in text_fills
    }


def fill_missing(lines: DataFrame) -> DataFrame:
    """Fill null descriptions and customer IDs with 'unknown' and null amounts with 0.

    Other nulls are left unchanged.
    """
    lines = cast_ids_to_string(lines)
    return (
        lines.fillna(fill_values) if (fill_values := _get_fill_values(lines)) else lines
    )


def clean_lines(raw_df: DataFrame, count_col: str | None = None) -> DataFrame:
    """Drop duplicates, cancellations, returns and invalid amounts, then fill missing values.

    Deduplication runs before casting and filling: lines that only become equal afterwards are
    distinct sales and are all kept. If the input comes from `deduplicate_with_counts`, pass its
    count column as `count_col` to avoid a second shuffle.
    """
    valid_df = drop_invalid(
        standardize(raw_df.drop(count_col) if count_col else raw_df)
    )
    return fill_missing(cast_lines(valid_df if count_col else valid_df.distinct()))


def _add_rejection_reason(raw_df: DataFrame) -> DataFrame:
    """Deduplicate lines, adding the row count `_copies` and the first violated rule `_reason`."""
    lines = standardize(raw_df)
    reasons = [
        F.when(is_violated, reason)
        for reason, is_violated in rule_violations(lines).items()
    ]
    counts_df = lines.groupBy(*lines.columns).agg(F.count("*").alias("_copies"))
    return counts_df.withColumn(
        "_reason", F.coalesce(*reasons, F.lit(None).cast("string"))
    )


def get_rejected_lines(raw_df: DataFrame) -> DataFrame:
    """Return the lines that cleaning rejects, each with its `reason`. Nulls are not filled."""
    reason_counts = F.array(
        F.struct(
            F.lit("duplicate").alias("reason"), (F.col("_copies") - 1).alias("_n")
        ),
        F.struct(
            F.col("_reason").alias("reason"),
            F.isnotnull("_reason").cast("long").alias("_n"),
        ),
    )
    labeled_df = (
        _add_rejection_reason(raw_df)
        .select("*", F.inline(reason_counts))
        .drop("_copies", "_reason")
    )
    return repeat_rows(labeled_df, "_n")


def audit_cleaning(raw_df: DataFrame) -> DataFrame:
    """Return the number of lines processed, dropped or filled at each cleaning `step`."""
    is_valid = F.isnull("_reason")
    counts = {
        "raw": F.sum("_copies"),
        "duplicate": F.sum(F.col("_copies") - 1),
        **{reason: F.count_if(F.col("_reason") == reason) for reason in CLEANING_RULES},
        "clean": F.count_if(is_valid),
    }
    for name in _get_fill_values(cast_ids_to_string(standardize(raw_df))):
        counts[f"filled_{name}"] = F.count_if(is_valid & F.isnull(name))
    totals_df = _add_rejection_reason(raw_df).agg(
        *[F.zeroifnull(count).alias(step) for step, count in counts.items()]
    )
    return totals_df.select(
        stack({step: F.col(step) for step in counts}, "step", "n_rows")
    )
