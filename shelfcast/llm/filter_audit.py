"""Audit how filters overlap by measuring what each removes under every possible ordering.

Each document is evaluated once against all filters to produce a bitmask of failures. Documents are
then counted by mask, and the statistics for every ordering are derived from that small aggregate.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import named
from shelfcast.llm import rows
from shelfcast.llm.exact_duplicates import flag_duplicates
from shelfcast.sources.storage import materialize

# Orderings grow factorially: seven filters already have 5,040.
MAX_FILTERS = 7

# Byte values counted per statistic. Each UTF-8 code point has exactly one non-continuation byte.
COUNTED_BYTES = {
    "n_code_points": bytes([*range(0x80), *range(0xC0, 0x100)]),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_symbols": b"#$%&*|",
}
STATISTICS = ("n_words", "n_distinct_words", *COUNTED_BYTES)

# Matches a chunk of up to about 1 MB, extended to the end of the current word.
CHUNK_PATTERN = re.compile(rb"(?s).{1,1000000}\S*")

STEPS_SCHEMA = "array<struct<filter_order: string, step: int, filter: string, own: long, earlier: long>>"


def heuristic_filters(text_col: str = "text") -> dict[str, Column]:
    """Return predicates for text that is short (A), repetitive (B), uppercase-heavy (C) or has symbols (D).

    Words are split on ASCII whitespace and are case-sensitive. Null text is treated as empty.
    """
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    stats = F.arrow_udf(_text_statistics, schema)(
        rows.clean_text(text_col).cast("binary")
    )
    return {
        "A": stats["n_words"] < 200,
        "B": 100 * stats["n_distinct_words"] < 50 * stats["n_words"],
        "C": 100 * stats["n_capitals"] > 3 * stats["n_code_points"],
        "D": stats["n_symbols"] > 0,
    }


def count_failures(
    docs: DataFrame,
    failure_conditions: Sequence[Column],
    labels: DataFrame | None = None,
    part_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Count documents per `part` and failure `mask`, in total (`n`) and for each label.

    Bit k of the mask is set if `failure_conditions[k]` is true; null counts as a pass. The next bit
    is set if any row with a smaller id has the same text (see `flag_duplicates`, which also covers
    memory use for long texts). `labels` contains the id column and boolean label columns. If an id
    has multiple rows, a label is true when any of them is true.

    All rows are counted, including duplicates. Rows with a null id have no labels, and a null part
    becomes the empty string. Other columns are ignored, and empty input gives empty output.
    """
    bits = (
        F.when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(failure_conditions)
    )
    evaluated = docs.select(
        named(id_col).cast("long").alias("id"),
        named(text_col).alias("text"),
        F.coalesce(named(part_col).cast("string"), F.lit("")).alias("part"),
        sum(bits, F.lit(0)).alias("mask"),
    )
    flagged, label_cols = flag_duplicates(evaluated, "id"), []
    if labels is not None:
        label_cols = labels.drop(id_col).columns
        merged_labels = F.struct(
            *(F.max(named(label)).alias(label) for label in label_cols)
        ).alias("marks")
        labels_by_id = labels.groupBy(named(id_col).cast("long").alias("id")).agg(
            merged_labels
        )
        flagged = rows.lookup_join(flagged, materialize(labels_by_id), "id")
    mask = F.col("mask") + F.col("is_duplicate").cast("int") * (
        1 << len(failure_conditions)
    )
    label_counts = (
        F.count_if(F.col("marks")[label]).alias(label) for label in label_cols
    )
    return flagged.groupBy("part", mask.alias("mask")).agg(
        F.count("*").alias("n"), *label_counts
    )


def audit_filter_orders(
    counts: DataFrame, filter_names: Sequence[str], separator: str = ""
) -> DataFrame:
    """Return filter statistics with one row per `part`, `filter_order` and `step`.

    `counts` is the output of `count_failures`, and `filter_names` has one name per mask bit.
    The result has these metrics:

    - `kept`: documents remaining after the step.
    - `removed`: documents removed by the step.
    - `redundant`: documents that fail the step's `filter` but were already removed.
    - `unique_fails`: documents that fail only this filter.
    - `<label>_lost`: documents with that label removed by the step.
    - `shapley`: the filter's removals summed over all orderings. Divide by the number of orderings
      to get its Shapley value.
    """
    if not 0 < len(set(filter_names)) == len(filter_names) <= MAX_FILTERS:
        raise ValueError(
            f"Name 1 to {MAX_FILTERS} different filters, not {list(filter_names)}"
        )
    filter_bits = {name: 1 << bit for bit, name in enumerate(filter_names)}
    steps = [
        {
            "filter_order": separator.join(order),
            "step": step_index + 1,
            "filter": name,
            "own": filter_bits[name],
            "earlier": sum(map(filter_bits.get, order[:step_index])),
        }
        for order in permutations(filter_names)
        for step_index, name in enumerate(order)
    ]

    def sum_if(name: str, condition: Column, count_col: str = "n") -> Column:
        return F.sum(F.when(condition, named(count_col)).otherwise(0)).alias(name)

    fails, already_removed = (
        F.col("mask").bitwiseAND(F.col(mask_col)) > 0 for mask_col in ("own", "earlier")
    )
    label_cols = counts.drop("part", "mask", "n").columns
    counts_by_step = counts.select(
        "*", F.inline(F.from_json(F.lit(json.dumps(steps)), STEPS_SCHEMA))
    )
    audit = counts_by_step.groupBy("part", "filter_order", "step", "filter").agg(
        sum_if("kept", ~fails & ~already_removed),
        sum_if("removed", fails & ~already_removed),
        sum_if("redundant", fails & already_removed),
        sum_if("unique_fails", F.col("mask") == F.col("own")),
        *(
            sum_if(f"{label}_lost", fails & ~already_removed, label)
            for label in label_cols
        ),
    )
    return audit.withColumn(
        "shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))
    )


def compute_order_costs(audit: DataFrame, costs: Mapping[str, float]) -> DataFrame:
    """Compute the total `cost` per part and filter order.

    `audit` is the output of `audit_filter_orders`, and `costs` maps each filter to its cost per
    document. All orderings keep the same documents, but a filter only incurs cost for documents
    that reach it. `is_cheapest` flags one ordering per part, with ties broken in code point order.
    """
    if missing_filters := set(audit.agg(F.collect_set("filter")).first()[0]) - set(
        costs
    ):
        raise ValueError(f"There is no cost for the filters {sorted(missing_filters)}")
    cost_map = F.map_from_arrays(
        F.lit(list(costs)), F.lit([*map(float, costs.values())])
    )
    step_cost = (F.col("kept") + F.col("removed")) * cost_map[F.col("filter")]
    order_costs = audit.groupBy("part", "filter_order").agg(
        F.sum(step_cost).alias("cost")
    )
    cost_rank = F.row_number().over(
        Window.partitionBy("part").orderBy("cost", "filter_order")
    )
    return order_costs.withColumn("is_cheapest", cost_rank == 1)


def _text_statistics(texts: pa.Array) -> pa.Array:
    stats = np.zeros((len(STATISTICS), len(texts)), np.int64)
    for i, value in enumerate(texts):
        text, n_words, distinct_words = value.as_py(), 0, set()
        for chunk in CHUNK_PATTERN.finditer(text):
            n_words += len(words := chunk[0].split())
            distinct_words.update(words)
        byte_counts = (
            len(text) - len(text.translate(None, byte_set))
            for byte_set in COUNTED_BYTES.values()
        )
        stats[:, i] = n_words, len(distinct_words), *byte_counts
    return pa.StructArray.from_arrays(list(stats), STATISTICS)
