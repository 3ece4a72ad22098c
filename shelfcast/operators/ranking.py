"""Top-N rankings, such as best sellers. Ties are always broken by ascending key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.layout import Layout
from shelfcast.operators.frames import drop_missing

# Broadcast the top series up to this limit; above it, Spark chooses the join strategy.
MAX_BROADCAST_SERIES = 100_000


def top_n(df: DataFrame, keys: Sequence[str], score_col: str, n: int) -> DataFrame:
    """Return the `n` highest-scoring rows with a 1-based `rank`.

    Each task keeps its local top `n`, so only those rows are merged and ranked.
    """
    sort_order = [F.desc(score_col), *keys]
    rank = F.row_number().over(Window.orderBy(*sort_order))
    return df.orderBy(*sort_order).limit(n).select(rank.alias("rank"), "*")


def top_by_total(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    n: int = 20,
    output_col: str = "total",
) -> DataFrame:
    """Return the `n` groups with the largest sum of `value_col`, excluding missing keys."""
    totals = (
        drop_missing(df, *keys).groupBy(*keys).agg(F.sum(value_col).alias(output_col))
    )
    return top_n(totals, keys, output_col, n)


def top_by_mean(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    n: int = 20,
    output_col: str = "mean",
) -> DataFrame:
    """Return the `n` groups with the largest mean of `value_col`, with their non-missing counts."""
    grouped = drop_missing(df, *keys, value_col).groupBy(*keys)
    return top_n(
        grouped.agg(F.count("*").alias("n"), F.avg(value_col).alias(output_col)),
        keys,
        output_col,
        n,
    )


def top_series(df: DataFrame, layout: Layout, n: int = 10) -> DataFrame:
    """Return the rows with a non-missing target for the top `n` series by total, with `rank`."""
    top_keys = top_by_total(df, layout.keys, layout.target, n).select(
        *layout.keys, "rank"
    )
    if n <= MAX_BROADCAST_SERIES:
        top_keys = F.broadcast(top_keys)
    return (
        drop_missing(df, layout.target)
        .join(top_keys, [*layout.keys])
        .select(*df.columns, "rank")
    )
