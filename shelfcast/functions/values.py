"""Column helpers for null handling, clamping and name escaping."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def literal_struct(values: Mapping[str, object]) -> Column:
    """Build a struct of literals from a mapping, such as settings."""
    return F.struct(*[F.lit(value).alias(name) for name, value in values.items()])


def all_not_null(values: Iterable[Column]) -> Column:
    """Return a condition that is true when all values are non-null."""
    return reduce(and_, map(F.isnotnull, values), F.lit(True))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above all numbers and propagates it in sums."""
    return F.when(~F.isnan(value), value)


def clamp(value: Column, lower: Column, upper: Column) -> Column:
    """Cast `value` to double and clamp it. Null values are preserved and null bounds are ignored."""
    value = value.cast("double")
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)
