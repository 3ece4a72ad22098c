"""Helpers for building small tables and comparing results."""

import math
import uuid
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from shelfcast.layout import Layout
from shelfcast.sources.tables import SCHEMAS, literal_table

NAN = float("nan")
START_DATE = date(2023, 1, 1)
SERIES_LAYOUT = Layout(("sku",), "date", "y")

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(offset):
    """Return the date `offset` days after Sunday, 1 January 2023."""
    return START_DATE + timedelta(days=int(offset))


def make_series_df(spark, **series):
    """Build a DataFrame matching SERIES_LAYOUT, with one series per keyword argument.

    Each series is a list of daily values or a dict keyed by day offset.
    """
    rows = [
        (sku, day(offset), None if value is None else float(value))
        for sku, values in series.items()
        for offset, value in (
            values.items() if isinstance(values, dict) else enumerate(values)
        )
    ]
    return literal_table(spark, reversed(rows), "sku string, date date, y double")


def collect_column(df, name, *order_by):
    """Collect a column's values, sorted by the `order_by` columns (default: the column itself)."""
    return [row[name] for row in df.orderBy(*(order_by or [name])).collect()]


def write_tables(data_dir, **tables):
    """Append one Parquet file to each named input table in `data_dir` and return the directory."""
    for name, rows in tables.items():
        fields = (field.split() for field in SCHEMAS[name].split(","))
        schema = pa.schema(
            {field: ARROW_TYPES[type_name] for field, type_name in fields}
        )
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_dir / f"{uuid.uuid4()}.parquet"
        )
    return str(data_dir)


def run_sql(statement, data_dir, **arrow_tables):
    """Run a DuckDB query over the input tables in `data_dir` and any extra `arrow_tables`."""
    with duckdb.connect() as connection:
        for name, table in arrow_tables.items():
            connection.from_arrow(table).create(name)
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
                )
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, _to_tuples(expected))


def assert_rows(actual, expected):
    """Assert that a table's rows match the expected tuples, ignoring order and floating-point error."""
    actual = _to_tuples(actual.toArrow() if isinstance(actual, DataFrame) else actual)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, not {len(expected)}: {actual[:5]}"
    for got, wanted in zip(
        sorted(actual, key=_order), sorted(expected, key=_order), strict=True
    ):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"


def predict_exported_trees(trees_pdf, features_pdf):
    """Compute predictions for a pandas DataFrame by traversing the trees of an exported model."""
    predictions = np.full(len(features_pdf), trees_pdf["base"].iloc[0])
    for tree in trees_pdf.itertuples():
        indices_by_node = {1: np.arange(len(features_pdf))}
        for node, feature, threshold, value in zip(
            tree.node, tree.feature, tree.threshold, tree.value
        ):
            indices = indices_by_node.pop(node)
            if feature is None:
                predictions[indices] += value
            else:
                is_left = features_pdf[feature].to_numpy()[indices] <= threshold
                indices_by_node |= {
                    2 * node: indices[is_left],
                    2 * node + 1: indices[~is_left],
                }
        assert not indices_by_node
    return predictions


def get_executed_plan(df):
    """Execute `df` and return its final physical plan as a string."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_row_counts(df):
    """Execute `df` and return the number of records written by each shuffle."""
    df.collect()
    counts = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if (name := node.nodeName()) == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        elif name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        stack += map(node.children().apply, range(node.children().size()))
    return counts


def _to_tuples(table: pa.Table):
    return list(zip(*(values.to_pylist() for values in table.columns), strict=True))


def _order(row):
    """Return a sort key with non-float values first, so rounding error cannot reorder rows."""
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
