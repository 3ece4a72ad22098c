from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shelfcast.fields import resolve_field_columns, normalize_name
from shelfcast.functions.parsing import number_to_id, parse_timestamp
from shelfcast.operators import cleaning, demand, frames
from tests.support import NAN, assert_rows, collect_column

SOURCE_SCHEMA = (
    "Invoice string, StockCode string, Description string, Quantity bigint, InvoiceDate string, "
    "Price double, `Customer ID` double, Country string"
)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("Invoice Number", "invoice_number"),
        ("  Customer-ID", "customer_id"),
        ("StockCode", "stockcode"),
        ("Qty (pcs)", "qty_pcs_"),
        ("_a__é_b", "_a_b"),
    ],
)
def test_normalize_name(name, expected):
    assert normalize_name(name) == expected


def test_column_name_collision_raises(table):
    with pytest.raises(ValueError, match="a_b"):
        frames.normalize_column_names(table([], "`a b` int, `A-B` int"))


def test_resolves_field_columns_by_name():
    resolved = resolve_field_columns(
        ["InvoiceDate", "InvoiceNo", "Qty", "old_price", "price"]
    )
    assert resolved == {
        "invoicedate": "InvoiceDate",
        "invoice": "InvoiceNo",
        "quantity": "Qty",
        "price": "price",
    }


@pytest.mark.parametrize(
    ("reason", "schema", "removed", "kept"),
    [
        ("cancelled", "invoice string", ["C1", "C"], [None, " C1", "1C", "c1"]),
        ("return", "qty bigint", [-5, -1], [None, 0, 3]),
        ("invalid_quantity", "quantity bigint", [-5, 0], [None, 3]),
        ("invalid_price", "`unit.price` double", [-5.0, 0.0], [None, 0.001]),
        ("invalid_price", "unrelated double", [], [-1.0]),
    ],
)
def test_drop_invalid_applies_each_rule(table, reason, schema, removed, kept):
    lines_df = table(zip(removed + kept), schema)
    assert_rows(cleaning.drop_invalid(lines_df, [reason]), list(zip(kept)))


def test_parse_timestamp_formats(table):
    timestamp = datetime(2024, 12, 9, 8, 26)
    expected = {
        **dict.fromkeys(
            ["2024-12-09 08:26:00", "2024-12-09T08:26", " 12/9/2024 8:26 "], timestamp
        ),
        "2024-02-29": datetime(2024, 2, 29),
        "03/10/2024 02:30": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(
            [None, "", "2024", "2023-02-29", "0000-01-01", "2024-1-5", "12/9/2024"]
        ),
        **dict.fromkeys(["2024-12-09 24:00", "2024-12-09 08:26:60", "31/12/2024 9:05"]),
        **dict.fromkeys(
            ["2024-12-09T08:26:00Z", "2024-12-09 08:26:00.5", "2024-12-09\n"]
        ),
    }
    df = table(zip(expected), "text string")
    assert_rows(
        df.select("text", parse_timestamp(F.col("text"))), list(expected.items())
    )


def test_formats_numeric_ids_as_strings(table):
    ids_df = table(zip([13085.0, 12345678.0, 1e20, -0.0, 1.5, NAN, None]), "id double")
    expected = ["13085", "12345678", "1" + "0" * 20, "0", "1.5", None, None]
    assert_rows(ids_df.select(number_to_id(F.col("id"))), list(zip(expected)))


def test_fills_missing_values(table):
    schema = "description string, customer_id double, price double, extra int, country string"
    lines_df = table([("", 1.0, 1.0, 1, "x"), (None, NAN, NAN, None, None)], schema)
    expected = [("", "1", 1.0, 1, "x"), ("unknown", "unknown", 0.0, 0, None)]
    assert_rows(cleaning.fill_missing(lines_df), expected)


def test_cleans_and_audits_loosely_typed_lines(table):
    valid_row = ("789", "C", None, 3, "2010-01-03", NAN, 3.0, "UK")
    raw_df = table(
        [
            ("C123", "A", "cancelled return", -1, "2010-01-01", 5.0, 1.0, "UK"),
            ("456", "B", "free return", -5, "2010-01-02", 0.0, None, "UK"),
            valid_row,
            (*valid_row[:5], None, *valid_row[6:]),
            ("789", "C", "unknown", *valid_row[3:]),
        ],
        SOURCE_SCHEMA,
    )
    cleaned_row = ("789", "C", "unknown", 3, datetime(2010, 1, 3), 0.0, "3", "UK")
    assert_rows(cleaning.clean_lines(raw_df), [cleaned_row, cleaned_row])
    assert collect_column(cleaning.get_rejected_lines(raw_df), "reason") == [
        "cancelled",
        "duplicate",
        "return",
    ]
    counts = dict(cleaning.audit_cleaning(raw_df).collect())
    assert (counts["raw"], counts["clean"], counts["invalid_price"]) == (5, 2, 0)
    assert (counts["filled_description"], counts["filled_price"]) == (1, 2)


def test_repeat_rows_distributes_copies_across_partitions(table, monkeypatch):
    monkeypatch.setattr(frames, "COPIES_PER_PIECE", 10)
    repeated_df = frames.repeat_rows(
        table([("a", 205), ("b", 10), ("c", 0)], "k string, n long"), "n"
    )
    assert_rows(repeated_df.groupBy("k").count(), [("a", 205), ("b", 10)])
    assert (
        repeated_df.filter("k = 'a'").select(F.spark_partition_id()).distinct().count()
        > 1
    )


def test_union_aligns_columns_by_name(table):
    dfs = [
        table([(1, "x")], "a int, b string"),
        table([("y", 2.0)], "b string, c double"),
    ]
    assert_rows(frames.union_all(dfs), [(1, "x", None), (None, "y", 2.0)])


def test_daily_demand_resolves_input_columns(table):
    schema = (
        "`Invoice Date` string, InvoiceNo string, sku string, Qty int, UnitPrice double"
    )
    lines_df = table(
        [
            ("2023-01-01 08:00", "1", "A", 1, 10.0),
            ("2023-01-01 23:59", "1", "A", 9, 20.0),
            ("2023-01-02", None, "A", 2, 1.0),
            (None, "2", "A", 5, 1.0),
            ("2023-01-02", "2", None, 5, 1.0),
        ],
        schema,
    )
    assert_rows(
        demand.daily_demand(lines_df, stockcode="sku"),
        [
            (date(2023, 1, 1), "A", 10, 190.0, 1, 15.0),
            (date(2023, 1, 2), "A", 2, 2.0, 0, 1.0),
        ],
    )
    with pytest.raises(ValueError, match="stockcode"):
        demand.daily_demand(lines_df)
