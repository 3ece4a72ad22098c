import pytest
from shelfcast.operators.asof import add_earlier_value, asof_join
from tests.support import SERIES_LAYOUT, collect_column, day, make_series_df


def test_asof_lookup_does_not_skip_null_values(spark):
    result = add_earlier_value(
        make_series_df(spark, a={0: 4, 1: None, 9: 8}), SERIES_LAYOUT, 2, "prior"
    )
    assert collect_column(result, "prior", "date") == [6, 6, None]
    assert collect_column(result, "matched_date", "date") == [None, None, day(1)]


def test_asof_join_preserves_all_left_rows(spark, table):
    left_rows = [
        ("a", day(6)),
        ("a", day(7)),
        ("a", day(7)),
        ("a", day(30)),
        ("b", day(30)),
    ]
    history = make_series_df(spark, a={0: 1, 5: 2, 24: 3})
    joined = asof_join(
        table(left_rows, "sku string, date date"), history, SERIES_LAYOUT, 7, "prior"
    )
    assert collect_column(joined, "prior", "sku", "date") == [None, 1, 1, 2, None]
