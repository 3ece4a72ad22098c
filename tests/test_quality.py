import math
from datetime import datetime

import numpy as np
import pytest

from shelfcast.operators import profiles, quality, ranking
from shelfcast.plans import inputs
from shelfcast.plans import quality as jobs
from tests.support import NAN, assert_rows


def is_near(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_missing_value_summary_is_sorted_by_count_descending(table):
    rows = [(1.0, None, ""), (NAN, None, ""), (2.0, 3, ""), (2.0, None, "")]
    summary = quality.summarize_missing_values(
        table(rows, "`a.x` double, b int, c string")
    )
    assert summary.collect() == [("b", 3, 75.0), ("a.x", 1, 25.0)]


def test_count_duplicates_treats_null_and_nan_as_equal(table):
    df = table([(1, None), (1, NAN), (1, 2.0), (None, None)], "a int, b double")
    assert_rows(quality.count_duplicates(df), [("all", 4, 3, 1)])
    assert_rows(quality.count_duplicates(df, {"key": ["a"]}), [("key", 4, 2, 2)])


def test_rules_apply_only_to_available_columns(table):
    # These timestamps span a DST transition and are 48 hours apart in wall-clock time.
    lines = table(
        [(-5, "2023-03-11 23:00"), (0, "2023-03-13 23:00"), (None, None)],
        "Quantity int, InvoiceDate string",
    )
    result = quality.check_rules(lines).first().asDict()
    assert result == {"negative_quantity": 1, "zero_quantity": 1, "date_range_days": 2}
    dates_df = table(
        zip([datetime(2010, 1, 1, 23), datetime(2010, 1, 3, 1)]), "date timestamp_ntz"
    )
    assert quality.check_rules(dates_df).first().asDict() == {"date_range_days": 1}


def test_formats_report_as_text(table):
    rows = [
        ("a", None, 1),
        (None, None, 4),
        ("a", None, 1),
        ("b", 1.0, None),
        (None, 2.0, 2),
    ]
    report = quality.report(table(rows, "code string, price double, quantity int"))
    lines = quality.format_report(report, "the sample").splitlines()
    assert lines[1:3] == [
        "5 rows, of which 1 repeat another",
        "3 columns: code, price, quantity",
    ]
    expected_missing = [
        ["price", "3", "60.0%"],
        ["code", "2", "40.0%"],
        ["quantity", "1", "20.0%"],
    ]
    assert [line.split() for line in lines[4:7]] == expected_missing
    assert ["median", "1.50"] in [line.split() for line in lines]
    empty_report = quality.format_report(quality.report(table([], "quantity int")))
    assert "Gaps: none" in empty_report and "undefined" in empty_report


def test_compares_mean_sales_by_promotion_flag(table):
    df = table([(10, None), (20, -1), (None, 1)], "sales int, is_promotion int")
    expected = [("promotion", False, 2, 15.0), ("promotion", True, 0, 0.0)]
    assert_rows(profiles.compare_promo_holiday_means(df), expected)


def test_top_by_total_breaks_ties_by_ascending_key(table):
    sales = table(
        [("b", 5), ("a", 2), ("a", 3), ("B", 5), (None, 9)], "sku string, units int"
    )
    assert_rows(
        ranking.top_by_total(sales, ["sku"], "units", 2), [(1, "B", 5), (2, "a", 5)]
    )


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    raw = inputs.raw_lines(spark, data_dir).toArrow().to_pandas()
    profile = jobs.approx_column_profile(spark, data_dir).collect()
    assert [row.column_name for row in profile] == list(raw.columns)
    for name, n_rows, null_count, estimate in profile:
        assert (n_rows, null_count) == (len(raw), raw[name].isna().sum())
        assert is_near(estimate, raw[name].nunique())


def test_approx_outlier_fences_are_within_tolerance(spark, data_dir):
    clean = (
        inputs.clean(spark, data_dir)
        .toArrow()
        .to_pandas()
        .eval("revenue = quantity * price")
    )
    rows = jobs.approx_outlier_fences(spark, data_dir).collect()
    assert len(rows) == 3
    for row in rows:
        values = np.sort(clean[row.measure])
        assert row.n == len(values)
        for percentile in (25, 50, 75, 95, 99):
            min_rank = math.floor((percentile / 100 - 0.001) * row.n)
            max_rank = min(math.ceil((percentile / 100 + 0.001) * row.n) + 1, row.n)
            assert values[min_rank - 1] <= row[f"p{percentile}"] <= values[max_rank - 1]
        assert row.upper_fence == pytest.approx(row.p75 + 1.5 * (row.p75 - row.p25))


def test_approx_active_counts_are_within_tolerance(spark, data_dir):
    clean = (
        inputs.clean(spark, data_dir).toArrow().to_pandas().dropna(subset="invoicedate")
    )
    estimates = {
        row[:2]: row[2:] for row in jobs.approx_active_counts(spark, data_dir).collect()
    }
    for grain, date_format in {
        "day": "%Y-%m-%d",
        "month": "%Y-%m",
        "all": "all",
    }.items():
        for period, lines in clean.groupby(
            clean["invoicedate"].dt.strftime(date_format)
        ):
            n_lines, *approx_counts = estimates.pop((grain, period))
            assert n_lines == len(lines)
            exact_counts = lines[["stockcode", "customer_id", "invoice"]].nunique()
            assert all(map(is_near, approx_counts, exact_counts))
    assert not estimates
