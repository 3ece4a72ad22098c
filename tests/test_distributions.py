import numpy as np
import pandas as pd
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from shelfcast.operators import distributions, outliers
from shelfcast.operators.correlation import compute_correlations
from shelfcast.operators.quantiles import exact_quantiles, value_counts
from shelfcast.sources.tables import literal_table
from tests.support import NAN, assert_rows, collect_column

QUANTILES = {"least": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "most": 1.0}
REPEATED_VALUES = st.sampled_from([0.0, 1.0, -1.0, 5e-324])
VALUES = st.floats(-1e12, 1e12) | st.floats(1000, 1000.1) | REPEATED_VALUES


@settings(max_examples=6, deadline=None, database=None, phases=[Phase.generate])
@given(st.lists(st.lists(VALUES, min_size=1, max_size=30), min_size=10, max_size=20))
def test_exact_quantiles_match_numpy(spark, groups):
    by_key = dict(zip([None, *range(len(groups) - 1)], groups, strict=True))
    rows = [
        (key, value) for key, values in by_key.items() for value in [*values, None, NAN]
    ]
    result = exact_quantiles(
        literal_table(spark, rows, "g int, x double"), "x", QUANTILES, ["g"]
    )
    assert result.count() == len(groups)
    for key, n, *quantiles in result.collect():
        assert n == len(by_key[key])
        expected = np.quantile(by_key[key], list(QUANTILES.values()))
        ulp = np.spacing(np.abs(by_key[key]).max())
        np.testing.assert_allclose(quantiles, expected, rtol=1e-9, atol=40 * ulp)


@pytest.fixture
def spiky(table):
    return table(zip([None, 1, 2, 3, 4, 5, 100]), "x int")


@pytest.mark.parametrize("bounded", [False, True])
def test_iqr_flags_and_caps_outliers(spiky, bounded):
    flagged = outliers.flag_iqr(spiky, "x", bounded=bounded)
    assert collect_column(flagged, "is_outlier", "x") == [False] * 6 + [True]
    assert_rows(flagged.select("lower_fence", "upper_fence").distinct(), [(-1.5, 8.5)])
    capped = outliers.cap_outliers(spiky, "x", bounded=bounded)
    assert collect_column(capped, "capped_x", "x") == [None, 1, 2, 3, 4, 5, 8.5]
    assert collect_column(capped, "was_capped", "x") == [False] * 6 + [True]


@pytest.mark.parametrize("bounded", [False, True])
def test_zscore_flags_and_caps_outliers(spiky, bounded):
    flagged = outliers.flag_zscore(spiky, "x", threshold=2, bounded=bounded)
    assert collect_column(flagged, "is_outlier", "x") == [False] * 6 + [True]
    assert collect_column(flagged, "zscore", "x")[-1] == pytest.approx(2.0399, abs=1e-4)
    capped = outliers.cap_outliers(spiky, "x", "zscore", bounded=bounded)
    assert collect_column(capped, "capped_x", "x")[-1] == pytest.approx(78.60466)


@pytest.mark.parametrize("bounded", [False, True])
def test_zero_variance_groups_have_no_outliers(table, bounded):
    df = table(
        [("same", 0.1)] * 7 + [("alone", 5.0), ("unread", NAN)], "g string, x double"
    )
    flagged = outliers.flag_zscore(df, "x", by=["g"], bounded=bounded)
    assert_rows(flagged.select("zscore", "is_outlier"), [(None, False)] * 9)
    assert not any(
        collect_column(
            outliers.cap_outliers(df, "x", "zscore", by=["g"], bounded=bounded),
            "was_capped",
        )
    )


def test_unknown_outlier_method_raises(spiky):
    with pytest.raises(ValueError, match="mad"):
        outliers.cap_outliers(spiky, "x", "mad")


def test_histograms_match_numpy(table):
    groups = {
        "wide": np.random.default_rng(0).normal(size=300),
        "flat": np.full(3, 2.0),
    }
    df = table(
        [(name, x) for name, xs in groups.items() for x in [*xs, NAN]],
        "g string, x double",
    )
    expected = []
    for name, values in groups.items():
        counts, edges = np.histogram(values, 50)
        expected += [
            (name, i, edges[i], edges[i + 1], int(counts[i])) for i in range(50)
        ]
    assert_rows(distributions.histogram(df, "x", ["g"]), expected)


@pytest.mark.parametrize("values", [[5], [1, 100], [-40, *[10, 11, 12] * 5, 90, 95]])
def test_box_plot_and_histogram_of_clipped_values(table, values):
    counts = value_counts(table(zip(values), "x double"), "x")
    clip_limit = np.quantile(values, 0.99)
    clipped = np.clip(values, 0, clip_limit)
    q1, median, q3 = np.quantile(clipped, [0.25, 0.5, 0.75])
    inliers = clipped[
        (clipped >= q1 - 1.5 * (q3 - q1)) & (clipped <= q3 + 1.5 * (q3 - q1))
    ]
    whiskers = inliers.min(), inliers.max()
    outlier_counts = (clipped < whiskers[0]).sum(), (clipped > whiskers[1]).sum()
    expected_summary = (
        len(values),
        clip_limit,
        q1,
        median,
        q3,
        *whiskers,
        *outlier_counts,
    )
    assert_rows(distributions.box_summary(counts), [expected_summary])
    bin_counts = collect_column(distributions.clipped_histogram(counts), "n", "bin")
    assert bin_counts == list(np.histogram(clipped, 50)[0])


def test_correlations_exclude_missing_values_pairwise(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame({"a": rng.normal(size=25_000), "constant": 0.1, "absent": NAN})
    pdf["far"] = 1e7 + pdf["a"] + rng.normal(size=len(pdf))
    pdf["gappy"] = (pdf["a"] ** 3).where(pdf["a"] > 0)
    pdf["flat_where_gappy"] = pdf["a"].clip(upper=0) + 0.3
    result = (
        compute_correlations(spark.createDataFrame(pdf).repartition(2))
        .toArrow()
        .to_pandas()
    )

    expected = pdf.corr()
    not_null = pdf.notna().astype(int)
    matrices = result.pivot(index="column_a", columns="column_b").loc[expected.index]
    np.testing.assert_allclose(
        matrices["correlation"][expected.columns], expected, rtol=1e-7
    )
    np.testing.assert_array_equal(
        matrices["n"][expected.columns], not_null.T @ not_null
    )
