"""Features computed in a single batched pass match those from the individual operators."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import features
from shelfcast.operators.features import FeatureSpec
from tests.support import (
    NAN,
    SERIES_LAYOUT,
    assert_same_table,
    day,
    get_executed_plan,
    make_series_df,
)


@pytest.fixture
def history(spark):
    """Series with missing values, split across many Arrow batches shorter than a window."""
    session = spark.newSession()
    rng = np.random.default_rng(0)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    values = np.where(rng.random(200) < 0.2, NAN, rng.normal(50, 30, 200))
    values[:2] = values[70:130] = NAN
    return make_series_df(
        session, a=values, **{f"short{n}": range(n, 0, -1) for n in range(1, 12)}
    )


@pytest.mark.parametrize("kind", ["bigint", "double"])
def test_batched_features_match_window_functions_without_collect_list(history, kind):
    input_df = history.withColumn("y", F.nanvl("y", F.lit(None)).cast(kind))
    actual_df = features.add_features(
        input_df, SERIES_LAYOUT, FeatureSpec(calendar=False)
    )
    lagged_df = features.add_lags(
        features.add_emas(input_df, SERIES_LAYOUT), SERIES_LAYOUT
    )
    expected_df = features.add_rolling(lagged_df, SERIES_LAYOUT).select(
        *actual_df.columns
    )
    actual, expected = (
        df.orderBy("sku", "date").toArrow() for df in (actual_df, expected_df)
    )
    assert_same_table(actual, expected)
    assert all(
        actual[name] == expected[name]
        for name in actual_df.columns
        if "rolling" in name
    )
    assert "collect_list" not in get_executed_plan(actual_df)


def test_rows_excluded_by_since_still_contribute_to_features(history):
    actual_df = features.add_features(
        history, SERIES_LAYOUT, since=F.col("date") == day(150)
    )
    full_df = features.add_features(history, SERIES_LAYOUT)
    assert_same_table(actual_df, full_df.filter(F.col("date") >= day(150)))
