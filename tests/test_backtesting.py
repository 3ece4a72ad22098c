from functools import partial

import pytest
from pyspark.sql import functions as F

from shelfcast.models.custom import SeriesForecaster, TabularForecaster
from shelfcast.operators import folds
from shelfcast.operators.backtest import backtest
from shelfcast.operators.features import add_lags
from shelfcast.operators.folds import WalkForward
from shelfcast.plans.validation import GroupMeanModel, SimpleLinearModel, previous_value
from tests.support import (
    SERIES_LAYOUT,
    assert_rows,
    assert_same_table,
    collect_column,
    day,
    get_executed_plan,
    make_series_df,
)

TWO_FOLDS = WalkForward(n_folds=2, initial=4, horizon=3, step=2)


def test_folds_are_truncated_or_skipped_for_short_series(spark):
    df = make_series_df(spark, full=range(500), short=range(105), absent=range(100))
    split_df = WalkForward(3, 100, 20, 30).split(df, SERIES_LAYOUT)
    full_folds = [
        (
            "full",
            fold,
            day(0),
            day(cutoff - 1),
            day(cutoff),
            day(cutoff + 19),
            cutoff,
            20,
        )
        for fold, cutoff in enumerate([100, 130, 160])
    ]
    short_fold = ("short", 0, day(0), day(99), day(100), day(104), 100, 5)
    assert_rows(folds.fold_bounds(split_df, ["sku"], "date"), [*full_folds, short_fold])


@pytest.mark.parametrize(
    ("limits", "kept"),
    [
        ({}, [0, 1]),
        ({"min_test": 3}, [0]),
        ({"min_train": 5}, [1]),
        ({"min_history": 9}, []),
    ],
)
def test_drops_folds_below_minimum_sizes(spark, limits, kept):
    split_df = WalkForward(2, 4, 3, 2, **limits).split(
        make_series_df(spark, a=range(8)), SERIES_LAYOUT
    )
    assert collect_column(split_df.select("fold").distinct(), "fold") == kept


def test_sizes_must_be_positive():
    with pytest.raises(ValueError, match="n_folds"):
        WalkForward(n_folds=0)


def test_split_shared_uses_distinct_dates_across_all_series(spark):
    df = make_series_df(spark, a={0: 1, 10: 1, 40: 1}, b={10: 1, 20: 1, 30: 1})
    split_df = WalkForward(1, 3, 5, 1).split_shared(df, "date")
    bounds = folds.fold_bounds(split_df, [], "date", list_dates=True).first()
    assert (bounds.train_dates, bounds.n_train) == ([day(0), day(10), day(20)], 3)
    assert bounds.test_dates == [day(30), day(40)]
    assert_rows(
        folds.summarize_splits(split_df, SERIES_LAYOUT),
        [
            (0, "train", "Fold 1", 0, 3, day(0), day(20), 4, 2),
            (0, "test", "Fold 1", 3, 2, day(30), day(40), 2, 2),
        ],
    )


def test_holdout_split_reserves_last_20_percent(spark):
    split_df = folds.hold_out(make_series_df(spark, a=range(11), b=[1]), SERIES_LAYOUT)
    assert collect_column(split_df, "is_train", "date") == [True] * 8 + [False] * 3


def test_spark_and_pandas_feature_steps_transform_train_and_test_separately(spark):
    def spark_step(df, layout, is_train):
        return add_lags(df, layout, [1]).withColumn("told", F.lit(is_train))

    def pandas_step(pdf, is_train):
        return pdf.assign(lag_1=pdf["y"].shift(), told=is_train)

    split_df = TWO_FOLDS.split(
        make_series_df(spark, a=range(8), b=range(5)), SERIES_LAYOUT
    )
    transformed_df = folds.transform_sides(split_df, SERIES_LAYOUT, spark_step)
    lags = collect_column(
        transformed_df.where("sku = 'a' AND fold = 0"), "lag_1", "date"
    )
    assert lags == [None, 0, 1, 2, None, 4, 5]
    assert transformed_df.where("told != is_train").isEmpty()
    added_schema = "lag_1 double, told boolean"
    assert_same_table(
        folds.apply_per_split(split_df, SERIES_LAYOUT, pandas_step, added_schema),
        transformed_df,
    )


def test_each_fold_gets_new_model_and_failures_are_isolated(spark):
    class LastValueModel:
        def __init__(self, markup):
            self.level = markup

        def fit(self, dates, values):
            if values.iloc[-1] < 0:
                raise ArithmeticError("negative sales")
            self.level += values.iloc[-1]

        def predict(self, dates):
            return self.level + dates.dt.day / 100

    df = make_series_df(spark, a=range(7), b=[0, 0, 0, -1, 0, 2, 0])
    model = SeriesForecaster(LastValueModel, {"markup": 10})
    result = backtest(TWO_FOLDS.split(df, SERIES_LAYOUT), SERIES_LAYOUT, model)
    predictions = collect_column(
        result.predictions, "prediction", "sku", "fold", "date"
    )
    assert predictions == pytest.approx([13.05, 13.06, 13.07, 15.07, 12.07])
    assert_rows(result.failures, [("b", 0, "ArithmeticError: negative sales")])


def test_tabular_predictions_align_with_input_rows(spark):
    kind_col = F.lit(["x", "y", None, "x", None, "y", "new"])[F.dayofmonth("date") - 1]
    df = make_series_df(spark, a=[1, 5, 100, 3, 0, 7, 0]).withColumn("kind", kind_col)
    model = TabularForecaster(GroupMeanModel, ["kind"], {"feature": "kind"})
    result = backtest(
        WalkForward(1, 4, 3, 1).split(df, SERIES_LAYOUT), SERIES_LAYOUT, model
    )
    assert collect_column(result.predictions, "prediction", "date") == [None, 5, None]
    assert_rows(result.by_fold().select("n", "mae"), [(1, 2.0)])


def test_backtest_applies_feature_step_without_leakage_across_cutoff(spark):
    def run_backtest(values):
        split_df = WalkForward(1, 4, 3).split(
            make_series_df(spark, a=values), SERIES_LAYOUT
        )
        step = partial(folds.transform_sides, step=previous_value)
        result = backtest(
            split_df,
            SERIES_LAYOUT,
            TabularForecaster(SimpleLinearModel, ["lag_1"]),
            step,
        )
        return result.outcome.select("date", "lag_1", "prediction")

    expected = [(day(4), None, None), (day(5), 100.0, 200.0), (day(6), 7.0, 14.0)]
    assert_rows(run_backtest([1, 2, 4, 8, 100, 7, 50]), expected)
    assert_rows(run_backtest([3, 6, 12, 24, 100, 7, -9]), expected)


def test_apply_per_split_groups_by_series_and_preserves_dtypes_per_split(spark):
    df = make_series_df(spark, a=[1, 2, None, 4], b=[1, 2, 3, 4])
    df = df.withColumn("y", df["y"].cast("long") + 2**60)
    split_df = folds.WalkForward(1, 2, 2, 2).split(df, SERIES_LAYOUT)
    result_df = folds.apply_per_split(
        split_df,
        SERIES_LAYOUT,
        lambda pdf, _: pdf.assign(first=str(pdf["y"][0])),
        "first string",
    )
    expected = [(sku, True, str(2**60 + 1)) for sku in "ab"]
    expected += [("a", False, "nan"), ("b", False, str(2**60 + 3))]
    assert_rows(result_df.select("sku", "is_train", "first"), 2 * expected)
    grouping_keys = (
        get_executed_plan(result_df)
        .partition("FlatMapGroupsInPandas [")[2]
        .partition("]")[0]
    )
    assert "sku" in grouping_keys and "fold" not in grouping_keys
