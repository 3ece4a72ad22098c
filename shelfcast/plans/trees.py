"""Gradient-boosted tree jobs: a pooled model for all store series and a top-product backtest.

Store series jobs train with the best hyperparameters from `gbt_tune` if `output_dir` contains
them. Jobs that only inspect a model load it from there, training one first if none exists.
"""

from __future__ import annotations

from dataclasses import astuple, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.metrics import mae
from shelfcast.layout import PRODUCT_DEMAND, STORE_SALES
from shelfcast.models.attribution import (
    ERROR_INCREASES,
    explain,
    permutation_importance,
)
from shelfcast.models.boosted import (
    SEARCH_SPACE,
    TREE_SCHEMA,
    TRIAL_SCHEMA,
    BoostedTrees,
)
from shelfcast.models.boosting import TreeSettings
from shelfcast.models.recursive import forecast_recursively
from shelfcast.models.search import select_best_settings
from shelfcast.operators.backtest import BacktestResult, backtest
from shelfcast.operators.evaluation import score
from shelfcast.operators.features import add_features, select_complete_rows
from shelfcast.operators.intervals import add_bands, calibrate_bands
from shelfcast.operators.ranking import top_series
from shelfcast.plans import inputs
from shelfcast.plans.features import model_matrix
from shelfcast.settings import Settings
from shelfcast.sources.storage import materialize
from shelfcast.sources.stored import TableFolder
from shelfcast.sources.tables import literal_table

# Output schemas, used to return an empty result when there is no training data.
SPLIT_METRICS_SCHEMA = (
    "split string, n bigint, baseline_mae double, mae double, rmse double"
)
PREDICTION_SCHEMA = (
    "store bigint, item_nbr bigint, sale_date date, actual bigint, prediction double"
)
IMPORTANCE_SCHEMA = "feature string, importance double, rank int, in_top_20 boolean"
EXPLANATION_SCHEMA = (
    f"{PREDICTION_SCHEMA}, expected double, main_feature string, "
    "contributions array<struct<feature: string, contribution: double>>"
)
PREDICTION_INTERVAL_SCHEMA = f"{PREDICTION_SCHEMA}, prediction_lower double, prediction_upper double, is_covered boolean"
EARLY_STOPPING_SCHEMA = (
    "n_train bigint, n_validation bigint, max_rounds int, rounds_run int, best_round int, "
    "best_rmse double, validation_curve array<double>"
)
FORECAST_SCHEMA = (
    "store bigint, item_nbr bigint, horizon int, date date, forecast double, lag_1 double, "
    "rolling_mean_7 double"
)


def gbt_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train and save the pooled model, and compare it with a lag-7 baseline on each split."""
    matrix = model_matrix(spark, data_dir, settings.features)
    if _has_missing_splits(matrix, "train"):
        return literal_table(spark, [], SPLIT_METRICS_SCHEMA)
    model = _train_and_save(
        _filter_split(matrix, "train"), settings, TableFolder(spark, output_dir)
    )
    baseline = F.col("lag_7") if "lag_7" in matrix.columns else F.lit(None)
    baseline_mae = mae(F.col("sales"), baseline).alias("baseline_mae")
    metrics = score(model.predict(matrix), "sales", by=["split"], extra=[baseline_mae])
    return metrics.select("split", "n", "baseline_mae", "mae", "rmse")


def gbt_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train, save and reload the pooled model, then predict the test set one step ahead."""
    matrix = model_matrix(spark, data_dir, settings.features)
    if _has_missing_splits(matrix, "train"):
        return literal_table(spark, [], PREDICTION_SCHEMA)
    output = TableFolder(spark, output_dir)
    _train_and_save(_filter_split(matrix, "train"), settings, output)
    predictions = BoostedTrees.load(output.table("tree_model")).predict(
        _filter_split(matrix, "test")
    )
    return predictions.select(
        *STORE_SALES.row_key, F.col("sales").alias("actual"), "prediction"
    )


def gbt_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Rank the pooled model's features by gain importance."""
    matrix = model_matrix(spark, data_dir, settings.features)
    if _has_missing_splits(matrix, "train"):
        return literal_table(spark, [], IMPORTANCE_SCHEMA)
    model = build_pooled_model(settings, TableFolder(spark, output_dir))
    model.fit(_filter_split(matrix, "train"), STORE_SALES)
    return model.importance(spark).withColumn("in_top_20", F.col("rank") <= 20)


def gbt_permutation_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Rank features by the increase in validation error when each one is permuted."""
    matrix = model_matrix(spark, data_dir, settings.features)
    if _has_missing_splits(matrix, "train", "validation"):
        return literal_table(spark, [], ERROR_INCREASES)
    model = _load_or_train_model(
        _filter_split(matrix, "train"), settings, TableFolder(spark, output_dir)
    )
    return permutation_importance(
        model, _filter_split(matrix, "validation"), STORE_SALES
    )


def gbt_explanations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return each test prediction's feature contributions and its most influential feature."""
    matrix = model_matrix(spark, data_dir, settings.features)
    if _has_missing_splits(matrix, "train"):
        return literal_table(spark, [], EXPLANATION_SCHEMA)
    model = _load_or_train_model(
        _filter_split(matrix, "train"), settings, TableFolder(spark, output_dir)
    )
    contributions = [
        F.struct(
            F.lit(name).alias("feature"),
            F.col("contributions")[name].alias("contribution"),
        )
        for name in model.features
    ]
    explained = explain(model, _filter_split(matrix, "test")).withColumn(
        "contributions", F.array(*contributions)
    )
    keyed_by_magnitude = F.transform(
        "contributions", lambda x: F.struct(-F.abs(x["contribution"]), x.alias("part"))
    )
    return explained.select(
        *STORE_SALES.row_key,
        F.col("sales").alias("actual"),
        "prediction",
        "expected",
        F.array_min(keyed_by_magnitude)["part"]["feature"].alias("main_feature"),
        "contributions",
    )


def gbt_prediction_bands(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
    coverage: float = 0.8,
) -> DataFrame:
    """Calibrate prediction intervals on validation residuals and check test set coverage."""
    matrix = model_matrix(spark, data_dir, settings.features)
    if _has_missing_splits(matrix, "train", "validation"):
        return literal_table(spark, [], PREDICTION_INTERVAL_SCHEMA)
    output = TableFolder(spark, output_dir)
    model = _load_or_train_model(_filter_split(matrix, "train"), settings, output)
    holdout = model.predict(matrix.filter("split != 'train'")).withColumnRenamed(
        "sales", "actual"
    )
    scored = materialize(
        holdout.select(*STORE_SALES.row_key, "actual", "prediction", "split")
    )
    output.write(
        "tree_bands",
        calibrate_bands(_filter_split(scored, "validation"), "actual", coverage),
    )
    with_intervals = add_bands(
        _filter_split(scored, "test").drop("split"), output.read("tree_bands")
    )
    is_covered = F.col("actual").between(
        F.col("prediction_lower"), F.col("prediction_upper")
    )
    return with_intervals.withColumn("is_covered", is_covered)


def gbt_model_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(trees=TreeSettings(gamma=5.0, min_child_weight=10)),
) -> DataFrame:
    """Train the pooled model with split regularization and export its trees as a table."""
    matrix = model_matrix(spark, data_dir, settings.features)
    if _has_missing_splits(matrix, "train"):
        return literal_table(spark, [], TREE_SCHEMA)
    output = TableFolder(spark, output_dir)
    _train_and_save(_filter_split(matrix, "train"), settings, output)
    return output.read("tree_model")


def gbt_early_stopping(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
    patience: int = 50,
) -> DataFrame:
    """Train with early stopping on validation error and save the model from the best round."""
    matrix = model_matrix(spark, data_dir, settings.features)
    if _has_missing_splits(matrix, "train", "validation"):
        return literal_table(spark, [], EARLY_STOPPING_SCHEMA)
    train = _filter_split(matrix, "train")
    validation = _filter_split(matrix, "validation")
    output = TableFolder(spark, output_dir)
    model = build_pooled_model(settings, output).fit(
        train, STORE_SALES, validation, patience
    )
    model.save(output.table("tree_model"))
    return literal_table(spark, [astuple(model.stopping)], EARLY_STOPPING_SCHEMA)


def gbt_tune(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Tune hyperparameters on the validation set (30 trials by default) and save the best.

    Rerunning with the same `output_dir` and data skips fits that have already completed.
    """
    matrix = model_matrix(spark, data_dir, settings.features)
    if _has_missing_splits(matrix, "train", "validation"):
        return literal_table(spark, [], TRIAL_SCHEMA)
    train = _filter_split(matrix, "train")
    validation = _filter_split(matrix, "validation")
    model = BoostedTrees(settings.features.names, settings.trees)
    trial_counts = settings.tree_trials, settings.tree_trials_per_fit
    output = TableFolder(spark, output_dir)
    trials = model.tune(
        train, validation, STORE_SALES, *trial_counts, output.table("finished_fits")
    )
    tables = {
        "tree_trials": trials,
        "best_tree_settings": select_best_settings(trials, SEARCH_SPACE),
    }
    return output.write_all(tables)["tree_trials"]


def gbt_recursive_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = 30,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train on all complete rows and forecast each store series recursively, one day at a time."""
    history = inputs.read_store_sales(spark, data_dir)
    output = TableFolder(spark, output_dir)
    forecasts = recursive_forecast(
        history, build_store_features(history, settings), horizon, settings, output
    )
    feature_cols = [
        name for name in ("lag_1", "rolling_mean_7") if name in forecasts.columns
    ]
    return forecasts.select(
        *STORE_SALES.keys, "horizon", "date", "forecast", *feature_cols
    )


def build_store_features(history: DataFrame, settings: Settings) -> DataFrame:
    """Build features from daily store sales and keep only complete rows."""
    features = materialize(add_features(history, STORE_SALES, settings.features))
    return select_complete_rows(features, STORE_SALES, settings.features.names)


def recursive_forecast(
    history: DataFrame,
    matrix: DataFrame,
    horizon: int,
    settings: Settings,
    output: TableFolder,
) -> DataFrame:
    """Train a pooled model on `matrix` and forecast recursively from `history`.

    `matrix` is the output of `build_store_features` for `history`. If it is empty, so is the result.
    """
    if matrix.isEmpty():
        return literal_table(history.sparkSession, [], FORECAST_SCHEMA)
    model = build_pooled_model(settings, output).fit(matrix, STORE_SALES)
    return forecast_recursively(model, history, STORE_SALES, horizon, settings.features)


def build_pooled_model(settings: Settings, output: TableFolder) -> BoostedTrees:
    """Build an untrained model, overriding `settings` with any tuning result saved in `output`."""
    params_table = output.table("best_tree_settings")
    best_params = params_table.read().first().asDict() if params_table.exists() else {}
    return BoostedTrees(settings.features.names, replace(settings.trees, **best_params))


def build_product_features(daily: DataFrame, settings: Settings) -> DataFrame:
    """Build features from daily product demand and keep only complete rows."""
    demand = daily.select(*PRODUCT_DEMAND.columns)
    features = materialize(add_features(demand, PRODUCT_DEMAND, settings.features))
    return select_complete_rows(features, PRODUCT_DEMAND, settings.features.names)


def backtest_product_trees(
    rows: DataFrame, settings: Settings, output: TableFolder
) -> BacktestResult:
    """Backtest boosted trees on the output of `build_product_features` for one product.

    Writes the predictions and the feature importance of the last fitted model.
    """
    model = BoostedTrees(settings.features.names, settings.trees)
    split = settings.tree_folds.split(rows, PRODUCT_DEMAND)
    result = backtest(split, PRODUCT_DEMAND, model).stored(output)
    empty_importance = literal_table(output.spark, [], IMPORTANCE_SCHEMA).drop(
        "in_top_20"
    )
    importance = model.importance(output.spark) if model.is_fitted else empty_importance
    output.write("feature_importance", importance)
    return result


def gbt_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Backtest boosted trees on the best-selling product; write metrics and feature importance."""
    output = TableFolder(spark, output_dir)
    top_product = top_series(inputs.daily(spark, data_dir), PRODUCT_DEMAND, 1)
    result = backtest_product_trees(
        build_product_features(top_product, settings), settings, output
    )
    output.write_all(
        {"product_metrics": result.by_series(), "failed_folds": result.failures}
    )
    return result.predictions


def _filter_split(matrix: DataFrame, split: str) -> DataFrame:
    return matrix.filter(F.col("split") == split)


def _has_missing_splits(matrix: DataFrame, *splits: str) -> bool:
    return not set(splits) <= set(matrix.agg(F.collect_set("split")).first()[0])


def _train_and_save(
    train: DataFrame, settings: Settings, output: TableFolder
) -> BoostedTrees:
    model = build_pooled_model(settings, output).fit(train, STORE_SALES)
    model.save(output.table("tree_model"))
    return model


def _load_or_train_model(
    train: DataFrame, settings: Settings, output: TableFolder
) -> BoostedTrees:
    table = output.table("tree_model")
    return (
        BoostedTrees.load(table)
        if table.exists()
        else _train_and_save(train, settings, output)
    )
