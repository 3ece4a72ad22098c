"""Feature engineering jobs for product and store series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.layout import PRODUCT_DEMAND, STORE_SALES
from shelfcast.operators import features
from shelfcast.operators.correlation import compute_correlations
from shelfcast.operators.features import FeatureSpec
from shelfcast.operators.frames import repartition_for_compute
from shelfcast.plans import inputs
from shelfcast.settings import Settings
from shelfcast.sources.storage import materialize
from shelfcast.sources.stored import TableFolder


def all_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: FeatureSpec = FeatureSpec(),
) -> DataFrame:
    """Write daily product demand with calendar, lag, rolling and EMA features."""
    features_df = features.add_features(
        inputs.daily(spark, data_dir), PRODUCT_DEMAND, spec
    )
    return TableFolder(spark, output_dir).write("features", features_df)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten calendar features for each row of daily store sales."""
    keys_df = inputs.read_store_sales(spark, data_dir).select(*STORE_SALES.row_key)
    return features.add_calendar(keys_df, STORE_SALES.date)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lags of 1, 7, 14, 28 and 56 observations to daily store sales."""
    return features.add_lags(inputs.read_store_sales(spark, data_dir), STORE_SALES)


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add five rolling statistics of store sales over the prior 7, 14, 28 and 56 observations."""
    sales_df = repartition_for_compute(
        inputs.read_store_sales(spark, data_dir), STORE_SALES.keys
    )
    return features.add_rolling(sales_df, STORE_SALES)


def ema_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add exponential moving averages of prior store sales with spans 7, 14 and 28."""
    sales_df = repartition_for_compute(
        inputs.read_store_sales(spark, data_dir), STORE_SALES.keys
    )
    return features.add_emas(sales_df, STORE_SALES)


def model_matrix(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Build the feature matrix for training and evaluating tree models on store sales.

    Keeps only complete rows and splits them by date into train, validation and test sets.
    """
    features_df = features.add_features(
        inputs.read_store_sales(spark, data_dir), STORE_SALES, spec
    )
    # Drop incomplete rows before materializing, so later steps read only the columns they need.
    complete_df = materialize(
        features.select_complete_rows(features_df, STORE_SALES, spec.names)
    )
    matrix = features.add_time_split(complete_df, STORE_SALES.date)
    return matrix.select(*STORE_SALES.row_key, "split", STORE_SALES.target, *spec.names)


def min_history(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Report whether each product has enough history to train the seasonal and tree models."""

    def history_status(count_col: str) -> Column:
        return F.when(F.col(count_col) >= settings.min_history, "ok").otherwise(
            "too_short"
        )

    n_complete = F.greatest(F.count("*") - settings.features.warmup, F.lit(0))
    by_product = inputs.daily(spark, data_dir).groupBy("stockcode")
    return by_product.agg(
        F.count("*").alias("n_rows"), n_complete.alias("n_complete")
    ).withColumns(
        {
            "seasonal_status": history_status("n_rows"),
            "tree_status": history_status("n_complete"),
            "tree_folds": F.size(settings.tree_folds.folds_of(F.col("n_complete"))),
        }
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the first 30 numeric columns of the product features."""
    # Skip the EMA features, since they fall outside the first 30 columns.
    spec = FeatureSpec(ema_spans=())
    return compute_correlations(
        features.add_features(inputs.daily(spark, data_dir), PRODUCT_DEMAND, spec)
    )
