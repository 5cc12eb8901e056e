"""Queries that train and apply models on historical ticks."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickflow.models import anomalies, bad_prints, clusters, next_move
from tickflow.queries import inputs

# Default train/test split: models train on data before this timestamp and score the rest.
HOLDOUT_START = dt.datetime(2025, 3, 24, tzinfo=dt.UTC)


def next_move_regression(
    spark: SparkSession, data_dir: str, holdout_start: dt.datetime = HOLDOUT_START
) -> DataFrame:
    """Fit and evaluate a per-symbol regression of the next return on the moving average spread."""
    return next_move.fit_next_move_regression(
        inputs.raw(spark, data_dir), holdout_start
    )


def bad_print_classifier(
    spark: SparkSession, data_dir: str, holdout_start: dt.datetime = HOLDOUT_START
) -> DataFrame:
    """Train on earlier reviews and predict the bad print probability of each holdout tick."""
    return bad_prints.score_bad_prints(
        inputs.raw(spark, data_dir), inputs.reviews(spark, data_dir), holdout_start
    )


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tick's deviation from its symbol's typical price, volume and timing."""
    return anomalies.compute_anomaly_scores(inputs.raw(spark, data_dir))


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into four clusters by price behaviour."""
    return clusters.cluster_symbols(inputs.raw(spark, data_dir))
