"""Moving average, crossover and co-movement queries."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickflow import schemas
from tickflow.jobs import incremental, rebuild
from tickflow.operators import averages, comovement, crossovers
from tickflow.plans.scratch import scratch_path
from tickflow.queries import inputs
from tickflow.sources.tables import read_table


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table of 3-tick and 7-tick moving averages."""
    path = scratch_path(spark, "moving-avg")
    rebuild.rebuild_moving_averages(spark, inputs.raw_path(data_dir), path)
    return read_table(spark, path, schemas.MOVING_AVG)


def incremental_moving_averages(
    spark: SparkSession, data_dir: str, built_at: dt.datetime = inputs.CUTOFF
) -> DataFrame:
    """Build the averages as of `built_at`, then apply later loads and recompute affected rows."""
    path = scratch_path(spark, "moving-avg")
    version = incremental.refresh_moving_averages(
        spark, inputs.raw_path(data_dir), path, built_at
    )
    incremental.refresh_moving_averages(spark, inputs.raw_path(data_dir), path)
    return incremental.read_moving_averages(spark, path, since=version)


def time_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 3-minute and 7-minute average price for each tick."""
    return averages.time_moving_averages(inputs.raw(spark, data_dir))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fast and slow exponential moving averages for each tick."""
    return averages.exponential_averages(inputs.raw(spark, data_dir))


def trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each symbol bullish, bearish or neutral from the means of its two moving averages."""
    return averages.trend_summary(averages.moving_averages(inputs.raw(spark, data_dir)))


def ma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return BUY signals for golden crosses and SELL signals for death crosses."""
    return crossovers.ma_crossovers(inputs.raw(spark, data_dir))


def crossover_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return from each golden cross to the next death cross."""
    return crossovers.crossover_returns(inputs.raw(spark, data_dir))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of five-minute returns for each pair of symbols."""
    return comovement.return_correlations(inputs.raw(spark, data_dir))


def comoving_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group co-moving symbols into connected components."""
    return comovement.comoving_groups(inputs.raw(spark, data_dir))
