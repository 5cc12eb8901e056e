"""Price spike detection and analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from tickflow import schemas
from tickflow.jobs import rebuild
from tickflow.operators import spikes
from tickflow.operators.ticks import filter_valid_ticks
from tickflow.plans.scratch import scratch_path
from tickflow.queries import inputs
from tickflow.sources.tables import read_table


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table that classifies each tick by its deviation from the 5-tick average."""
    path = scratch_path(spark, "price-spikes")
    rebuild.rebuild_spikes(spark, inputs.raw_path(data_dir), path)
    return read_table(spark, path, schemas.PRICE_SPIKES)


def spike_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's ticks by severity."""
    return spikes.spike_summary(spikes.detect_spikes(inputs.raw(spark, data_dir)))


def most_volatile(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the `top_n` symbols ranked by spike counts, highest severity first."""
    return spikes.most_volatile(
        spikes.detect_spikes(inputs.raw(spark, data_dir)), top_n
    )


def spike_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of active symbols that spike in each five-minute window."""
    return spikes.spike_breadth(
        spikes.detect_spikes(filter_valid_ticks(inputs.raw(spark, data_dir)))
    )


def approx_spike_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate upper percentiles of deviation for each symbol."""
    return spikes.spike_thresholds(
        spikes.detect_spikes(filter_valid_ticks(inputs.raw(spark, data_dir)))
    )


def spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive spikes into episodes."""
    return spikes.spike_episodes(inputs.raw(spark, data_dir))


def spike_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price change over the five minutes after each spike."""
    return spikes.spike_follow_through(inputs.raw(spark, data_dir))


def robust_spike_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier price moves using each symbol's median absolute deviation (MAD)."""
    return spikes.robust_spike_scores(inputs.raw(spark, data_dir))
