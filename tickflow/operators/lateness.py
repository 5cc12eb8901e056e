"""Ingestion latency of the raw table and late data dropped by streaming watermarks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    percentile_approx,
    when,
)

from tickflow.functions.exact import percent
from tickflow.functions.utc import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    micros_between,
    period_start,
    add_micros,
    utc_date,
)
from tickflow.operators.bars import BAR_LENGTH
from tickflow.operators.spikes import PERCENTILE_ACCURACY
from tickflow.operators.ticks import filter_timestamped
from tickflow.plans.scratch import materialize
from tickflow.plans.series import FrameExtent, Series, max_aggregate

LATENCY_GOAL_SECONDS = 30
WATERMARK_MINUTES = (1, 5, 10, 30, 60)


def ingest_latency(raw: DataFrame) -> DataFrame:
    """Estimate poll-to-commit latency percentiles in seconds, per load date and overall."""
    percentiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    latency = col("latency")
    return (
        filter_timestamped(raw)
        .select(
            utc_date("loaded_at").alias("load_date"),
            (micros_between("timestamp", "loaded_at") / MICROS_PER_SECOND).alias(
                "latency"
            ),
        )
        .rollup("load_date")
        .agg(
            count("*").alias("row_count"),
            count_if(latency <= LATENCY_GOAL_SECONDS).alias(
                f"within_{LATENCY_GOAL_SECONDS}s"
            ),
            percentile_approx(
                latency, list(percentiles.values()), PERCENTILE_ACCURACY
            ).alias("at"),
        )
        .select(
            coalesce(col("load_date").cast("string"), lit("all")).alias("scope"),
            "row_count",
            f"within_{LATENCY_GOAL_SECONDS}s",
            *(col("at")[i].alias(name) for i, name in enumerate(percentiles)),
        )
    )


def watermark_loss(
    raw: DataFrame, delays: Sequence[int] = WATERMARK_MINUTES
) -> DataFrame:
    """Count the ticks that streaming bars would drop, per load date and watermark delay in minutes.

    A tick is dropped if an earlier batch contained a tick at least that delay past the end of its
    bar. A longer delay drops fewer ticks but increases the latency of every bar.
    """
    bar_end = add_micros(period_start("timestamp", BAR_LENGTH), BAR_LENGTH).alias(
        "bar_end"
    )
    batch_bars = materialize(
        filter_timestamped(raw)
        .groupBy("batch_id", utc_date("loaded_at").alias("load_date"), bar_end)
        .agg(count("*").alias("ticks"), F.max("timestamp").alias("newest")),
        "load-bars",
    )
    batch_max_times = batch_bars.groupBy("batch_id").agg(
        F.max("newest").alias("newest")
    )
    batches = Series.of(batch_max_times, [], ["batch_id"])
    prior_max_times = batches.running(
        FrameExtent.PRECEDING, seen=max_aggregate("newest")
    ).select("batch_id", "seen")
    is_late = (
        micros_between("bar_end", "seen")
        >= col("delay_minutes").cast("long") * MICROS_PER_MINUTE
    )
    return (
        batch_bars.join(prior_max_times, "batch_id")
        .withColumn("delay_minutes", explode(lit(list(delays))))
        .groupBy("load_date", "delay_minutes")
        .agg(
            F.sum("ticks").alias("tick_count"),
            F.sum(when(is_late, col("ticks")).otherwise(0)).alias("missed"),
        )
        .withColumn("missed_pct", percent(col("missed"), col("tick_count"), 2))
    )
