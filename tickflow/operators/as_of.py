"""Point-in-time price lookups using an as-of join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros, when

from tickflow.functions.exact import from_units, percent
from tickflow.operators.ticks import to_price_units, filter_valid_ticks
from tickflow.plans.scratch import materialize
from tickflow.plans.series import FrameExtent, Series, max_aggregate, latest, total


def as_of_join(probes: DataFrame, ticks: DataFrame, time_column: str) -> DataFrame:
    """Match each probe row to its symbol's latest tick at or before `time_column`.

    `ticks` must be in price units. Adds the matched tick's `last_timestamp` and `last_units`, and
    the running count `ticks_so_far`. Uses a union and sort instead of a join, so duplicates on
    either side cause no fan-out.
    """
    keyed_probes = probes.select(
        "symbol", col(time_column).alias("timestamp"), struct("*").alias("probe")
    )
    merged = ticks.unionByName(keyed_probes, allowMissingColumns=True).withColumn(
        "is_probe", col("probe").isNotNull()
    )
    is_tick = ~col("is_probe")
    return (
        Series.of(merged, ["symbol"], ["timestamp", "is_probe", "units"])
        .running(
            FrameExtent.CURRENT,
            last_timestamp=max_aggregate(when(is_tick, col("timestamp"))),
            last_units=latest("units"),
            ticks_so_far=total(is_tick.cast("long")),
        )
        .filter("is_probe")
        .select("probe.*", "last_timestamp", "last_units", "ticks_so_far")
    )


def backfill_price_check(feed: DataFrame, raw: DataFrame) -> DataFrame:
    """Compare each tick of a secondary feed with the stored price as of its timestamp."""
    feed_ticks = to_price_units(filter_valid_ticks(feed), "venue")
    stored_ticks = to_price_units(filter_valid_ticks(raw))
    micros = unix_micros("timestamp")
    start, end = (
        timestamp_micros(lit(bound).cast("long"))
        for bound in feed_ticks.agg(F.min(micros), F.max(micros)).first()
    )
    # Of the ticks stored before the feed starts, only the latest per symbol can match.
    opening_prices = (
        stored_ticks.filter(col("timestamp") < start)
        .groupBy("symbol")
        .agg(F.max(struct("timestamp", "units")).alias("tick"))
        .select("symbol", "tick.*")
    )
    candidates = stored_ticks.filter(col("timestamp").between(start, end)).unionByName(
        materialize(opening_prices, "opening-prices")
    )
    matched_units = col("last_units")
    return as_of_join(feed_ticks, candidates, "timestamp").select(
        "symbol",
        "timestamp",
        "venue",
        from_units("units").alias("price"),
        col("last_timestamp").alias("stored_timestamp"),
        from_units(matched_units).alias("stored_price"),
        percent(col("units") - matched_units, matched_units, 4).alias("diff_pct"),
    )
