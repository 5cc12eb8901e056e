"""Raw table audits: load history, time travel, data quality and completeness."""

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    when,
)

from tickflow.functions.signals import is_valid_change_percent
from tickflow.functions.utc import MICROS_PER_MINUTE, micros_between, utc_date
from tickflow.plans.scratch import materialize
from tickflow.plans.series import FrameExtent, Series, total
from tickflow.schemas import BUS_POSITION, TICK_COLUMNS

LATENESS_THRESHOLD = 10 * MICROS_PER_MINUTE


def version_at(raw: DataFrame, timestamp: dt.datetime) -> int | None:
    """Return the latest batch ID committed at or before `timestamp`, or None if there is none."""
    return raw.filter(col("loaded_at") <= timestamp).agg(F.max("batch_id")).first()[0]


def ticks_as_of(raw: DataFrame, version: int | None) -> DataFrame:
    """Return the rows loaded up to and including batch `version`, or no rows if it is None."""
    return raw.filter(col("batch_id") <= lit(version).cast("long"))


def ingest_audit(raw: DataFrame) -> DataFrame:
    """Return statistics for each load and the table's cumulative row count after it."""
    loads = raw.groupBy("batch_id").agg(
        F.min("loaded_at").alias("loaded_at"),
        count("*").alias("row_count"),
        count_distinct("symbol").alias("symbols"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    series = Series.of(materialize(loads, "loads"), [], ["batch_id"])
    totals = series.running(FrameExtent.CURRENT, total_rows=total("row_count"))
    return totals.select(*loads.columns, "total_rows")


def raw_quality_report(raw: DataFrame) -> DataFrame:
    """Count violations of each data quality rule per load date. A row may violate several."""
    rules = {
        "no_timestamp": isnull("timestamp"),
        "bad_price": col("price") <= 0,
        "bad_volume": isnull("volume") | (col("volume") < 0),
        "bad_percent": ~is_valid_change_percent("change_percent"),
        "wrong_date": isnotnull("timestamp")
        & ~col("date").eqNullSafe(utc_date("timestamp")),
        "late": micros_between("timestamp", "loaded_at") > LATENESS_THRESHOLD,
    }
    with_load_date = raw.withColumn("load_date", utc_date("loaded_at"))
    violation_counts = with_load_date.groupBy("load_date").agg(
        count("*").alias("row_count"),
        *(count_if(rule).alias(n) for n, rule in rules.items()),
    )
    # Count duplicates as total rows minus first occurrences. Unlike a window function, an
    # aggregation reduces heavily duplicated ticks before the shuffle.
    distinct_counts = (
        with_load_date.groupBy(*TICK_COLUMNS)
        .agg(F.min("load_date").alias("load_date"))
        .groupBy("load_date")
        .agg(count("*").alias("originals"))
    )
    duplicate_count = col("row_count") - coalesce("originals", lit(0))
    return violation_counts.join(distinct_counts, "load_date", "left").select(
        *violation_counts.columns, duplicate_count.alias("repeated")
    )


def reconcile(
    messages: DataFrame, stored: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Report, per bus partition, whether each message was stored or quarantined exactly once."""
    tables = {"messages": messages, "stored": stored, "quarantined": quarantined}
    tagged_offsets = (
        df.select(*BUS_POSITION.names, lit(name).alias("seen_in"))
        for name, df in tables.items()
    )
    count_diff = col("stored") + col("quarantined") - col("messages")
    return (
        reduce(DataFrame.union, tagged_offsets)
        .groupBy(*BUS_POSITION.names)
        .agg(*(count_if(col("seen_in") == name).alias(name) for name in tables))
        .groupBy("bus_partition")
        .agg(
            *(F.sum(name).alias(name) for name in tables),
            count_if(count_diff < 0).alias("lost"),
            count_if(count_diff > 0).alias("repeated"),
        )
    )


def delivery_faults(deliveries: DataFrame) -> DataFrame:
    """Find offset ranges that were never delivered (`missing`) or were duplicated (`repeated`).

    Offsets are consecutive within a bus partition, so a gap is a range of lost messages that must
    be replayed. Gaps before the first or after the last delivered offset cannot be detected.
    """
    offsets = materialize(deliveries.groupBy(*BUS_POSITION.names).count(), "offsets")
    series = Series.of(offsets, ["bus_partition"], ["bus_offset"], behind=1, ahead=1)
    offset = col("bus_offset")
    is_duplicate = col("count") > 1

    def has_adjacent_duplicate(step: int) -> Column:
        neighbour = lead(when(is_duplicate, offset), step).over(series.window)
        return neighbour.eqNullSafe(offset + step)

    flagged = series.annotate(
        before=lag(offset).over(series.window),
        opens=is_duplicate & ~has_adjacent_duplicate(-1),
        closes=is_duplicate & ~has_adjacent_duplicate(1),
    ).select(*BUS_POSITION.names, "before", "opens", "closes")
    boundaries = materialize(
        flagged.filter("opens OR closes OR bus_offset > before + 1"), "edges"
    )
    missing_ranges = boundaries.filter(offset > col("before") + 1).select(
        "bus_partition",
        lit("missing").alias("fault"),
        (col("before") + 1).alias("first_offset"),
        (offset - 1).alias("last_offset"),
    )
    endpoints = Series.of(
        boundaries.filter("opens OR closes"), ["bus_partition"], ["bus_offset"], ahead=1
    )
    range_end = when(col("closes"), offset).otherwise(
        lead(offset).over(endpoints.window)
    )
    duplicate_ranges = endpoints.annotate(last_offset=range_end).filter("opens")
    return missing_ranges.union(
        duplicate_ranges.select("bus_partition", lit("repeated"), offset, "last_offset")
    ).withColumn("messages", col("last_offset") - col("first_offset") + 1)
