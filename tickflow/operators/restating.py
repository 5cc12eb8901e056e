"""Helpers to find the symbol-days affected by changed ticks and select their rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    desc,
    isnull,
    lit,
    some,
    when,
)

from tickflow.functions.utc import utc_date
from tickflow.operators.ticks import filter_by_dates
from tickflow.operators.vwap import DAY_KEYS
from tickflow.plans.lookups import join_null_safe


def with_date(ticks: DataFrame) -> DataFrame:
    """Add a `date` column with the UTC date of each timestamp."""
    return ticks.withColumn("date", utc_date("timestamp"))


def distinct_symbol_days(ticks: DataFrame) -> DataFrame:
    """Return the distinct (date, symbol) pairs. Ticks without a timestamp get a null date."""
    return with_date(ticks).select(*DAY_KEYS).distinct()


def filter_ticks_by_days(
    ticks: DataFrame, days: DataFrame, partitioned_by_date: bool = False
) -> DataFrame:
    """Return the ticks matching the materialized `days`, with a `date` column added.

    The scan skips row groups outside the time range. If the ticks are `partitioned_by_date`,
    partitions for other dates are pruned as well.
    """
    dates, has_null_date = days.agg(collect_set("date"), some(isnull("date"))).first()
    if partitioned_by_date:
        ticks = ticks.filter(col("date").isin(dates) | isnull("date"))
    candidates = filter_by_dates(ticks, dates)
    if has_null_date:
        candidates = candidates.union(ticks.filter(isnull("timestamp")))
    return join_null_safe(
        with_date(candidates), days.select(*DAY_KEYS), DAY_KEYS, "left_semi"
    )


def find_days_to_restate(
    df: DataFrame, changed_days: DataFrame, window_size: int
) -> DataFrame:
    """Find the days needed to recompute `window_size`-tick windows; `rewrite` flags those to update.

    Inserting or deleting a tick on one of the `changed_days` affects the windows of the following
    ticks, which also depend on preceding ticks. Either may fall on other days. Daily row counts
    over all of `df` identify those days without sorting the ticks.
    """
    daily_counts = (
        df.select(*DAY_KEYS, lit(False).alias("touched"))
        .union(changed_days.select(*DAY_KEYS, lit(True)))
        .groupBy(*DAY_KEYS)
        .agg(
            count_if(~col("touched")).alias("ticks"), F.max("touched").alias("touched")
        )
    )
    # Each window partition has one row per day, so its size does not depend on the tick count.
    ascending_window = Window.partitionBy("symbol").orderBy("date")
    descending_window = Window.partitionBy("symbol").orderBy(desc("date"))
    is_changed = col("touched")
    end_offset = col("end")
    start_offset = end_offset - col("ticks")
    ticks_since_change = start_offset - F.max(when(is_changed, end_offset)).over(
        ascending_window
    )
    ticks_until_change = (
        F.min(when(is_changed, start_offset)).over(descending_window) - end_offset
    )
    return (
        daily_counts.withColumn("end", F.sum("ticks").over(ascending_window))
        .withColumns(
            {
                "rewrite": ticks_since_change < window_size - 1,
                "precedes": ticks_until_change < window_size - 1,
            }
        )
        .filter(col("rewrite") | col("precedes"))
        .select(*DAY_KEYS, "rewrite")
    )
