"""Select ticks to backfill into or delete from the raw table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, isnull, lit, when

from tickflow.functions.utc import period_start, utc_date
from tickflow.operators.bars import BAR_LENGTH
from tickflow.operators.ticks import filter_by_dates, filter_valid_ticks
from tickflow.schemas import TICK_COLUMNS

VENUE, TEXT = "venue", "text"
TICK_KEY = ["symbol", "timestamp"]


def window_start() -> Column:
    return period_start("timestamp", BAR_LENGTH).alias("window_start")


def backfill_outages(
    raw: DataFrame, venue_ticks: DataFrame, text_ticks: DataFrame
) -> DataFrame:
    """Return backfill ticks, tagged with `source`, for each symbol's empty five-minute windows.

    The secondary feed takes priority; the text export fills only windows that feed also lacks.
    Ticks are deduplicated on symbol, timestamp, price and volume.
    """
    candidates = (
        filter_valid_ticks(venue_ticks)
        .select(*TICK_COLUMNS, lit(VENUE).alias("source"))
        .union(text_ticks.select(*TICK_COLUMNS, lit(TEXT)))
    )
    dates = candidates.agg(collect_set(utc_date("timestamp"))).first()[0]
    # Pick the highest-priority source per window. Stored rows (null source) outrank both others.
    source_rank = when(isnull("source"), 0).when(col("source") == VENUE, 1).otherwise(2)
    preferred_sources = (
        filter_by_dates(raw, dates)
        .select(*TICK_KEY, lit(None).cast("string").alias("source"))
        .union(candidates.select(*TICK_KEY, "source"))
        .groupBy("symbol", window_start())
        .agg(F.min(source_rank).alias("rank"))
        .filter(col("rank") > 0)
    )
    return (
        candidates.groupBy(*TICK_KEY, "price", "volume", "source")
        .agg(F.min("change_percent").alias("change_percent"))
        .select("*", window_start(), source_rank.alias("rank"))
        .join(preferred_sources, ["symbol", "window_start", "rank"], "left_semi")
        .select(*TICK_COLUMNS, "source")
    )


def condemned(reviews: DataFrame) -> DataFrame:
    """Return the (symbol, timestamp) keys with more bad reviews than good, with both counts."""
    return (
        reviews.dropna(subset=TICK_KEY)
        .groupBy(*TICK_KEY)
        .agg(
            count_if("is_bad").alias("bad_verdicts"),
            count_if(~col("is_bad")).alias("good_verdicts"),
        )
        .filter(col("bad_verdicts") > col("good_verdicts"))
    )
