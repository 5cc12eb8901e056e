"""Incremental refresh of keyed tables from new loads and retractions, without full rewrites.

Each refresh is a single upsert. Its tag stores two high-water marks: the last `loaded_at` processed,
in microseconds, and the raw table version up to which retractions have been applied. The next
refresh resumes from there. Rows and marks are committed together, so no change is applied twice.
"""

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tickflow.functions.exact import LONG_MAX, from_units
from tickflow.operators.averages import (
    FAST_WINDOW,
    SLOW_WINDOW,
    trailing_means,
    with_averages,
)
from tickflow.operators.restating import (
    find_days_to_restate,
    distinct_symbol_days,
    filter_ticks_by_days,
)
from tickflow.operators.ticks import (
    TICK_ORDER,
    to_dated_price_units,
    filter_timestamped,
)
from tickflow.operators.vwap import (
    DAY_KEYS,
    daily_sums,
    vwap_metrics,
    vwap_merge_aggregates,
)
from tickflow.plans.lookups import lookup_table
from tickflow.plans.scratch import scratch_scope
from tickflow.plans.series import Series
from tickflow.sources.editions import Editions
from tickflow.sources.streamed_versions import resolve_raw_versions
from tickflow.sources.upserts import VERSION_COLUMN, UpsertTable

log = logging.getLogger(__name__)

_AVERAGE_COLUMNS = ("prev_price", f"ma_{FAST_WINDOW}", f"ma_{SLOW_WINDOW}")

# Takes the raw rows to add, the stored table (if any), and the days (if any) that were cleared from
# it for recomputation. Returns all rows for the changed days.
ComputeChangesFn = Callable[[DataFrame, DataFrame | None, DataFrame | None], DataFrame]


def _get_high_water_marks(table: UpsertTable) -> tuple[int | None, int]:
    """Return the last `loaded_at` and the last raw table version applied to `table`."""
    tags = [segment.tag for segment in table.segments() if segment.tag]
    return tuple(map(int, tags[-1].split("."))) if tags else (table.last_load(), -1)


def _refresh(
    spark: SparkSession,
    compute_changes: ComputeChangesFn,
    raw_path: str,
    path: str,
    through: dt.datetime | None,
) -> int:
    if Editions(spark, path).current():
        raise FileExistsError(f"{path} is a table of the daily run; restate it instead")
    versions = resolve_raw_versions(spark, raw_path)
    table = UpsertTable(spark, path, DAY_KEYS)
    raw, (watermark, applied_version) = versions.read(), _get_high_water_marks(table)
    is_processed = (
        lit(False)
        if watermark is None
        else col("loaded_at") <= timestamp_micros(lit(watermark))
    )
    new_ticks = raw.filter(~is_processed)
    if through is not None:
        new_ticks = new_ticks.filter(col("loaded_at") <= through)
    # The high-water mark is an observed load time, not wall-clock time, so no in-flight load is skipped.
    max_loaded_at = new_ticks.agg(F.max(unix_micros("loaded_at"))).first()[0]
    corrected = None if watermark is None else versions.corrected_after(applied_version)
    if max_loaded_at is None and watermark is not None and corrected is None:
        return table.last_load()

    new_watermark = max(0, watermark or 0, max_loaded_at or 0)
    load_id = max(new_watermark, table.next_load())
    tag = f"{new_watermark}.{versions.last_correction}"
    with scratch_scope(spark):
        stored, cleared = None if watermark is None else table.read(), None
        if corrected is not None:
            cleared = lookup_table(
                distinct_symbol_days(filter_timestamped(corrected)), "corrected"
            )
            stored = stored.join(cleared, list(DAY_KEYS), "left_anti")
            ticks_to_reprocess = filter_ticks_by_days(
                raw.filter(is_processed), cleared, versions.is_filed_by_date
            )
            new_ticks = new_ticks.unionByName(ticks_to_reprocess)
        row_count = table.upsert(
            compute_changes(new_ticks, stored, cleared),
            cleared=cleared,
            load=load_id,
            tag=tag,
        )
    log.info("upserted %d rows into %s", row_count, path)
    return load_id


def _last_action_since(version: int | None, column_name: str) -> Column:
    """Return the last action applied to a row after `version`, or "kept" if there was none."""
    is_modified = lit(True) if version is None else col(VERSION_COLUMN) > version
    return when(is_modified, col(column_name)).otherwise("kept").alias(column_name)


def _compute_vwap_changes(
    new: DataFrame, stored: DataFrame | None, cleared: DataFrame | None
) -> DataFrame:
    new_sums = daily_sums(filter_timestamped(new))
    if stored is None:
        return new_sums.withColumn("action", lit("inserted"))
    if cleared is not None:
        stored = stored.unionByName(cleared, allowMissingColumns=True)
    partial_sums = new_sums.withColumn("is_new", lit(True)).unionByName(
        stored.select(*new_sums.columns, lit(False).alias("is_new"))
    )
    action = when(F.min("is_new"), "inserted").when(F.max("is_new"), "updated")
    merged = partial_sums.groupBy(*DAY_KEYS).agg(
        *vwap_merge_aggregates(), action.alias("action")
    )
    return merged.filter(isnotnull("action"))


def refresh_vwap(
    spark: SparkSession, raw_path: str, path: str, through: dt.datetime | None = None
) -> int:
    """Upsert the days affected by loads up to `through` (default: all) and return the new version.

    The table stores exact daily sums, so a late-arriving tick does not require rereading old ticks.
    Only days with retracted ticks are re-aggregated.
    """
    return _refresh(spark, _compute_vwap_changes, raw_path, path, through)


def read_vwap(spark: SparkSession, path: str, since: int | None = None) -> DataFrame:
    """Read the incremental VWAP table; `action` is each day's last change after version `since`."""
    stored = UpsertTable(spark, path, DAY_KEYS).read()
    return stored.select(
        *DAY_KEYS, *vwap_metrics("day_"), _last_action_since(since, "action")
    )


def _compute_average_changes(
    new: DataFrame, stored: DataFrame | None, cleared: DataFrame | None
) -> DataFrame:
    # `sequence` is the tiebreaker: it preserves the order the stored averages assume, new ticks last.
    ticks = to_dated_price_units(new).withColumns(
        {"sequence": lit(LONG_MAX), "rewrite": lit(True)}
    )
    status = lit("new")
    if stored is not None:
        new_days = ticks.select(*DAY_KEYS)
        changed_days = new_days if cleared is None else new_days.union(cleared)
        days = find_days_to_restate(
            new_days.union(stored.select(*DAY_KEYS)), changed_days, SLOW_WINDOW
        )
        days = lookup_table(days, "days")
        # Implied by the join, but only an explicit filter is pushed down to skip older files.
        recent = stored.filter(col("date") >= lit(days.agg(F.min("date")).first()[0]))
        existing_ticks = recent.join(days, list(DAY_KEYS)).select(
            *ticks.columns, struct(*_AVERAGE_COLUMNS).alias("was")
        )
        ticks = ticks.unionByName(existing_ticks, allowMissingColumns=True)
        status = (
            when(isnull("was"), status)
            .when(col("was") == struct(*_AVERAGE_COLUMNS), "kept")
            .otherwise("revised")
        )
    series = Series.of(
        ticks, ["symbol"], [*TICK_ORDER, "sequence"], behind=SLOW_WINDOW - 1
    )
    averaged = with_averages(
        trailing_means(series, (FAST_WINDOW, SLOW_WINDOW), position=series.position)
    )
    return (
        series.owned(averaged)
        .filter("rewrite")
        .select(
            *DAY_KEYS,
            *TICK_ORDER,
            col("position").alias("sequence"),
            *_AVERAGE_COLUMNS,
            status.alias("status"),
        )
    )


def refresh_moving_averages(
    spark: SparkSession, raw_path: str, path: str, through: dt.datetime | None = None
) -> int:
    """Add ticks from loads up to `through` (default: all) and recompute the affected rows.

    Only a symbol's affected days are sorted and written. On days with retractions, the remaining
    ticks are treated as new. Returns the new version.
    """
    return _refresh(spark, _compute_average_changes, raw_path, path, through)


def read_moving_averages(
    spark: SparkSession, path: str, since: int | None = None
) -> DataFrame:
    """Read the incremental averages; `status` is each row's last change after version `since`."""
    stored = UpsertTable(spark, path, DAY_KEYS).read()
    price = from_units("units").alias("price")
    return stored.select(
        "symbol",
        "timestamp",
        price,
        *_AVERAGE_COLUMNS,
        _last_action_since(since, "status"),
    )
