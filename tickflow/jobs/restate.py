"""Jobs that update the daily run's tables between runs by restating only what changed.

Each table records the raw table version it was built from. These jobs find the rows appended or
retracted since that version and recompute the affected days from their ticks. They therefore need
only paths, are idempotent, and are safe to rerun after an interruption. If the changes cannot be
determined, e.g. because a table does not exist yet, they fall back to a full rebuild.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickflow import schemas
from tickflow.jobs import rebuild
from tickflow.operators.averages import SLOW_WINDOW
from tickflow.operators.dashboard import rolling_metrics
from tickflow.operators.restating import (
    with_date,
    find_days_to_restate,
    distinct_symbol_days,
    filter_ticks_by_days,
)
from tickflow.operators.spikes import ROLLING_TICKS
from tickflow.operators.vwap import DAY_KEYS, daily_vwap
from tickflow.plans.lookups import join_null_safe, lookup_table
from tickflow.plans.scratch import materialize, scratch_scope
from tickflow.sources import partitioned
from tickflow.sources.editions import Editions
from tickflow.sources.streamed_versions import RawSource, Versions, resolve_raw_versions
from tickflow.sources.tables import overwrite_table, read_table, require_disjoint_paths

log = logging.getLogger(__name__)


def _find_changed_days(raw: Versions, source: str | None) -> DataFrame | None:
    changes = raw.changes_since(source)
    return (
        None
        if changes is None
        else lookup_table(distinct_symbol_days(changes), "changed-days")
    )


def _read_ticks_for_days(raw: Versions, days: DataFrame) -> DataFrame:
    return filter_ticks_by_days(raw.read(), days, raw.is_filed_by_date)


def _replace_days(
    existing: DataFrame, restated: DataFrame, days: DataFrame, schema: StructType
) -> DataFrame:
    """Return `existing` with its rows for `days` replaced by `restated`."""
    unchanged = join_null_safe(existing, days, DAY_KEYS, "left_anti")
    return unchanged.select(*schema.names).union(restated.select(*schema.names))


def restate_vwap(
    spark: SparkSession, raw: RawSource, path: str, now: datetime | None = None
) -> float:
    """Update the daily VWAP table and return the fraction of its days that changed.

    Only ticks for the changed days are read.
    """
    raw = resolve_raw_versions(spark, raw)
    source = Editions(spark, path).source()
    if raw.is_at(source):
        return 0.0
    with scratch_scope(spark):
        days = _find_changed_days(raw, source)
        if days is None:
            rebuild.rebuild_vwap(spark, raw, path, now=now)
            return 1.0
        if not (changed_count := days.count()):
            Editions(spark, path).confirm(raw.mark(), now)
            return 0.0
        existing = read_table(spark, path, schemas.VWAP)
        restated = daily_vwap(_read_ticks_for_days(raw, days))
        total_count = overwrite_table(
            _replace_days(existing, restated, days, schemas.VWAP), path, raw.mark(), now
        )
    log.info("restated %d days of %s up to %s", changed_count, path, raw.mark())
    return changed_count / max(changed_count, total_count)


def restate_rolling_tables(
    spark: SparkSession,
    raw: RawSource,
    averages_path: str,
    spikes_path: str,
    now: datetime | None = None,
) -> None:
    """Update the moving-average and price spike tables.

    Only days within one window frame of a change are shuffled and sorted. All other rows are
    copied to the new snapshots unchanged.
    """
    raw = resolve_raw_versions(spark, raw)
    schemas_by_path = {
        averages_path: schemas.MOVING_AVG,
        spikes_path: schemas.PRICE_SPIKES,
    }
    sources = {Editions(spark, path).source() for path in schemas_by_path}
    source = sources.pop() if len(sources) == 1 else None
    if raw.is_at(source):
        return
    with scratch_scope(spark):
        changed_days = _find_changed_days(raw, source)
        if changed_days is None:
            rebuild.rebuild_rolling_tables(spark, raw, *schemas_by_path, now=now)
        elif changed_days.isEmpty():
            for path in schemas_by_path:
                Editions(spark, path).confirm(raw.mark(), now)
        else:
            days_to_read = find_days_to_restate(
                with_date(raw.read()), changed_days, max(SLOW_WINDOW, ROLLING_TICKS)
            )
            days_to_read = lookup_table(days_to_read, "needed-days")
            days_to_rewrite = days_to_read.filter("rewrite")
            metrics = with_date(
                rolling_metrics(_read_ticks_for_days(raw, days_to_read))
            )
            restated = join_null_safe(metrics, days_to_rewrite, DAY_KEYS, "left_semi")
            restated = materialize(
                restated.select(*rebuild.ROLLING_COLUMNS), "restated"
            )
            for path, schema in schemas_by_path.items():
                existing = with_date(read_table(spark, path, schema))
                overwrite_table(
                    _replace_days(existing, restated, days_to_rewrite, schema),
                    path,
                    raw.mark(),
                    now,
                )
                log.info("restated %s up to %s", path, raw.mark())


def refresh_partitioned(spark: SparkSession, raw_path: str, path: str) -> None:
    """Update the copy partitioned by date and symbol, overwriting only the changed partitions.

    Existing rows are reread from the raw table rather than from those partitions, so an interruption
    never loses data. A partition emptied by a retraction is overwritten like any other.
    """
    require_disjoint_paths(spark, raw_path, path)
    raw = resolve_raw_versions(spark, raw_path)
    source = partitioned.get_last_source(spark, path)
    if raw.is_at(source):
        return
    with scratch_scope(spark):
        days = _find_changed_days(raw, source)
        if days is None:
            partitioned.write_partitioned(raw.read(), path, raw.mark())
        else:
            ticks, emptied_days = _read_ticks_for_days(raw, days), None
            if raw.corrected_after(-1) is not None:
                emptied_days = join_null_safe(
                    days, distinct_symbol_days(ticks), DAY_KEYS, "left_anti"
                )
            partitioned.overwrite_partitions(ticks, path, raw.mark(), emptied_days)
    log.info("refreshed %s up to %s", path, raw.mark())
