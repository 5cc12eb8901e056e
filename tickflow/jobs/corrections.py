"""Jobs that correct the raw table and restate its derived tables.

Each job commits its change to the raw table atomically and then derives everything else from the
stored data, so an interrupted job is safe to rerun. Both operate on the daily run's tables and can
run concurrently with ingestion. The raw table can be a load table or a date-partitioned streaming
table.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickflow import schemas
from tickflow.jobs.daily import derived_paths, restate_derived_tables
from tickflow.jobs.restate import restate_vwap
from tickflow.operators.corrections import TICK_KEY, condemned, backfill_outages
from tickflow.operators.restating import distinct_symbol_days, filter_ticks_by_days
from tickflow.operators.text_ticks import parse_text_ticks, converted
from tickflow.plans.lookups import lookup_table
from tickflow.plans.scratch import materialize, scratch_scope
from tickflow.sources.editions import Editions
from tickflow.sources.loads import LoadTable
from tickflow.sources.partitioned import is_streaming_table
from tickflow.sources.raw import append_ticks
from tickflow.sources.streamed import RETRACT
from tickflow.sources.streamed_versions import StreamedVersions
from tickflow.sources.tables import overwrite_table, require_disjoint_paths
from tickflow.sources.versions import RawVersions, retract

log = logging.getLogger(__name__)


def _require_restatable(raw: LoadTable, *paths: str) -> None:
    """Fail before making any changes if a table could not be restated afterwards."""
    if raw.folder.names("[^_.]*") and not (
        raw.segments() or is_streaming_table(raw.folder)
    ):
        raise ValueError(
            f"{raw.folder.path} is not kept load by load, so it cannot be corrected"
        )
    for path in paths:
        require_disjoint_paths(raw.spark, raw.folder.path, path)
        Editions(raw.spark, path).require_nothing_else()


def read_repaired_days(raw: LoadTable) -> DataFrame:
    """Return all rows for symbol-days that contain a backfilled tick (non-null `source`)."""
    ticks = raw.read(f"{schemas.TICK.toDDL()}, source string")
    return filter_ticks_by_days(
        ticks,
        lookup_table(distinct_symbol_days(ticks.dropna(subset="source")), "repaired"),
    )


def repair_outages(
    raw: LoadTable,
    venue_ticks: DataFrame,
    text_export: DataFrame,
    vwap_path: str,
    now: datetime | None = None,
) -> int:
    """Backfill the outage windows in each symbol's feed and return the number of ticks inserted.

    VWAPs for the repaired days are restated at `vwap_path`; a missing table is built in full.
    Backfilled windows no longer count as outages, so the repair is idempotent.
    """
    _require_restatable(raw, vwap_path)
    backfill_sources = venue_ticks, converted(parse_text_ticks(text_export))
    with scratch_scope(raw.spark):
        if is_streaming_table(raw.folder):
            table = StreamedVersions(raw.spark, raw.folder.path)
            inserted_count = table.insert(
                backfill_outages(table.read(), *backfill_sources), now
            )
        else:
            backfill_ticks = backfill_outages(raw.read(schemas.TICK), *backfill_sources)
            inserted_count = append_ticks(raw, materialize(backfill_ticks, "fills"))
    restate_vwap(raw.spark, raw.folder.path, vwap_path, now)
    log.info("filled %d ticks into %s", inserted_count, raw.folder.path)
    return inserted_count


def _retract_from_load_table(
    raw: LoadTable, bad: DataFrame, audit_path: str, now: datetime | None
) -> int:
    retracted_count = retract(raw, bad, TICK_KEY, now)
    versions = RawVersions(raw.spark, raw.folder.path)
    audit_table = LoadTable(raw.spark, audit_path)
    audited_tags = {
        segment.tag for segment in audit_table.segments() + audit_table.given_up()
    }
    for name in versions.retractions():
        if name not in audited_tags:
            audit_table.append(
                versions.retracted([name], all_columns=True), tag=name, evolve=True
            )
    return retracted_count


def _retract_from_streamed_table(
    raw: LoadTable, bad: DataFrame, audit_path: str, now: datetime | None
) -> int:
    _require_restatable(raw, audit_path)
    retracted_count = StreamedVersions(raw.spark, raw.folder.path).retract(
        bad, TICK_KEY, now
    )
    changes = StreamedVersions(raw.spark, raw.folder.path).correction_rows()
    retracted = changes.filter(col("change") == RETRACT).unionByName(bad.limit(0), True)
    columns = *schemas.RAW.names, *bad.drop(*TICK_KEY).columns
    overwrite_table(retracted.select(*columns), audit_path, now=now)
    return retracted_count


def retract_bad_prints(
    raw: LoadTable,
    reviews: DataFrame,
    audit_path: str,
    out_dir: str,
    now: datetime | None = None,
) -> int:
    """Retract ticks marked bad by a majority of their reviews and return the number of rows removed.

    Retracted ticks are appended to the table at `audit_path` with their verdict counts, and remain
    visible in earlier versions of the raw table. The three derived tables under `out_dir` are then
    restated. A load that arrives concurrently is preserved and evaluated by the next retraction.

    For a streaming table, the audit table is fully overwritten, which requires no rename; see
    `read_table`.
    """
    _require_restatable(raw, *derived_paths(out_dir))
    retract_fn = (
        _retract_from_streamed_table
        if is_streaming_table(raw.folder)
        else _retract_from_load_table
    )
    with scratch_scope(raw.spark):
        retracted_count = retract_fn(
            raw, lookup_table(condemned(reviews), "condemned"), audit_path, now
        )
    restate_derived_tables(raw.spark, raw.folder.path, out_dir, now)
    log.info("retracted %d rows from %s", retracted_count, raw.folder.path)
    return retracted_count
