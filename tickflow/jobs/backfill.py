"""Backfill jobs that load ticks from sources other than the live stream."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tickflow import schemas
from tickflow.operators.messages import parse_valid_ticks, parse_messages, rejected
from tickflow.operators.text_ticks import (
    parse_text_ticks,
    converted,
    select_rejected_rows,
)
from tickflow.operators.ticks import find_new_ticks
from tickflow.plans.scratch import materialize, scratch_scope
from tickflow.sources.bus import read_archive
from tickflow.sources.loads import LoadTable, SchemaMismatchError
from tickflow.sources.raw import DateIndex, append_ticks
from tickflow.sources.tables import (
    overwrite_table,
    read_table,
    require_disjoint_paths,
    create_small_dataframe,
)

log = logging.getLogger(__name__)

_ATTEMPT_SCHEMA = (
    "attempt int, accepted boolean, offered_rows long, table_rows long, reason string"
)


def append_with_schema_enforcement(
    table: LoadTable, batches: Iterable[DataFrame]
) -> DataFrame:
    """Append each batch whose columns and types match the table schema, and reject the rest.

    Returns one row per attempt, including the table's row count after that attempt.
    """
    attempts = []
    for attempt_number, batch_df in enumerate(batches, start=1):
        try:
            row_count, reason = table.append(batch_df), None
        except SchemaMismatchError as exc:
            row_count, reason = batch_df.count(), str(exc)
            log.warning("refused batch %d: %s", attempt_number, reason)
        attempts.append(
            (attempt_number, reason is None, row_count, table.read().count(), reason)
        )
    return create_small_dataframe(table.spark, attempts, _ATTEMPT_SCHEMA)


def load_text_ticks(
    spark: SparkSession, text_path: str, out_path: str, quarantine_path: str
) -> tuple[int, int]:
    """Convert a text export to typed ticks and return the converted and quarantined row counts."""
    for path in (out_path, quarantine_path):
        require_disjoint_paths(spark, text_path, path)
    parsed_df = parse_text_ticks(read_table(spark, text_path, schemas.TEXT_TICK))
    counts = (
        overwrite_table(converted(parsed_df), out_path),
        overwrite_table(select_rejected_rows(parsed_df), quarantine_path),
    )
    log.info("converted %d rows, quarantined %d", *counts)
    return counts


def quarantine_messages(
    spark: SparkSession, message_path: str, quarantine_path: str
) -> int:
    """Overwrite the quarantine table with the archived messages that ingestion rejects."""
    require_disjoint_paths(spark, message_path, quarantine_path)
    messages_df = read_archive(spark, message_path)
    return overwrite_table(rejected(parse_messages(messages_df)), quarantine_path)


def insert_missing_ticks(
    raw_table: LoadTable,
    ticks_df: DataFrame,
    tag: str | None = None,
    index: DateIndex | None = None,
) -> int:
    """Deduplicate and append ticks missing from the raw table, and return the inserted row count.

    Jobs that insert repeatedly can pass an `index` to skip scanning folders for unrelated dates.
    """
    read_existing = (
        index.ticks_around if index else lambda dates: raw_table.read(schemas.TICK)
    )
    ticks_df = ticks_df.select(*schemas.TICK_COLUMNS)
    if not raw_table.segments():
        return append_ticks(raw_table, ticks_df.distinct(), tag)
    with scratch_scope(raw_table.spark):
        new_ticks_df = find_new_ticks(materialize(ticks_df, "offered"), read_existing)
        return append_ticks(raw_table, new_ticks_df, tag)


def merge_replayed_messages(
    spark: SparkSession, message_path: str, raw_path: str
) -> int:
    """Recover from a lost checkpoint by replaying archived messages and inserting missing ticks.

    The merge is insert-only and idempotent. When run on a quarantine table, it recovers messages
    that an earlier parser version rejected and the current one accepts.
    """
    ticks_df = parse_valid_ticks(read_archive(spark, message_path))
    inserted_count = insert_missing_ticks(LoadTable(spark, raw_path), ticks_df)
    log.info("inserted %d ticks into %s", inserted_count, raw_path)
    return inserted_count
