"""Full rebuilds of the derived tables from the raw table. Each job returns its output row count.

Readers see a table's old rows until the new ones are fully written, so a failed job changes nothing
and is safe to rerun. `publishing` forwards the `now` and `audit` options to `overwrite_table`.
`raw` is either the raw table's path or the result of `resolve_raw_versions`, which lets several
jobs share one version.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickflow import schemas
from tickflow.operators.activity import daily_sketches
from tickflow.operators.averages import moving_averages
from tickflow.operators.bars import window_bars
from tickflow.operators.dashboard import rolling_metrics
from tickflow.operators.spikes import detect_spikes
from tickflow.operators.vwap import daily_vwap
from tickflow.plans.scratch import cached, scratch_scope
from tickflow.sources.loads import LoadTable
from tickflow.sources.partitioned import write_partitioned
from tickflow.sources.raw import read_raw
from tickflow.sources.streamed_versions import RawSource, Versions, resolve_raw_versions
from tickflow.sources.tables import overwrite_table, require_disjoint_paths

log = logging.getLogger(__name__)

ROLLING_COLUMNS = tuple(
    dict.fromkeys(schemas.MOVING_AVG.names + schemas.PRICE_SPIKES.names)
)


def _log_row_count(row_count: int, path: str) -> int:
    log.info("wrote %d rows to %s", row_count, path)
    return row_count


def _publish(rows: DataFrame, path: str, raw: Versions, **publishing) -> int:
    return _log_row_count(overwrite_table(rows, path, raw.mark(), **publishing), path)


def _rebuild(
    spark: SparkSession,
    compute: Callable[[DataFrame], DataFrame],
    raw: RawSource,
    out_path: str,
    **publishing,
) -> int:
    raw = resolve_raw_versions(spark, raw)
    require_disjoint_paths(spark, raw.path, out_path)
    with scratch_scope(spark):
        return _publish(compute(raw.read()), out_path, raw, **publishing)


def rebuild_vwap(
    spark: SparkSession, raw: RawSource, out_path: str, **publishing
) -> int:
    """Rebuild the daily VWAP table."""
    return _rebuild(spark, daily_vwap, raw, out_path, **publishing)


def rebuild_moving_averages(
    spark: SparkSession, raw: RawSource, out_path: str, **publishing
) -> int:
    """Rebuild the moving-average table."""
    return _rebuild(spark, moving_averages, raw, out_path, **publishing)


def rebuild_spikes(
    spark: SparkSession, raw: RawSource, out_path: str, **publishing
) -> int:
    """Rebuild the price spike table."""
    return _rebuild(spark, detect_spikes, raw, out_path, **publishing)


def rebuild_sketches(
    spark: SparkSession, raw: RawSource, out_path: str, **publishing
) -> int:
    """Rebuild the table of daily sketches, which can be merged for distinct counts over any period."""
    return _rebuild(spark, daily_sketches, raw, out_path, **publishing)


def rebuild_rolling_tables(
    spark: SparkSession,
    raw: RawSource,
    averages_path: str,
    spikes_path: str,
    **publishing,
) -> tuple[int, int]:
    """Rebuild the moving-average and price spike tables with one shared shuffle and sort."""
    columns_by_path = {
        averages_path: schemas.MOVING_AVG.names,
        spikes_path: schemas.PRICE_SPIKES.names,
    }
    raw = resolve_raw_versions(spark, raw)
    for path in columns_by_path:
        require_disjoint_paths(spark, raw.path, path)
    with (
        scratch_scope(spark),
        cached(rolling_metrics(raw.read()).select(*ROLLING_COLUMNS)) as metrics,
    ):
        averages_count, spikes_count = (
            _publish(metrics.select(*columns), path, raw, **publishing)
            for path, columns in columns_by_path.items()
        )
    return averages_count, spikes_count


def rebuild_bars(spark: SparkSession, raw_path: str, bars_path: str) -> int:
    """Rebuild the aggregate table, including late ticks that the streaming query dropped.

    The rebuild includes bars whose windows are still open in the stream, so a stream that keeps
    running must write to a separate table.
    """
    require_disjoint_paths(spark, raw_path, bars_path)
    bars = window_bars(read_raw(spark, raw_path))
    return _log_row_count(LoadTable(spark, bars_path).replace(bars), bars_path)


def rebuild_partitioned(spark: SparkSession, raw_path: str, out_path: str) -> None:
    """Rebuild the copy of the raw table that is partitioned by date and symbol."""
    require_disjoint_paths(spark, raw_path, out_path)
    raw = resolve_raw_versions(spark, raw_path)
    write_partitioned(raw.read(), out_path, raw.mark())
