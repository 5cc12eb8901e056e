"""Metrics for late ticks dropped by the bar stream's watermark."""

import logging
from threading import Condition
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from tickflow.functions.utc import MICROS_PER_MINUTE, period_start
from tickflow.jobs.maintenance import compact_when_due
from tickflow.operators.bars import BAR_MINUTES
from tickflow.operators.ticks import filter_timestamped
from tickflow.sources.loads import LoadTable
from tickflow.sources.tables import create_small_dataframe
from tickflow.streaming import bars
from tickflow.streaming.runner import DEFAULT_TRIGGER

log = logging.getLogger(__name__)

# Tick counts are exact for up to this many windows per micro-batch: nine years of five-minute bars.
_MAX_COUNTED_WINDOWS = 1_000_000
_LOG_ENTRIES_PER_COMPACTION = 2880
_FLUSH_TIMEOUT_SECONDS = 120
_OBSERVATION_NAME = "ticks_by_window"
_LOG_SCHEMA = (
    "micro_batch long, ticks long, late_ticks long, late_bars long, watermark long"
)


class LateTickLog(StreamingQueryListener):
    """Query listener that writes one row of late-tick metrics per micro-batch of a bar stream.

        with LateTickLog(spark, "late/") as late_log:
            late_log.stream_bars(ticks, "bars/", "checkpoint/").awaitTermination()

    Spark aggregates before dropping late rows, so its metric counts affected bars, not ticks. Input
    ticks are counted per window without an extra pass, and each window is checked against the
    watermark.
    """

    def __init__(self, spark: SparkSession, path: str, minutes: int = BAR_MINUTES):
        self._table = LoadTable(spark, path)
        self._minutes = minutes
        self._running: dict[str, StreamingQuery] = {}
        self._changed = Condition()
        self._previous: tuple[int, int] | None = None

    def __enter__(self) -> Self:
        latest_entry = F.max(struct("micro_batch", "watermark"))
        self._previous = self._table.read(_LOG_SCHEMA).agg(latest_entry).first()[0]
        self._table.spark.streams.addListener(self)
        return self

    def __exit__(self, *exc_info) -> None:
        """Wait for the final entries of terminated queries, as progress events are asynchronous."""
        with self._changed:
            self._changed.wait_for(
                lambda: all(query.isActive for query in self._running.values()),
                _FLUSH_TIMEOUT_SECONDS,
            )
        self._table.spark.streams.removeListener(self)

    def stream_bars(
        self,
        ticks: DataFrame,
        bars_path: str,
        checkpoint: str,
        trigger: str = DEFAULT_TRIGGER,
        **options,
    ) -> StreamingQuery:
        """Start `bars.stream_bars` and log its late-tick metrics."""
        window_micros = self._minutes * MICROS_PER_MINUTE
        window_end = (
            unix_micros(period_start("timestamp", window_micros)) + window_micros
        )
        window_counts = call_function(
            "approx_top_k", window_end, *[lit(_MAX_COUNTED_WINDOWS)] * 2
        )
        observed_ticks = filter_timestamped(ticks).observe(
            _OBSERVATION_NAME, F.count("*"), window_counts.alias("windows")
        )
        with self._changed:
            query = bars.stream_bars(
                observed_ticks,
                bars_path,
                checkpoint,
                trigger,
                minutes=self._minutes,
                **options,
            )
            self._running[str(query.runId)] = query
        return query

    def read(self) -> DataFrame:
        """Return input `ticks`, dropped `late_ticks` and affected `late_bars` per `micro_batch`.

        Windows ending at or before a batch's `watermark` are closed for the next batch. A crash can
        lose an entry, in which case the next entry's `late_ticks` is null unless none were dropped.
        """
        has_advanced = col("watermark") > -bars.get_event_time_offset(self._minutes)
        watermark = when(has_advanced, timestamp_micros("watermark"))
        return self._table.read(_LOG_SCHEMA).withColumn("watermark", watermark)

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        with self._changed:
            if str(progress.runId) not in self._running:
                return
        tick_count, window_counts = progress.observedMetrics.get(
            _OBSERVATION_NAME, (0, [])
        )
        late_bars = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        late_ticks = late_bars and self._late_ticks(progress.batchId, window_counts)
        if late_bars:
            log.warning(
                "micro-batch %d dropped %s late ticks", progress.batchId, late_ticks
            )
        # Unlike Python's datetime, np.datetime64 supports years beyond 9999.
        shifted_watermark = np.datetime64(
            progress.eventTime["watermark"].strip("+Z"), "us"
        ).astype(np.int64)
        watermark = int(shifted_watermark) - bars.get_event_time_offset(self._minutes)
        self._previous = progress.batchId, watermark
        entry = progress.batchId, tick_count, late_ticks, late_bars, watermark
        compact_when_due(self._table, _LOG_ENTRIES_PER_COMPACTION)
        tag = f"{progress.id}.{progress.batchId}"
        self._table.append(
            create_small_dataframe(self._table.spark, [entry], _LOG_SCHEMA), tag=tag
        )

    def _late_ticks(
        self, batch_id: int, window_counts: list[tuple[int, int]]
    ) -> int | None:
        previous_batch_id, watermark = self._previous or (None, None)
        if (
            previous_batch_id != batch_id - 1
            or len(window_counts) >= _MAX_COUNTED_WINDOWS
        ):
            return None
        return sum(
            count for window_end, count in window_counts if window_end <= watermark
        )

    def onQueryStarted(self, event) -> None:
        """Nothing is logged before the first micro-batch."""

    def onQueryTerminated(self, event) -> None:
        with self._changed:
            self._running.pop(str(event.runId), None)
            self._changed.notify_all()
