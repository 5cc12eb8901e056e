"""Streaming aggregation of ticks into five-minute bars, each written once when it is finalized."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.utc import MICROS_PER_DAY, MICROS_PER_MINUTE, add_micros
from tickflow.operators.bars import BAR_MINUTES, window_bars
from tickflow.sources.folders import Folder
from tickflow.sources.loads import LoadTable
from tickflow.streaming.runner import DEFAULT_TRIGGER, start

# How late a tick can arrive and still be included in its bar.
WATERMARK_DELAY = "10 minutes"
# 2,000 years: five full 400-year Gregorian calendar cycles.
_EVENT_TIME_OFFSET_BASE = 5 * 146_097 * MICROS_PER_DAY


def get_event_time_offset(minutes: int) -> int:
    """Return the offset added to event time, in microseconds, aligned to the bar duration.

    Spark's watermark starts at the Unix epoch, so unshifted pre-1970 ticks would count as late.
    """
    return _EVENT_TIME_OFFSET_BASE + -_EVENT_TIME_OFFSET_BASE % (
        minutes * MICROS_PER_MINUTE
    )


def _ensure_compatible_checkpoint(checkpoint: Folder, minutes: int) -> None:
    """Reject a checkpoint created with a different bar duration or without the event-time offset.

    The state schema is the same, so Spark would resume it and write overlapping or misdated bars.
    """
    expected_marker = f"{minutes}-minutes"
    markers = checkpoint.names("bars/[0-9]*")
    if markers != [expected_marker] and (markers or checkpoint.names("offsets/[0-9]*")):
        raise ValueError(
            f"{checkpoint.path} is not a checkpoint of such {minutes}-minute bars"
        )
    checkpoint.mark(f"bars/{expected_marker}")


def stream_bars(
    ticks: DataFrame,
    bars_path: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    delay: str = WATERMARK_DELAY,
    minutes: int = BAR_MINUTES,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append each bar once the latest event time is `delay` past its end, and drop late ticks.

    The checkpoint stores open bars and the watermark. The batch rebuild includes dropped ticks.
    """
    _ensure_compatible_checkpoint(Folder(ticks.sparkSession, checkpoint), minutes)
    table = LoadTable(ticks.sparkSession, bars_path)

    def write_batch(finalized_bars: DataFrame, tag: str) -> None:
        table.append(finalized_bars, tag=tag)

    offset = get_event_time_offset(minutes)
    shifted_ticks = ticks.withColumn("timestamp", add_micros("timestamp", offset))
    bars = window_bars(shifted_ticks.withWatermark("timestamp", delay), minutes)
    bars = bars.withColumns(
        {name: add_micros(name, -offset) for name in ("window_start", "window_end")}
    )
    return start(
        bars,
        write_batch,
        table,
        checkpoint,
        trigger,
        keeps_state=True,
        state_partitions=state_partitions,
    )
