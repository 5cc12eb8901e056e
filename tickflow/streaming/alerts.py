"""Streaming spike alerts and crossover signals.

Both need each symbol's most recent ticks. Per-key streaming state would send a hot symbol's entire
micro-batch to one task. Instead, those ticks are stored in a small table next to the checkpoint and
prepended to the next micro-batch, which then uses the same sliced windows as a batch job.

The input is a stream of raw rows in which loads arrive complete and in order. A source rate limit
could split a load, so backlogs are split here instead: with `ticks_per_step`, a micro-batch is
processed in separately committed steps of whole loads. A load above the limit is a single step.
"""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.exact import LONG_MAX
from tickflow.operators.averages import FAST_WINDOW, SLOW_WINDOW, trailing_means
from tickflow.operators.crossovers import filter_crossovers, find_crossover_candidates
from tickflow.operators.spikes import ROLLING_TICKS, filter_spikes, with_spike_labels
from tickflow.operators.ticks import (
    TICK_ORDER,
    to_price_units,
    get_last_rows,
    filter_valid_ticks,
)
from tickflow.plans.scratch import materialize, scratch_scope
from tickflow.plans.series import POSITION_COLUMN, FrameExtent, Series, max_aggregate
from tickflow.sources.loads import LoadTable
from tickflow.streaming.runner import DEFAULT_TRIGGER, start

ARRIVAL_ORDER = ("batch_id", *TICK_ORDER)
_STATE_COLUMNS = ("symbol", *ARRIVAL_ORDER)
# A limit that keeps a step to a few minutes on a small cluster.
MAX_TICKS_PER_STEP = 100_000_000

# Takes a micro-batch and the previous history, if any; returns the output and the updated history.
Step = Callable[[DataFrame, DataFrame | None], tuple[DataFrame, DataFrame]]


def _compute_step_boundaries(ticks: DataFrame, ticks_per_step: int) -> list[int]:
    """Return the load IDs after which to split a micro-batch.

    Collects one row count per load to the driver.
    """
    load_counts = sorted(ticks.groupBy("batch_id").count().collect())
    boundaries = []
    step_size = 0
    for (load_id, count), (_, next_count) in pairwise(load_counts):
        step_size += count
        if step_size + next_count > ticks_per_step:
            boundaries.append(load_id)
            step_size = 0
    return boundaries


def _get_committed_boundaries(table: LoadTable, tag: str) -> list[int]:
    """Return the step boundaries of micro-batch `tag` that are already committed to `table`."""
    tags = (segment.tag or "" for segment in table.segments())
    return [
        int(step_tag.rpartition(".")[2])
        for step_tag in tags
        if step_tag.startswith(f"{tag}.")
    ]


def _start_stateful_stream(
    raw: DataFrame,
    step: Step,
    path: str,
    checkpoint: str,
    trigger: str,
    ticks_per_step: int | None,
) -> StreamingQuery:
    spark = raw.sparkSession
    output = LoadTable(spark, path)
    history = LoadTable(spark, f"{checkpoint}/history")

    def commit_step(ticks: DataFrame, tag: str) -> None:
        results, next_history = step(
            ticks, history.read() if history.segments() else None
        )
        # Write history last, so a crash between the two writes replays the step from the old history.
        output.append(results, tag=tag)
        history.replace(next_history, tag=tag, discard_own=True)

    def write_batch(ticks: DataFrame, tag: str) -> None:
        # A retry reuses the committed boundaries, even if `ticks_per_step` has since changed.
        boundaries = _get_committed_boundaries(output, tag)
        if ticks_per_step and not output.has(tag):
            boundaries += [
                end
                for end in _compute_step_boundaries(ticks, ticks_per_step)
                if not boundaries or end > boundaries[-1]
            ]
        if not boundaries:
            commit_step(ticks, tag)
            return
        backlog = materialize(ticks, "backlog")
        load_id = col("batch_id")
        last_committed = max(_get_committed_boundaries(history, tag), default=-LONG_MAX)
        for after, end in pairwise(
            [
                last_committed,
                *(end for end in boundaries if end > last_committed),
                LONG_MAX,
            ]
        ):
            with scratch_scope(ticks.sparkSession):
                step_tag = tag if end == LONG_MAX else f"{tag}.{end}"
                commit_step(
                    backlog.filter((load_id > after) & (load_id <= end)), step_tag
                )

    ticks = to_price_units(filter_valid_ticks(raw), "batch_id")
    return start(ticks, write_batch, history, f"{checkpoint}/stream", trigger)


def _spike_step(
    ticks: DataFrame, history: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    rows = ticks.withColumn("is_new", lit(True))
    if history is not None:
        rows = rows.unionByName(history.withColumn("is_new", lit(False)))
    lookback = ROLLING_TICKS - 1
    series = Series.of(rows, ["symbol"], ARRIVAL_ORDER, lookback)
    labeled = series.owned(
        with_spike_labels(trailing_means(series, [ROLLING_TICKS]))
    ).filter("is_new")
    alerts = filter_spikes(labeled).select(
        "symbol",
        "batch_id",
        "timestamp",
        "price",
        "rolling_avg",
        "deviation_pct",
        "spike_severity",
    )
    return alerts, get_last_rows(rows.select(*_STATE_COLUMNS), ARRIVAL_ORDER, lookback)


def stream_spike_alerts(
    raw: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    ticks_per_step: int | None = None,
) -> StreamingQuery:
    """Append an alert for each tick that is a spike relative to the ticks that arrived before it.

    Late ticks are evaluated in arrival order, so alerts are never revised.
    """
    return _start_stateful_stream(
        raw, _spike_step, path, checkpoint, trigger, ticks_per_step
    )


def _drop_late_ticks(rows: DataFrame) -> DataFrame:
    """Keep only ticks that are strictly later than all of their symbol's ticks in earlier loads."""
    # A tick is on time if its own load set the running max timestamp. Ties go to the earlier load.
    high_water_mark = max_aggregate(
        struct("timestamp", (-col("batch_id")).alias("load"))
    )
    series = Series.of(rows, ["symbol"], ["batch_id", "timestamp"])
    with_running_max = series.running(FrameExtent.CURRENT, record=high_water_mark)
    return with_running_max.filter(col("record.load") == -col("batch_id")).select(
        *rows.columns
    )


def _crossover_step(
    ticks: DataFrame, history: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    rows = ticks.withColumn("known_side", lit(None).cast("int"))
    if history is not None:
        rows = rows.unionByName(history)
    rows = materialize(_drop_late_ticks(rows), "in-date")
    lookback = SLOW_WINDOW - 1
    series = Series.of(rows, ["symbol"], TICK_ORDER, lookback)
    candidates = find_crossover_candidates(
        series, "batch_id", known_side="known_side", store=True
    )
    signals = filter_crossovers(candidates).select(
        "symbol",
        "batch_id",
        "timestamp",
        "price",
        f"ma_{FAST_WINDOW}",
        f"ma_{SLOW_WINDOW}",
        "signal",
    )
    latest_sides = candidates.source.groupBy("symbol").agg(
        max_by("side", POSITION_COLUMN).alias("side")
    )
    next_history = (
        get_last_rows(rows.select(*_STATE_COLUMNS), TICK_ORDER, lookback)
        .join(latest_sides, "symbol", "left")
        .select(*_STATE_COLUMNS, coalesce("side", lit(0)).alias("known_side"))
    )
    return signals, next_history


def stream_crossovers(
    raw: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    ticks_per_step: int | None = None,
) -> StreamingQuery:
    """Append BUY and SELL signals as they occur, ignoring late-arriving ticks."""
    return _start_stateful_stream(
        raw, _crossover_step, path, checkpoint, trigger, ticks_per_step
    )
