"""Helpers for running streaming queries that write each micro-batch exactly once."""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickflow.plans.scratch import scratch_scope
from tickflow.session import overridden
from tickflow.sources.loads import LoadTable

# The processing-time interval between micro-batches.
DEFAULT_TRIGGER = "30 seconds"
# Pass instead of an interval to process all available data and then stop.
AVAILABLE_NOW_TRIGGER = "drain"


def build_stream_writer(
    rows: DataFrame, checkpoint: str, trigger: str
) -> DataStreamWriter:
    trigger_options = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW_TRIGGER
        else {"processingTime": trigger}
    )
    return rows.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger_options
    )


def start(
    rows: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    commit_table: LoadTable,
    checkpoint: str,
    trigger: str,
    output_mode: str = "append",
    keeps_state: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that calls `write_batch(batch_df, tag)` for each uncommitted micro-batch.

    Spark retries the last micro-batch after a crash, so the write is skipped if its tag is already
    in `commit_table`, the table written last. The tag combines the checkpoint's query ID and the
    batch ID, so a new checkpoint, whose batch IDs restart at 0, is not mistaken for a retry.

    `state_partitions` defaults to the session's shuffle partition count. Every state partition is
    committed in each micro-batch, and the checkpoint fixes their number on the first run.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        tag = (
            f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}.{batch_id}"
        )
        if not commit_table.has(tag):
            with scratch_scope(spark):
                write_batch(batch_df, tag)
        elif keeps_state:
            # State is committed only when the batch is evaluated, so force evaluation on a retry.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        build_stream_writer(rows, checkpoint, trigger)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
    )
    with overridden(
        rows.sparkSession, "spark.sql.shuffle.partitions", state_partitions
    ):
        return writer.start()


def run_streams(*query_factories: Callable[[], StreamingQuery]) -> None:
    """Start streaming queries and wait for all to terminate. If one fails, stop the others."""
    with ExitStack() as stack:
        active_queries = []
        for start_query in query_factories:
            active_queries.append(start_query())
            stack.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
