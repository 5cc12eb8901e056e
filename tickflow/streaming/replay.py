"""Replay stored rows through a streaming job to simulate a live run."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tickflow.sources.loads import LoadTable
from tickflow.streaming.runner import AVAILABLE_NOW_TRIGGER


def replay(
    job: Callable[[DataFrame, str, str, str], StreamingQuery],
    batches: Sequence[DataFrame | None],
    work_dir: str,
    run_number_col: str = "delivery",
) -> DataFrame:
    """Run `job` once per input batch on the same checkpoint, and return all rows it appended.

    `job` takes a stream, a table path, a checkpoint and a trigger. A batch of None restarts the job
    with no new data. `run_number_col` holds the 1-based number of the run that wrote each row.
    """
    spark = batches[0].sparkSession
    source, sink = (
        LoadTable(spark, f"{work_dir}/{name}") for name in ("inbox", "table")
    )
    results = []
    for run_number, batch_df in enumerate(batches, start=1):
        if batch_df is not None:
            source.append(batch_df)
        first_load_id = sink.next_load()
        stream_df = source.follow(batches[0].schema)
        job(
            stream_df, sink.folder.path, f"{work_dir}/checkpoint", AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
        results.append(
            sink.read_since(first_load_id).withColumn(run_number_col, lit(run_number))
        )
    return reduce(DataFrame.unionByName, results)
