"""Helpers for joining a large table to an aggregate of unknown size."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tickflow.plans.scratch import shuffle_cleanup, scratch_path
from tickflow.sources.folders import Folder
from tickflow.sources.tables import write_counted

MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 32 * 2**20


def lookup_table(
    summary: DataFrame, name: str, max_rows: int | None = None
) -> DataFrame:
    """Materialize `summary` and add a broadcast hint if its measured size is within the limits.

    Spark cannot estimate the size of an aggregate, so it would shuffle the large side before the
    size is known. A summary over the limits gets a shuffle join, where AQE splits skewed keys.
    Exceeding `max_rows` forces a sort-merge join regardless of the size on disk.
    """
    spark = summary.sparkSession
    path = scratch_path(spark, name)
    with shuffle_cleanup(spark):
        row_count = write_counted(summary, path)
    lookup_df = spark.read.schema(summary.schema).parquet(path)
    if max_rows is not None and row_count > max_rows:
        return lookup_df.hint("merge")
    can_broadcast = (
        row_count <= MAX_BROADCAST_ROWS
        and Folder(spark, path).size() <= MAX_BROADCAST_BYTES
    )
    return broadcast(lookup_df) if can_broadcast else lookup_df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, (col(key).eqNullSafe(col(right_keys[key])) for key in keys)
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )
