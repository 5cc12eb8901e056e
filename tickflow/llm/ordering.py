"""Order rows globally without moving all data to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
)

from tickflow.plans.scratch import materialize

# monotonically_increasing_id() stores the row index in these low bits and the partition id above.
_ROW_INDEX_BITS = 33


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """Materialize rows with a unique `serial`, a sort tiebreaker that is stable across retries."""
    return materialize(rows.withColumn("serial", monotonically_increasing_id()), name)


def placed(
    rows: DataFrame, order: Sequence[Column | str], *columns: Column | str
) -> DataFrame:
    """Materialize `columns` with a `place` id that increases monotonically in `order`.

    Rows are sorted into range partitions of similar size. Ids are consecutive within a partition.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    position = monotonically_increasing_id().alias("place")
    return materialize(sorted_rows.select(*columns, position), "placed")


def with_offsets(
    rows: DataFrame, order: Sequence[Column | str], **increments: Column
) -> DataFrame:
    """Add a column for each entry in `increments`, holding its exclusive prefix sum in `order`."""
    sorted_rows = placed(rows, order, "*").withColumn(
        "_range", shiftright("place", _ROW_INDEX_BITS)
    )
    partition_totals = sorted_rows.groupBy("_range").agg(
        *(F.sum(expr).alias(name) for name, expr in increments.items())
    )
    # The global window is safe: it sees one row per shuffle partition, regardless of data size.
    partition_offsets = partition_totals.select(
        "_range",
        *(
            (F.sum(name).over(Window.orderBy("_range")) - col(name)).alias(name)
            for name in increments
        ),
    )
    partition_window = Window.partitionBy("_range").orderBy("place")
    offsets = {
        name: col(name) + F.sum(expr).over(partition_window) - expr
        for name, expr in increments.items()
    }
    joined = sorted_rows.join(broadcast(partition_offsets), "_range")
    return joined.withColumns(offsets).drop("_range", "place")


def with_neighbours(rows: DataFrame, position_col: str, struct_col: str) -> DataFrame:
    """Add the lag (`before`) and lead (`after`) of `struct_col`, ordered by ids from `placed`."""
    partitioned = rows.withColumn("_range", shiftright(position_col, _ROW_INDEX_BITS))
    # The global window is safe: it sees one row per shuffle partition, regardless of data size.
    global_window = Window.orderBy("_range")
    boundary_values = partitioned.groupBy("_range").agg(
        lag(max_by(struct_col, position_col)).over(global_window).alias("before"),
        lead(min_by(struct_col, position_col)).over(global_window).alias("after"),
    )
    partition_window = Window.partitionBy("_range").orderBy(position_col)
    neighbour_columns = {
        "before": coalesce(lag(struct_col).over(partition_window), "before"),
        "after": coalesce(lead(struct_col).over(partition_window), "after"),
    }
    return (
        partitioned.join(broadcast(boundary_values), "_range")
        .withColumns(neighbour_columns)
        .drop("_range")
    )
