"""Allocate exact quotas to shards with the distribution of a full shuffle, using only counts.

Sanders, Lamm, Hübschle-Schneider, Schrade and Dachsbacher, "Efficient parallel random sampling"
(2018). Each tree node is a range of shards with a block count per source. Its left child gets a
multivariate hypergeometric sample of exactly its capacity, and its right child gets the remainder.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    inline_outer,
    least,
    lit,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from tickflow.functions.exact import int_div
from tickflow.llm.draws import multivariate_hypergeometric
from tickflow.plans.scratch import materialize

# Maximum sources sampled in one row. Above this, sample across groups first, then within each.
GROUP_SIZE = 128
_NODE_KEYS = ["low", "high"]
_CELL_SCHEMA = "struct<low: long, high: long, colour: long, first: long, count: long>"


def _make_cell(*fields: Column | str) -> Column:
    """Build a struct for the blocks of one source (`colour`) allocated to shards `[low, high)`."""
    return struct(*fields).cast(_CELL_SCHEMA)


def _with_draws(
    cells: DataFrame, sample_size: Column, num_sources: int, seed: int
) -> DataFrame:
    """Sample `sample_size` blocks per node and add each cell's sampled count as `drawn`."""
    group_id = int_div(col("colour"), GROUP_SIZE).alias("colour")
    sorted_cells = sort_array(collect_list("cell"))
    # Cells are small but costly to sample, so Spark would otherwise run a whole level in one task.
    num_partitions = cells.sparkSession.sparkContext.defaultParallelism
    groups = (
        cells.select(
            *_NODE_KEYS, group_id, struct("colour", "first", "count").alias("cell")
        )
        .repartition(num_partitions, *_NODE_KEYS, "colour")
        .groupBy(*_NODE_KEYS, "colour")
        .agg(sorted_cells.alias("cells"), F.sum("cell.count").alias("count"))
    )
    if num_sources > GROUP_SIZE:
        groups = materialize(groups.withColumn("first", lit(0)), "source-groups")
        group_samples = _with_draws(
            groups, sample_size, -(-num_sources // GROUP_SIZE), seed
        )
        groups = groups.join(
            group_samples.select(*_NODE_KEYS, "colour", "drawn"),
            [*_NODE_KEYS, "colour"],
        )
        sample_size = col("drawn")
    group_seed = xxhash64(lit(seed), lit(num_sources), *_NODE_KEYS, "colour")
    sampled_counts = multivariate_hypergeometric(
        col("cells.count"), sample_size, group_seed
    )
    sampled_cells = zip_with(
        "cells", sampled_counts, lambda cell, count: cell.withField("drawn", count)
    )
    return groups.select(*_NODE_KEYS, inline_outer(sampled_cells))


def allocate_shard_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split each source's `quota` across shards whose sizes differ by at most one block.

    Sources are identified by a zero-based `number`. Each output row assigns `count` of a source's
    blocks to a `shard`, starting at offset `first` within that source. A source's rows cover its
    quota with no gaps or overlaps.
    """
    total_blocks, max_source_id = quotas.agg(F.sum("quota"), F.max("number")).first()
    blocks_per_shard, remainder = divmod(total_blocks or 0, num_shards)

    def get_shard_offset(shard: Column) -> Column:
        return shard * blocks_per_shard + least(shard, lit(remainder))

    low, high, first, count, drawn = map(col, [*_NODE_KEYS, "first", "count", "drawn"])
    middle = int_div(low + high + 1, 2)
    children = array(
        _make_cell(low, middle, "colour", first, drawn),
        _make_cell(middle, high, "colour", first + drawn, count - drawn),
    )
    root = _make_cell(lit(0), lit(num_shards), "number", lit(0), "quota")
    cells = quotas.select(inline(array(root))).filter(count > 0)
    for _ in range((num_shards - 1).bit_length()):
        left_capacity = get_shard_offset(middle) - get_shard_offset(low)
        sampled_cells = _with_draws(
            cells, left_capacity, (max_source_id or 0) + 1, seed
        )
        cells = sampled_cells.select(inline(children)).filter(count > 0)
    return cells.select(low.alias("shard"), col("colour").alias("number"), first, count)
