"""Pairwise statistics between series using block matrix multiplication.

A self-join on time slot produces a row per pair and slot. Instead, symbols are hashed into blocks
and time is split into chunks. Each task loads a tile (two blocks in one chunk) as dense matrices of
bounded size, multiplies them, and emits partial sums per pair. Spark aggregates across chunks.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    greatest,
    isnan,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tickflow.functions.exact import int_div
from tickflow.plans.lookups import lookup_table

SYMBOLS_PER_BLOCK = 256
SLOTS_PER_CHUNK = 2048

_MOMENT_COLUMNS = ("sum_a", "sum_b", "squares_a", "squares_b")
_LEVEL_COLUMNS = ("level_a", "level_b")


def _make_tile_function(moments: bool):
    """Build the per-tile UDF as a closure so that executors need not import this package."""

    def build_matrix(
        table: pa.Table, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's sorted symbols and symbol-by-slot matrix, with NaN where missing."""
        encoded = table["symbol"].combine_chunks().dictionary_encode()
        symbols = encoded.dictionary.to_numpy(zero_copy_only=False)
        values = np.full((len(symbols), len(slots)), np.nan)
        slot_indexes = np.searchsorted(slots, table["slot"].to_numpy())
        values[encoded.indices.to_numpy(), slot_indexes] = table["value"].to_numpy()
        order = np.argsort(symbols)
        return symbols[order], values[order]

    def compute_moments(
        values: np.ndarray, other_mask: np.ndarray, shared_counts: np.ndarray
    ):
        """Return one side's sum, sum of squares and constant value (NaN if it varies) per pair."""
        sorted_values = np.sort(values, axis=1)
        ranks = np.array(
            [np.searchsorted(*pair) for pair in zip(sorted_values, values)], dtype=float
        )
        ranks[np.isnan(values)] = 0
        values = np.nan_to_num(values)
        total, squares, rank_total, rank_squares = (
            term @ other_mask.T for term in (values, values**2, ranks, ranks**2)
        )
        # Ranks are small integers, so the zero-variance test is exact; floats have rounding error.
        is_constant = shared_counts * rank_squares == rank_total**2
        mean_rank = (rank_total // np.maximum(shared_counts, 1)).astype(int)
        return (
            total,
            squares,
            np.where(
                is_constant,
                np.take_along_axis(sorted_values, mean_rank, axis=1),
                np.nan,
            ),
        )

    def aggregate_tile(key: tuple, table: pa.Table) -> pa.Table:
        slots = np.unique(table["slot"].to_numpy())
        block_ids = table["block"].to_numpy()
        (symbols_a, a), (symbols_b, b) = (
            build_matrix(table.filter(block_ids == block_id.as_py()), slots)
            for block_id in key[:2]
        )
        mask_a = 1.0 - np.isnan(a)
        mask_b = 1.0 - np.isnan(b)
        shared_counts = mask_a @ mask_b.T
        i, j = np.nonzero(
            np.triu(shared_counts, 1) if key[0] == key[1] else shared_counts
        )
        columns = {
            "a": pa.array(symbols_a[i], pa.string()),
            "b": pa.array(symbols_b[j], pa.string()),
            "shared": shared_counts[i, j].astype(np.int64),
            "products": (np.nan_to_num(a) @ np.nan_to_num(b).T)[i, j],
        }
        sides = {
            "a": (a, mask_b, shared_counts, (i, j)),
            "b": (b, mask_a, shared_counts.T, (j, i)),
        }
        for side, (values, other_mask, counts, indexes) in (
            sides.items() if moments else ()
        ):
            stats = (
                compute_moments(values, other_mask, counts)
                if len(i)
                else [np.empty(counts.shape)] * 3
            )
            for name, stat in zip(("sum", "squares", "level"), stats):
                columns[f"{name}_{side}"] = stat[indexes]
        return pa.table(columns)

    return aggregate_tile


def _is_non_constant(level_col: str) -> Column:
    return isnan(F.max(level_col)) | (F.min(level_col) != F.max(level_col))


def compute_pairwise_sums(
    df: DataFrame,
    block_size: int = SYMBOLS_PER_BLOCK,
    chunk_size: int = SLOTS_PER_CHUNK,
    min_shared: int = 1,
    moments: bool = True,
) -> DataFrame:
    """Compute sums over shared slots for each symbol pair with at least `min_shared` of them.

    `df` has one `value` per `symbol` and integer `slot`, and is scanned several times. The result
    has `a`, `b`, `shared` and `products`, plus `sum_`, `squares_` and `varies_` for each side if
    `moments` is set. Symbols with fewer than `min_shared` slots are filtered out first.
    """
    frequent_symbols = df.groupBy("symbol").count().filter(col("count") >= min_shared)
    df = df.join(
        lookup_table(frequent_symbols, "frequent-symbols"), "symbol", "left_semi"
    )
    chunk = int_div(col("slot"), chunk_size).alias("chunk")
    symbol_count, chunk_count = df.agg(
        *map(approx_count_distinct, ("symbol", chunk))
    ).first()
    block_count = max(1, math.ceil(symbol_count / block_size))
    tiled_df = df.select(
        "symbol",
        "slot",
        "value",
        pmod(xxhash64("symbol"), lit(block_count)).cast("int").alias("block"),
        explode(sequence(lit(0), lit(block_count - 1))).alias("partner"),
    ).select(
        "symbol",
        "slot",
        "value",
        "block",
        least("block", "partner").alias("first_block"),
        greatest("block", "partner").alias("second_block"),
        chunk,
    )
    # Tiles are compute-heavy for their size, so AQE would coalesce too many into one task.
    tile_keys = ("first_block", "second_block", "chunk")
    spark = df.sparkSession
    tile_count = max(1, chunk_count) * math.comb(block_count + 1, 2)
    partition_count = min(
        tile_count, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    sum_cols, level_cols = (
        (("products", *_MOMENT_COLUMNS), _LEVEL_COLUMNS)
        if moments
        else (("products",), ())
    )
    schema = "a string, b string, shared long, " + ", ".join(
        f"{n} double" for n in sum_cols + level_cols
    )
    return (
        tiled_df.repartition(partition_count, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(_make_tile_function(moments), schema)
        .groupBy("a", "b")
        .agg(
            *(F.sum(name).alias(name) for name in ("shared", *sum_cols)),
            *(
                _is_non_constant(name).alias(name.replace("level", "varies"))
                for name in level_cols
            ),
        )
        .filter(col("shared") >= min_shared)
    )
