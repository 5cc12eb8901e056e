"""Range partitioning of grouped, ordered rows into slices of roughly equal size.

Boundaries come from a sample, as in Spark's range partitioning. A boundary snaps to a group
boundary when one is close enough, so mostly only skewed groups are split. Adjacent slices overlap
where they split a group.

Sampling affects only slice balance, never window results: sampled rows are real rows, so a slice
that extends `n` sampled keys before its boundary contains at least the `n` rows that
precede it.
"""

import json
import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, lit
from pyspark.sql.types import ArrayType, DataType, DateType, StructType, TimestampType

SLICE_COLUMN = "_slice"
OWNED_COLUMN = "_owned"

# Session config key for the minimum number of rows per slice.
MIN_ROWS_SETTING = "spark.tickflow.slice.minRows"
DEFAULT_MIN_ROWS = 200_000
TARGET_ROWS = 8_000_000

# How far a boundary may move to avoid splitting a group, as a fraction of the slice size.
SLICE_SIZE_TOLERANCE = 1 / 4
# Target upper bound on the overlap, as a fraction of the slice size.
OVERLAP_FRACTION = 1 / 8
SAMPLE_PER_SLICE = 512
MIN_SAMPLE_PER_SLICE = 64
MAX_SAMPLE_ROWS = 4_000_000

_MAX_INLINE_VALUES = 512
_ZONES_TYPE = ArrayType(
    ArrayType(StructType().add(SLICE_COLUMN, "integer").add(OWNED_COLUMN, "boolean"))
)


def sort_key(rows: DataFrame, names: Sequence[str]) -> Column:
    """Build a sortable struct of the named columns, with timestamps and dates as integers."""
    converters = {TimestampType(): "unix_micros", DateType(): "unix_date"}
    types = {field.name: field.dataType for field in rows.schema}
    fields = (
        f"{converters.get(types[name], '')}(`{name}`) AS `{name}`" for name in names
    )
    return expr(f"struct({', '.join(fields)})")


def _array_literal(rows: DataFrame, values: list, data_type: DataType) -> Column:
    """Build a nested array literal in one call; Catalyst constant-folds it before execution."""
    literal = from_json(lit(json.dumps(values, default=str)), data_type.json())
    if len(values) <= _MAX_INLINE_VALUES:
        return literal
    # A literal is inlined at every reference; a scalar subquery's result is not.
    return rows.sparkSession.range(1, numPartitions=1).select(literal).scalar()


@dataclass(frozen=True)
class SliceBoundaries:
    """Sorted `edges` divide the keys into ranges; `zones` lists the slices for each range."""

    key_type: StructType
    edges: list[dict]
    zones: list[list[dict]]
    # For each boundary, its key if it splits a group, else None.
    splits: list[dict | None]
    # Whether one key is so frequent that balancing the slices requires a tiebreaker.
    has_heavy_key: bool

    @property
    def slice_count(self) -> int:
        return len(self.splits) + 1

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice ID, replicating overlap rows to adjacent slices as unowned."""
        keyed_df = rows.select(
            "*",
            sort_key(rows, self.key_type.names).alias("_key"),
            _array_literal(rows, self.edges, ArrayType(self.key_type)).alias("_edges"),
            _array_literal(rows, self.zones, _ZONES_TYPE).alias("_zones"),
        )
        # Unrolled binary search. Each step references the previous alias to stay within codegen.
        steps, zone = [], "0"
        for power in reversed(range(len(self.edges).bit_length())):
            candidate = f"{zone} + {2**power}"
            steps.append(
                f"IF(get(_edges, {candidate} - 1) <= _key, {candidate}, {zone}) AS _at{power}"
            )
            zone = f"_at{power}"
        zoned_df = keyed_df.selectExpr("*", *steps)
        return zoned_df.select(
            *rows.columns, expr(f"inline_outer(get(_zones, {zone}))")
        )

    def split_groups(self, rows: DataFrame, names: Sequence[str]) -> DataFrame:
        """Filter assigned rows to those whose key prefix `names` matches an adjacent boundary."""
        if not names:
            return rows
        prefix_type = ArrayType(StructType([self.key_type[name] for name in names]))
        # Implied by the filter below, but cheap enough to run before the slice lookup.
        leading_keys = {split[names[0]] for split in self.splits if split}
        if all(isinstance(value, str) for value in leading_keys):
            rows = rows.filter(col(names[0]).isin(sorted(leading_keys)))
        keyed_df = rows.withColumns(
            {
                "_key": sort_key(rows, names),
                "_cuts": _array_literal(rows, self.splits, prefix_type),
            }
        )
        at_boundary = f"_key = get(_cuts, {SLICE_COLUMN}) OR _key = get(_cuts, {SLICE_COLUMN} - 1)"
        return keyed_df.filter(at_boundary).select(*rows.columns)


def _find_group_starts(keys: pa.Table, by: Sequence[str]) -> np.ndarray:
    """Return the start index of each group in the sorted keys, followed by `len(keys)`."""
    changes = np.zeros(len(keys) - 1, dtype=bool)
    for name in by:
        codes = (
            keys[name]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
            .indices
        )
        changes |= np.diff(codes.to_numpy()) != 0
    return np.concatenate([[0], np.flatnonzero(changes) + 1, [len(keys)]])


def _place_boundaries(
    row_offsets: np.ndarray,
    group_starts: np.ndarray,
    slice_count: int,
    behind: int,
    ahead: int,
) -> list[tuple[float, float, float]]:
    """Return (overlap start, boundary, overlap end) tuples as indexes into the sampled keys.

    Index `i - 0.5` denotes the start of the group whose first sampled key is `i`.
    """
    slice_size = row_offsets[-1] / slice_count
    key_count = len(row_offsets) - 1
    boundaries = set()
    for target in slice_size * np.arange(1, slice_count):
        index = int(np.searchsorted(row_offsets, target, side="right")) - 1
        next_group = int(np.searchsorted(group_starts, index, side="right"))
        start, end = int(group_starts[next_group - 1]), int(group_starts[next_group])
        distance, nearest = min((abs(row_offsets[i] - target), i) for i in (start, end))
        if distance <= slice_size * SLICE_SIZE_TOLERANCE and nearest < key_count:
            boundaries.add((nearest - 0.5,) * 3)
        else:
            boundaries.add(
                (max(index - behind, start - 0.5), index, min(index + ahead, end - 0.5))
            )
    return sorted(boundaries)


def choose_slice_boundaries(
    rows: DataFrame,
    row_count: int,
    by: Sequence[str],
    order: Sequence[str],
    behind: int,
    ahead: int,
    rows_per_slice: int | None = None,
) -> SliceBoundaries | None:
    """Choose boundaries with `behind` and `ahead` rows of overlap, or None for too few rows.

    The default slice size suits narrow rows such as ticks; `rows_per_slice` overrides it.
    """
    spark = rows.sparkSession
    overlap = behind + ahead
    slice_count = min(
        row_count
        // (
            rows_per_slice
            or int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))
        ),
        max(
            spark.sparkContext.defaultParallelism,
            -(-row_count // (rows_per_slice or TARGET_ROWS)),
        ),
        MAX_SAMPLE_ROWS // max(MIN_SAMPLE_PER_SLICE, 2 * overlap),
    )
    if slice_count < 2:
        return None

    names = [*by, *order]
    samples_per_slice = max(SAMPLE_PER_SLICE, overlap / OVERLAP_FRACTION)
    sample_size = min(slice_count * samples_per_slice, MAX_SAMPLE_ROWS)
    sample_df = rows.sample(fraction=min(1.0, sample_size / row_count), seed=0)
    sample_df = sample_df.select(sort_key(rows, names).alias("key")).select("key.*")
    keys = (
        sample_df.toArrow()
        .group_by(names)
        .aggregate([([], "count_all")])
        .sort_by([(name, "ascending") for name in names], null_placement="at_start")
    )
    counts = keys["count_all"].to_numpy()
    row_offsets = np.append(0.0, np.cumsum(counts))
    placements = _place_boundaries(
        row_offsets, _find_group_starts(keys, by), slice_count, behind, ahead
    )
    starts, boundaries, ends = zip(*placements, strict=True)

    def get_keys_at(indexes: Sequence[float]) -> list[dict]:
        selected_keys = keys.take([math.ceil(index) for index in indexes]).to_pylist()
        return [
            {name: key[name] for name in (names if index == int(index) else by)}
            for index, key in zip(indexes, selected_keys, strict=True)
        ]

    edges = sorted(
        index for index in {*starts, *boundaries, *ends} if index <= len(keys) - 1
    )
    return SliceBoundaries(
        key_type=sample_df.schema,
        edges=get_keys_at(edges),
        zones=[
            [
                {
                    SLICE_COLUMN: slice_id,
                    OWNED_COLUMN: slice_id == bisect_right(boundaries, edge),
                }
                for slice_id in range(
                    bisect_right(ends, edge), bisect_right(starts, edge) + 1
                )
            ]
            for edge in [-1, *edges]
        ],
        splits=[
            key if index == int(index) else None
            for index, key in zip(boundaries, get_keys_at(boundaries))
        ],
        has_heavy_key=bool(counts.max() > max(1, row_offsets[-1] / slice_count / 2)),
    )
