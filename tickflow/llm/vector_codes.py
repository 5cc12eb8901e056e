"""Product quantisation: compress vectors to one byte per subvector using k-means codebooks.

Rows have a `vec_id` and an `embedding`. Each Lloyd iteration scans the vectors once without
shuffling them: each task builds k-d trees over blocks of its subvectors, assigns them with
`dual_tree`, and returns partial sums per centroid. Components are fixed-point integers throughout,
so the result does not depend on partitioning or retries.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    asc_nulls_last,
    col,
    desc,
    forall,
    lit,
    size,
    when,
)

from tickflow.llm.batches import unflatten_binary, flatten_binary
from tickflow.llm.dual_tree import Assignment, KDTree, assign
from tickflow.llm.rows import with_struct_fields
from tickflow.sources.tables import create_small_dataframe

# Number of vector components a task buffers before building its trees.
BLOCK_COMPONENTS = 2**21
LEAF_SIZE = 8
MAX_ENTRIES = 256
# Arbitrary-precision sums are passed to Spark as limbs of this many bits.
_LIMB_BITS = 62


@dataclass(frozen=True)
class Codebooks:
    """Integer `entries` indexed by subspace, centroid and component, in units of 1 / `scale`."""

    entries: list[list[list[int]]]
    scale: int

    @property
    def dimension(self) -> int:
        return sum(len(codebook[0]) for codebook in self.entries)

    def components(self) -> list[int]:
        return [
            value
            for codebook in self.entries
            for centroid in codebook
            for value in centroid
        ]

    def write(self, spark: SparkSession, path: str) -> None:
        """Save the codebooks as JSON in a new directory. Codes cannot be decoded without them."""
        create_small_dataframe(
            spark, [[json.dumps(asdict(self))]], "value string"
        ).write.text(path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        """Load codebooks saved by `write`, to decode existing codes or encode new vectors."""
        return cls(**json.loads(spark.read.text(path).first().value))

    def _as_integers(self, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert vectors and centroids to int64, or to Python ints if a distance could overflow."""
        max_abs = max(
            float(np.abs(block).max()) * self.scale + 1, *map(abs, self.components())
        )
        if 2 * max_abs < math.sqrt(2**62 / self.dimension / MAX_ENTRIES):
            return np.floor(block * self.scale).astype(np.int64), np.array(
                self.entries, np.int64
            )
        return np.frompyfunc(_to_fixed_point, 2, 1)(block, self.scale), np.array(
            self.entries, object
        )

    def assign(self, block: np.ndarray) -> Iterator[tuple[Assignment, np.ndarray]]:
        """Yield the nearest-centroid assignment and the codebook for each subspace."""
        vectors, codebooks = self._as_integers(block)
        for subvectors, codebook in zip(
            np.split(vectors.T.copy(), len(codebooks)), codebooks, strict=True
        ):
            yield assign(KDTree(subvectors, LEAF_SIZE), KDTree(codebook.T, 1)), codebook


def _to_fixed_point(component: float, scale: int) -> int:
    return math.floor(Fraction(component) * scale)


def filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows whose vector is not null and has no null, infinite or NaN component."""
    return vectors.filter(
        forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    )


def _iter_vector_blocks(
    batches: Iterator[pa.Array], dimension: int
) -> Iterator[np.ndarray]:
    """Rebatch equal-length vectors into matrices of about `BLOCK_COMPONENTS` components."""
    buffer = []
    for batch in batches:
        buffer.append(batch.flatten().to_numpy())
        if sum(map(len, buffer)) >= BLOCK_COMPONENTS:
            yield np.concatenate(buffer).reshape(-1, dimension)
            buffer = []
    if any(map(len, buffer)):
        yield np.concatenate(buffer).reshape(-1, dimension)


def _run_lloyd_iteration(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Update each centroid to the floored mean of its subvectors. Unused centroids are unchanged."""
    num_subspaces, num_centroids, subspace_dim = np.shape(codebooks.entries)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((num_subspaces, num_centroids, subspace_dim + 1), object)
        for block in _iter_vector_blocks(
            (batch[0] for batch in batches), codebooks.dimension
        ):
            totals += np.array(
                [assignment.totals() for assignment, _ in codebooks.assign(block)],
                object,
            )
        limbs = [
            (
                cell,
                shift,
                (abs(total) >> shift) % 2**_LIMB_BITS * (1 if total > 0 else -1),
            )
            for cell, total in enumerate(totals.ravel())
            for shift in range(0, total.bit_length(), _LIMB_BITS)
        ]
        if limbs:
            yield pa.record_batch(
                list(np.array(limbs, np.int64).T), ["cell", "shift", "limb"]
            )

    limbs = vectors.mapInArrow(compute_partial_sums, "cell long, shift long, limb long")
    limb_sums = limbs.groupBy("cell", "shift").agg(
        F.sum(col("limb").cast("decimal(38, 0)"))
    )
    totals = np.zeros(num_subspaces * num_centroids * (subspace_dim + 1), object)
    for cell, shift, limb in limb_sums.collect():
        totals[cell] += int(limb) << shift
    sums, counts = np.split(
        totals.reshape(num_subspaces, num_centroids, -1), [subspace_dim], axis=2
    )
    centroids = np.where(
        counts > 0, sums // np.maximum(counts, 1), np.array(codebooks.entries, object)
    )
    return replace(codebooks, entries=centroids.tolist())


def train_codebooks(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    num_iterations: int = 2,
    scale: int = 256,
) -> Codebooks:
    """Train a codebook for each of `parts` equal-sized subspaces, using all finite vectors.

    Each component x is quantised to floor(`scale` * x). Centroids are initialised from the first
    `entries` vectors by ID (nulls last, ties broken by vector), or from all of them if there are
    fewer. Rows are not deduplicated. If lengths differ, the most common one divisible by `parts` is
    used, preferring the shorter on ties. Returns empty codebooks if no vector qualifies.
    """
    if not 0 < entries <= MAX_ENTRIES or scale < 1 or scale.bit_count() != 1:
        raise ValueError(
            f"entries must be 1 to {MAX_ENTRIES}, and scale a power of two"
        )
    length = size("embedding")
    valid_vectors = filter_finite_vectors(vectors).filter(
        (length > 0) & (length % parts == 0)
    )
    valid_vectors = valid_vectors.select(
        "vec_id", col("embedding").cast("array<double>")
    )
    length_counts = valid_vectors.groupBy(length.alias("length")).count()
    most_common = length_counts.orderBy(desc("count"), "length").first()
    if most_common is None:
        return Codebooks([], scale)

    valid_vectors = valid_vectors.filter(length == most_common.length)
    subspace_dim = most_common.length // parts
    seed_rows = (
        valid_vectors.orderBy(asc_nulls_last("vec_id"), "embedding")
        .limit(entries)
        .collect()
    )
    seeds = [
        [_to_fixed_point(component, scale) for component in row.embedding]
        for row in seed_rows
    ]
    starts = range(0, most_common.length, subspace_dim)
    codebooks = Codebooks(
        [[seed[start : start + subspace_dim] for seed in seeds] for start in starts],
        scale,
    )
    for _ in range(num_iterations):
        codebooks = _run_lloyd_iteration(valid_vectors.select("embedding"), codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Filter to finite vectors and add their `code` and quantisation `error`.

    The code has one byte per subvector: the index of the nearest centroid, or the lowest index on
    ties. The error is the sum of squared distances, or null if it overflows int64. Vectors that are
    empty or do not match the codebooks' dimension get a null code and error.
    """
    finite_vectors = filter_finite_vectors(vectors)
    schema = "struct<code: binary, error: long>"
    if not codebooks.entries:
        return with_struct_fields(
            finite_vectors, lit(None).cast(schema), "code", "error"
        )

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in _iter_vector_blocks(batches, codebooks.dimension):
            codes, errors = [], 0
            for assignment, codebook in codebooks.assign(block):
                codes.append(assignment.entries())
                errors = errors + (
                    (assignment.tree.points - codebook[codes[-1]].T) ** 2
                ).sum(axis=0)
            packed = np.array(codes, np.uint8).T.ravel()
            overflows = errors >= 2**63
            columns = (
                unflatten_binary(packed, np.arange(len(block) + 1) * len(codes)).cast(
                    pa.binary()
                ),
                pa.array(
                    np.where(overflows, 0, errors).astype(np.int64), mask=overflows
                ),
            )
            yield pa.StructArray.from_arrays(columns, ["code", "error"])

    matches_dimension = size("embedding") == codebooks.dimension
    vector = when(matches_dimension, col("embedding").cast("array<double>"))
    placeholder = array_repeat(lit(0.0), codebooks.dimension)
    encoded = arrow_udf(encode, schema)(vector.otherwise(placeholder))
    return with_struct_fields(
        finite_vectors, when(matches_dimension, encoded), "code", "error"
    )


def decode_vectors(encoded: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add a `decoded` column with the vector reconstructed from each `code`.

    The result is null if the code is null, has the wrong length or has an out-of-range index.
    """
    if not codebooks.entries:
        return encoded.withColumn("decoded", lit(None).cast("array<double>"))
    # Components were floored, so the midpoint of the quantisation step is the best estimate.
    centroids = (np.array(codebooks.entries, np.float64) + 0.5) / codebooks.scale
    subspaces = np.arange(len(centroids))
    num_centroids = centroids.shape[1]
    dimension = codebooks.dimension

    def decode(codes: pa.Array) -> pa.Array:
        data, code_offsets = flatten_binary(codes.fill_null(b""))
        is_valid = np.diff(code_offsets) == len(subspaces)
        centroid_ids = data[code_offsets[:-1][is_valid, None] + subspaces]
        in_range = (centroid_ids < num_centroids).all(axis=1)
        is_valid[np.flatnonzero(is_valid)] = in_range
        offsets = pa.array(np.cumsum(np.append(0, is_valid)) * dimension, pa.int32())
        components = centroids[subspaces, centroid_ids[in_range]].ravel()
        return pa.ListArray.from_arrays(offsets, components, mask=pa.array(~is_valid))

    return encoded.withColumn("decoded", arrow_udf(decode, "array<double>")("code"))
