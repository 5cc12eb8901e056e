"""Text quality classifier: logistic regression on hashed n-grams, trained with FTRL-Proximal.

See McMahan et al., "Ad click prediction: a view from the trenches" (2013). Labelled rows are
partitioned into shards of bounded size, each task trains on one shard, and the weights are averaged
(Mann et al., 2009). Only the fixed-size weight vector is collected to the driver.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    length,
    lit,
    pmod,
    xxhash64,
)

from tickflow.llm.batches import (
    iter_batch_slices,
    flatten_binary,
    release_memory,
    make_batched_text_udf,
)
from tickflow.llm.quality_features import BIAS_INDEX, NUM_FEATURES, vectorize
from tickflow.llm.rows import ROW_KEY, alias_columns, row_key_columns, utf8
from tickflow.plans.lookups import lookup_table
from tickflow.plans.scratch import materialize

# Cap on training labels. Small enough to broadcast, which avoids shuffling the corpus.
MAX_LABELS = 1_000_000
# Target average shard size. Each task trains on one shard.
SHARD_EXAMPLES = 2500
SHARD_BYTES = 2**24
QUALITY_THRESHOLD = 0.3
_VECTORIZE_BATCH_BYTES = 2**18


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class FtrlOptimizer:
    """Follow-the-regularized-leader with per-feature learning rates and L1 and L2 penalties."""

    alpha: float = 1.0
    beta: float = 0.5
    l1: float = 0.02
    l2: float = 0.1
    epochs: int = 4

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        numerator = np.clip(z, -self.l1, self.l1) - z
        return numerator / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def fit(self, examples: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
        """Fit weights to examples given as (feature indices, feature values, 0/1 label)."""
        # As in McMahan et al., z accumulates adjusted gradients and n accumulates squared gradients.
        z, n = np.zeros((2, NUM_FEATURES), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for example_index in rng.permutation(len(examples)):
                indices, values, label = examples[example_index]
                prev_z, prev_n = z[indices], n[indices]
                weights = self._weights(prev_z, prev_n)
                gradient = (_sigmoid(weights @ values) - label) * values
                n[indices] = new_n = prev_n + gradient * gradient
                sigma = (np.sqrt(new_n) - np.sqrt(prev_n)) / self.alpha
                z[indices] = prev_z + gradient - sigma * weights
        return self._weights(z, n)


def _resolve_labels(labels: DataFrame, label_col: str, max_labels: int) -> DataFrame:
    """Set `good` per `doc_id` by majority vote, keeping the `max_labels` lowest-hashing ids."""
    valid_labels = labels.filter(
        col(label_col).cast("int").isin(0, 1) & isnotnull("doc_id")
    )
    positive_rates = valid_labels.groupBy("doc_id").agg(
        avg(col(label_col).cast("int")).alias("share")
    )
    resolved_labels = positive_rates.filter("share != 0.5").selectExpr(
        "doc_id", "share > 0.5 AS good"
    )
    resolved_labels = materialize(resolved_labels, "verdicts")
    if (num_labels := resolved_labels.count()) > max_labels:
        # Downsample first so that the single task applying the limit receives few rows.
        uniform_hash = xxhash64("doc_id") / 2.0**64 + 0.5
        sampled_labels = resolved_labels.filter(
            uniform_hash < (1.1 * max_labels + 100) / num_labels
        )
        resolved_labels = sampled_labels.orderBy(uniform_hash, "doc_id").limit(
            max_labels
        )
    return lookup_table(resolved_labels, "chosen-verdicts")


def _build_training_examples(
    docs: DataFrame, resolved_labels: DataFrame
) -> tuple[DataFrame, int, int]:
    """Return the deduplicated labelled rows, their count and their total text size in bytes.

    Only rows that have duplicates are shuffled for deduplication.
    """
    labelled = docs.select("doc_id", utf8().alias("text")).join(
        resolved_labels, "doc_id"
    )
    keyed = labelled.select("*", *alias_columns(row_key_columns()))
    key_stats = keyed.groupBy(*ROW_KEY).agg(
        count("*").alias("rows"), F.max(length("text"))
    )
    key_stats = materialize(key_stats.toDF(*ROW_KEY, "rows", "size"), "example-sizes")
    num_examples, total_bytes, max_copies = key_stats.agg(
        count("*"), F.sum("size"), F.max("rows")
    ).first()
    if not num_examples or max_copies == 1:
        return labelled, num_examples, total_bytes or 0
    duplicate_keys = lookup_table(
        key_stats.filter("rows > 1").select(*ROW_KEY), "repeated-examples"
    )
    unique_rows, duplicate_rows = (
        keyed.join(duplicate_keys, list(ROW_KEY), how) for how in ("anti", "semi")
    )
    return (
        unique_rows.union(duplicate_rows.distinct()).select(*labelled.columns),
        num_examples,
        total_bytes,
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    optimizer: FtrlOptimizer = FtrlOptimizer(),
    shard_examples: int = SHARD_EXAMPLES,
    max_labels: int = MAX_LABELS,
) -> np.ndarray:
    """Train on the documents labelled 0 or 1 in `label_col` and return the model weights.

    Each `doc_id` gets its majority label. Other label values, null ids and ties are ignored. If
    more than `max_labels` ids remain, they are downsampled to that count by a hash of the id.
    Duplicate rows count as one example. With no examples, all weights are 0. The result does not
    depend on row order or partitioning.
    """
    labelled, num_examples, total_bytes = _build_training_examples(
        docs, _resolve_labels(labels, label_col, max_labels)
    )
    num_shards = max(
        1,
        math.ceil(num_examples / shard_examples),
        math.ceil(total_bytes / SHARD_BYTES),
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        release_memory()
        examples = []
        for batch in shard.sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        ).to_batches():
            for batch_slice in iter_batch_slices(
                flatten_binary(batch["text"])[1], _VECTORIZE_BATCH_BYTES
            ):
                indices, values, offsets = vectorize(batch["text"][batch_slice])
                row_slices = map(slice, offsets[:-1], offsets[1:])
                batch_labels = batch["good"][batch_slice].to_pylist()
                examples += [
                    (indices[row], values[row], label)
                    for row, label in zip(row_slices, batch_labels)
                ]
        weights = optimizer.fit(examples)
        active_indices = np.union1d(BIAS_INDEX, np.flatnonzero(weights))
        return pa.table({"slot": active_indices, "weight": weights[active_indices]})

    # Cast to decimal so that the sum does not depend on row order.
    weight_sum = (
        F.sum(col("weight").cast("decimal(18, 9)")).cast("double").alias("weight")
    )
    shard_id = pmod(xxhash64("doc_id", "text"), lit(num_shards)).cast("int")
    summed_weights = (
        labelled.withColumn("shard", shard_id)
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "slot long, weight float")
        .groupBy("slot")
        .agg(weight_sum, count("*").alias("shards"))
        .toArrow()
    )
    weights = np.zeros(NUM_FEATURES, np.float32)
    # Every non-empty shard emits the bias term, so the highest count is the number of such shards.
    num_trained_shards = summed_weights["shards"].to_numpy().max(initial=1)
    weights[summed_weights["slot"].to_numpy()] = (
        summed_weights["weight"].to_numpy() / num_trained_shards
    )
    return weights


def score_quality(
    docs: DataFrame, weights: np.ndarray, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add `score` (the probability of label 1) and `predicted` (1 if `score >= threshold`, else 0).

    Only the `text` column is used. Null or empty texts are scored on the bias term alone.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            _sigmoid(vectorize(texts).dot(broadcast_weights.value).astype(np.float64))
        )

    scored = docs.withColumn(
        "score",
        make_batched_text_udf(score_batch, "double", _VECTORIZE_BATCH_BYTES)("text"),
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
