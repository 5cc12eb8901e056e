"""Near-duplicate detection using SimHash and multi-index hashing.

Charikar, "Similarity estimation techniques from rounding algorithms" (2002); Norouzi, Punjani and
Fleet, "Fast search in Hamming space with multi-index hashing" (2012). Two fingerprints that differ
in at most `d` bits differ in at most `d // segments` bits of some segment. So it is enough to probe
a segment index with the small Hamming ball around each segment, then verify the candidates.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tickflow.llm.batches import (
    to_python_objects,
    iter_batch_slices,
    make_batched_text_udf,
)
from tickflow.llm.rows import ROW_KEY, alias_columns, row_key_columns
from tickflow.plans.components import connected_components
from tickflow.plans.lookups import lookup_table
from tickflow.plans.scratch import materialize

SEED = 42
# Approximate limit on fingerprints per index row; larger buckets are salted across several rows.
FINGERPRINTS_PER_ROW = 512
_SHINGLE_BATCH_SIZE = 2**16
_EDGE_BATCH_SIZE = 2**19


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLE_BATCH_SIZE].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit fingerprint from the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, A to Z are lowercased, and duplicate shingles all count.
    Text with fewer than `shingle_words` words is one shingle. Null text or text with no words has
    fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        buffer = b"".join(
            _compute_fingerprint(text, shingle_words)
            for text in to_python_objects(texts)
        )
        return pa.array(np.frombuffer(buffer, "<i8"))

    return make_batched_text_udf(fingerprint_batch, "long")(text)


def _reduce_to_spanning_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find per batch slice, emitting one edge from each node to its component minimum."""
    for batch in batches:
        for batch_slice in iter_batch_slices(
            batch["matches"].offsets.to_numpy(), _EDGE_BATCH_SIZE
        ):
            matches = batch["matches"][batch_slice]
            probes = np.repeat(
                batch["bits"][batch_slice].to_numpy(),
                matches.value_lengths().to_numpy(),
            )
            endpoints = np.concatenate([probes, matches.flatten().to_numpy()])
            nodes, node_indices = np.unique(endpoints, return_inverse=True)
            src, dst = np.split(node_indices, 2)
            parent = np.arange(len(nodes))
            while (is_unmerged := parent[src] != parent[dst]).any():
                src = parent[src[is_unmerged]]
                dst = parent[dst[is_unmerged]]
                np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
                while (parent[parent] != parent).any():
                    parent = parent[parent]
            is_non_root = nodes[parent] != nodes
            yield pa.record_batch(
                {"one": nodes[is_non_root], "other": nodes[parent][is_non_root]}
            )


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    segments: int,
    row_size: int = FINGERPRINTS_PER_ROW,
) -> DataFrame:
    """Return edges (`one`, `other`) connecting the same `bits` as all pairs within `max_distance`.

    A segment takes every `segments`-th bit. Candidates are verified and reduced to a spanning
    forest in the task that fetches them, so a dense cluster is never exploded into a row per pair.
    """
    masks = [
        sum(1 << bit for bit in range(offset, 64, segments))
        for offset in range(segments)
    ]

    def to_int64(value: int) -> int:
        return value - (value >> 63 << 64)

    bits = col("bits")
    bucket_keys = ("segment", "value")
    entries = distinct_fingerprints.select(
        bits, posexplode(lit([to_int64(mask) for mask in masks]).cast("array<long>"))
    ).select(
        bits, col("pos").alias("segment"), bits.bitwiseAND(col("col")).alias("value")
    )
    skewed_buckets = (
        entries.groupBy(*bucket_keys).count().filter(col("count") > row_size)
    )
    skewed_buckets = lookup_table(skewed_buckets, "full-segments")
    salt_count = coalesce(ceil(col("count") / row_size), lit(1))
    segment_index = (
        entries.join(skewed_buckets, list(bucket_keys), "left")
        .groupBy(*bucket_keys, pmod(xxhash64(bits), salt_count).alias("row"))
        .agg(collect_list(bits).alias("members"))
    )

    hamming_balls = [
        [
            to_int64(sum(1 << bit for bit in flipped_bits))
            for radius in range(max_distance // segments + 1)
            for flipped_bits in combinations(range(offset, 64, segments), radius)
        ]
        for offset in range(segments)
    ]
    flip_masks = array(*(lit(ball).cast("array<long>") for ball in hamming_balls))[
        col("segment")
    ]
    probe_value = col("value").bitwiseXOR(col("flip"))
    probes = (
        entries.withColumn("flip", explode(flip_masks))
        # Hamming distance is symmetric, so only the higher segment value needs to probe the lower.
        .filter(probe_value <= col("value"))
        .select(bits, "segment", probe_value.alias("value"))
        # Probe each row of a skewed bucket with its own salted join key.
        .join(skewed_buckets, list(bucket_keys), "left")
        .select(
            bits, *bucket_keys, explode(sequence(lit(0), salt_count - 1)).alias("row")
        )
    )

    def is_near_duplicate(candidate: Column) -> Column:
        return bit_count(candidate.bitwiseXOR(bits)).between(1, max_distance)

    # Never broadcast: both sides grow with the corpus and are far larger in memory than on disk.
    return (
        probes.join(
            materialize(segment_index, "segments").hint("merge"), [*bucket_keys, "row"]
        )
        .select(bits, F.filter("members", is_near_duplicate).alias("matches"))
        .filter(size("matches") > 0)
        .mapInArrow(_reduce_to_spanning_edges, "one long, other long")
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, segments: int
) -> DataFrame:
    """Return each row's key, `doc_id`, `bits`, `component_id` and canonical row key (`first`)."""
    fingerprint = simhash("text", shingle_words).alias("bits")
    fingerprints = materialize(
        docs.select(*alias_columns(row_key_columns()), "doc_id", fingerprint),
        "fingerprints",
    )
    # Deduplicate fingerprints so that any number of identical ones becomes a single node.
    sort_key = struct(isnull("doc_id").alias("no_id"), "doc_id", *ROW_KEY)
    nodes = materialize(
        fingerprints.groupBy("bits").agg(F.min(sort_key).alias("first")), "nodes"
    )
    edges = materialize(
        find_near_duplicate_edges(nodes.select("bits"), max_distance, segments), "links"
    )
    roots = connected_components(edges, "one", "other").withColumnRenamed(
        "node", "bits"
    )
    # These tables have up to one row per document, so none of them is broadcast.
    clustered = nodes.join(roots.hint("merge"), "bits", "left")
    clustered = materialize(
        clustered.withColumn("root", coalesce("root", "bits")), "rooted"
    )
    canonical_keys = materialize(
        clustered.groupBy("root").agg(F.min("first").alias("first")), "firsts"
    )
    return (
        fingerprints.join(clustered.drop("first").hint("merge"), "bits")
        .join(canonical_keys.hint("merge"), "root")
        .select(
            *ROW_KEY,
            "doc_id",
            "bits",
            "first",
            col("first.doc_id").alias("component_id"),
        )
    )


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, segments: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (16 hex digits) and `component_id` for every row.

    Fingerprints are connected if they differ in at most `max_distance` bits. `component_id` is the
    smallest id in the connected component, and is null only if all of its ids are null. Texts with
    no words share fingerprint 0, so they cluster together. The segment width in bits should be
    about log2 of the document count: two segments suit billions of documents.
    """
    fingerprint = lower(lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    clusters = _cluster_documents(docs, shingle_words, max_distance, segments)
    return clusters.select("doc_id", fingerprint, "component_id")


def drop_near_copies(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, segments: int = 2
) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest id per `simhash_groups` cluster."""
    is_canonical = (col("key_id") == col("first.key_id")) & (
        col("key_text") == col("first.key_text")
    )
    duplicate_keys = (
        _cluster_documents(docs, shingle_words, max_distance, segments)
        .groupBy(*ROW_KEY)
        .agg(F.max(is_canonical).alias("is_first"), count("*").alias("rows"))
        .filter(~col("is_first") | (col("rows") > 1))
    )
    packed = docs.select(
        struct("*").alias("document"), *alias_columns(row_key_columns())
    )
    flagged = packed.join(
        lookup_table(duplicate_keys, "near-copies"), list(ROW_KEY), "left"
    )
    # Only canonical rows with a duplicate row key need a shuffle to deduplicate.
    row_number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy("rows"))
    deduplicated = (
        flagged.filter("is_first").withColumn("number", row_number).filter("number = 1")
    )
    unique_rows = flagged.filter(isnull("is_first"))
    return unique_rows.select("document.*").union(deduplicated.select("document.*"))
