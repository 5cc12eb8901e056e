"""Cluster documents by SpotSigs fingerprint similarity without comparing all pairs.

All pruning is exact. Size filtering: similar sets have similar sizes, so sets are partitioned by
size and each probes only its own partition and the one below. Prefix filtering: with signatures
ordered rarest first, similar sets share one of the first few, so only that prefix is indexed.
Positional filtering: the later the first shared signature appears in a set, the smaller the other
set must be (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection",
2008). This bound prevents pages that only share boilerplate from becoming candidate pairs.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tickflow.llm.batches import sizes_to_offsets
from tickflow.llm.ordering import numbered
from tickflow.llm.rows import ROW_KEY, join_results, alias_columns, row_key_columns
from tickflow.llm.spot_signatures import SpotSigs, are_similar
from tickflow.plans.components import connected_components
from tickflow.plans.lookups import lookup_table
from tickflow.plans.scratch import apply_checkpointed_steps, materialize

# Maximum posting list length for generating a row per pair. Longer lists are compared in tiles.
SHORT_LIST = 32
# Approximate limits on the number of sets and signatures per tile.
TILE_SETS = 1024
TILE_SIGNATURES = 2**18
# Count signatures in multiple passes so that only a fraction of them is shuffled at a time.
COUNTING_PASSES = 3
_POSTING_LIST_KEYS = ["signature", "copy", "partition"]
_EPSILON = 1e-6


def _find_shared_signatures(sets: DataFrame) -> DataFrame:
    """Return each node's signatures that occur more than once across all sets, rarest first."""
    elements = sets.select("node", "size", explode("signatures").alias("signature"))

    def run_counting_pass(pass_index: int) -> DataFrame:
        bucket = elements.filter(pmod("signature", lit(COUNTING_PASSES)) == pass_index)
        counts = bucket.groupBy("signature").count().filter(col("count") > 1)
        # The counts grow with the corpus, so they are never broadcast.
        with_counts = bucket.join(
            materialize(counts, "spot-counts").hint("merge"), "signature"
        )
        shared_agg = collect_list(struct("count", "signature")).alias("shared")
        by_node = (
            with_counts.repartition("node").groupBy("node", "size").agg(shared_agg)
        )
        return materialize(by_node, "spot-shared")

    pass_results = reduce(
        DataFrame.union, map(run_counting_pass, range(COUNTING_PASSES))
    )
    shared = sort_array(flatten(collect_list("shared"))).alias("shared")
    return pass_results.groupBy("node", "size").agg(shared)


def _build_inverted_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Index each `node` by its rarest shared signatures in every size partition it could match.

    `reach` is the maximum size of a matching set if this is the first signature they share.
    """
    size = col("size")

    def get_size_partition(set_size: Column) -> Column:
        return floor(log(set_size) / -math.log(min(threshold, 0.9)))

    min_match_size = greatest(ceil(size * threshold - _EPSILON), lit(1))
    # Signatures unique to this set sort first and do not need to be indexed.
    shared_count = F.size("shared").alias("rest")
    prefix = F.slice(
        "shared.signature", 1, (shared_count - min_match_size + 1).cast("int")
    )
    max_match_size = floor(
        (col("rest") - col("at")) * (1 + 1 / threshold) - size + _EPSILON
    )
    # Numbering the occurrences of a signature turns the multiset into a set.
    occurrence = row_number().over(
        Window.partitionBy("node", "size", "signature").orderBy("at")
    )
    partitions = sequence(
        get_size_partition(min_match_size), get_size_partition(least("size", "reach"))
    )
    return (
        _find_shared_signatures(sets)
        .filter(shared_count >= min_match_size)
        .select(
            "node", "size", shared_count, posexplode(prefix).alias("at", "signature")
        )
        .withColumns({"reach": max_match_size, "copy": occurrence})
        .select(
            "node",
            "size",
            "reach",
            *_POSTING_LIST_KEYS[:2],
            explode(partitions).alias("partition"),
        )
    )


def _passes_size_filter() -> Column:
    return (col("size") <= col("other.reach")) & (col("other.size") <= col("reach"))


def _find_representative_pairs(index: DataFrame) -> DataFrame:
    """Pair each posting with its list's representative, the set with the highest `reach / size`."""
    reach_ratio = (col("reach") / col("size")).alias("lead")
    representative = F.max(struct(reach_ratio, "node", "size", "reach")).alias("other")
    representatives = materialize(
        index.groupBy(*_POSTING_LIST_KEYS).agg(representative), "spot-leaders"
    )
    return index.join(representatives, _POSTING_LIST_KEYS).filter(_passes_size_filter())


def _size_bound_aggregates() -> list[Column]:
    """Aggregate `size` and `reach` so a group passes the size filter if any of its postings do."""
    return [F.min("size").alias("size"), F.max("reach").alias("reach")]


def _find_multi_cluster_postings(clustered: DataFrame) -> DataFrame:
    """Return postings that may match another cluster, with their list's `length` and `main_root`."""
    cluster_stats = clustered.groupBy(*_POSTING_LIST_KEYS, "root").agg(
        count("*").alias("sets"), *_size_bound_aggregates()
    )
    list_stats = cluster_stats.groupBy(*_POSTING_LIST_KEYS).agg(
        F.max(struct("sets", "root"))["root"].alias("main_root"),
        F.sum("sets").alias("length"),
        struct(*_size_bound_aggregates()).alias("other"),
        count("*").alias("classes"),
    )
    list_stats = lookup_table(
        list_stats.filter(col("classes") > 1).drop("classes"), "spot-lists"
    )
    postings = (
        clustered.join(list_stats, _POSTING_LIST_KEYS)
        .filter(_passes_size_filter())
        .drop("other")
    )
    return materialize(postings, "spot-members")


def _is_outside_main_cluster() -> Column:
    return col("root") != col("main_root")


def _find_remaining_pairs(postings: DataFrame) -> DataFrame:
    """Return cross-cluster candidate pairs from short posting lists that pass the size filter."""
    postings = postings.filter(col("length") <= SHORT_LIST)
    other = struct("node", "size", "reach", "root").alias("other")
    return (
        postings.join(
            postings.filter(_is_outside_main_cluster())
            .select(*_POSTING_LIST_KEYS, other)
            .hint("merge"),
            _POSTING_LIST_KEYS,
        )
        .filter(_passes_size_filter() & (col("root") != col("other.root")))
        .filter(~_is_outside_main_cluster() | (col("node") < col("other.node")))
    )


def _split_groups_by_size(rows: DataFrame, key: str, output_column: str) -> DataFrame:
    """Add `output_column`, a salted hash of `key` that splits groups into roughly tile-sized parts."""
    salt_count = ceil(greatest(count("*") / TILE_SETS, F.sum("size") / TILE_SIGNATURES))
    salt_counts = materialize(
        rows.groupBy(key).agg(salt_count.alias("parts")), "spot-parts"
    )
    salt = pmod(xxhash64(key, "node"), col("parts"))
    return (
        rows.join(salt_counts, key)
        .withColumn(output_column, xxhash64(key, salt))
        .drop("parts")
    )


def _assign_tiles(crowded: DataFrame) -> DataFrame:
    """Return one row per set with its `lists` and a `tile` assigned by its longest posting list."""
    longest_list = F.max(
        struct(
            "length",
            *_POSTING_LIST_KEYS,
            _is_outside_main_cluster().alias("is_outsider"),
        )
    )
    posting = struct(*_POSTING_LIST_KEYS, "reach", "main_root")
    nodes = crowded.groupBy("node", "size", "root").agg(
        xxhash64(longest_list).alias("home"), collect_list(posting).alias("lists")
    )
    return _split_groups_by_size(materialize(nodes, "spot-crowds"), "home", "tile")


def _build_tile_probes(tiled: DataFrame, main_tile_only: bool) -> DataFrame:
    """Pair each `node` outside a list's largest cluster with that list's size-compatible tiles."""
    postings = tiled.select("node", "size", "root", "tile", inline("lists"))
    build_postings = (
        postings.filter(~_is_outside_main_cluster()) if main_tile_only else postings
    )
    root_bounds = F.min("root").alias("first_root"), F.max("root").alias("last_root")
    tile_stats = build_postings.groupBy(*_POSTING_LIST_KEYS, "tile").agg(
        count("*").alias("sets"), *_size_bound_aggregates(), *root_bounds
    )
    stats_struct = struct("sets", "tile", "size", "reach", "first_root", "last_root")
    if main_tile_only:
        tile_stats = tile_stats.groupBy(*_POSTING_LIST_KEYS).agg(
            F.max(stats_struct).alias("other")
        )
    else:
        tile_stats = tile_stats.select(*_POSTING_LIST_KEYS, stats_struct.alias("other"))
    root = col("root")
    has_other_cluster = (root != col("other.first_root")) | (
        root != col("other.last_root")
    )
    return (
        postings.filter(_is_outside_main_cluster())
        .join(lookup_table(tile_stats, "spot-cells"), _POSTING_LIST_KEYS)
        .filter(_passes_size_filter() & has_other_cluster)
        .select("node", "size", "root", "other.tile")
        .distinct()
    )


def _multiset_to_set(signatures: pa.Array) -> np.ndarray:
    """Convert a sorted multiset of signatures to a set by numbering each occurrence."""
    values = signatures.to_numpy().view(np.uint32).astype(np.int64)
    return values << 32 | np.arange(len(values)) - values.searchsorted(values)


def _find_tile_edges(
    build_side: pa.Array, probe_side: pa.Array, threshold: float
) -> pa.RecordBatch:
    """Merge clusters of similar probe and build sets, mapping each merged root to the smallest."""
    build_sets = [
        _multiset_to_set(row.values) for row in build_side.field("signatures")
    ]
    sizes = np.array(list(map(len, build_sets)))
    elements = np.concatenate(build_sets)
    order = elements.argsort()
    elements = elements[order]
    set_indices = np.repeat(np.arange(len(build_sets)), sizes)[order]
    initial_roots = np.concatenate([build_side.field("root"), probe_side.field("root")])
    roots = initial_roots.copy()
    for probe_index, row in enumerate(probe_side.field("signatures"), len(build_sets)):
        is_unmerged = roots[: len(build_sets)] != roots[probe_index]
        if not is_unmerged.any():
            continue
        probe_set = _multiset_to_set(row.values)
        starts = elements.searchsorted(probe_set)
        counts = elements.searchsorted(probe_set, "right") - starts
        positions = np.repeat(
            starts - sizes_to_offsets(counts)[:-1], counts
        ) + np.arange(counts.sum())
        overlap = np.bincount(set_indices[positions], minlength=len(build_sets))
        is_similar = overlap / (sizes + len(probe_set) - overlap) >= threshold
        roots_to_merge = np.append(
            roots[: len(build_sets)][is_similar & is_unmerged], roots[probe_index]
        )
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    is_changed = initial_roots != roots
    nodes, first_indices = np.unique(initial_roots[is_changed], return_index=True)
    return pa.record_batch({"node": nodes, "other": roots[is_changed][first_indices]})


def _find_skewed_list_edges(
    crowded: DataFrame, sets: DataFrame, threshold: float, main_tile_only: bool
) -> DataFrame:
    """Return edges between the roots of clusters that match in long posting lists.

    Each set probes a whole tile at once and yields one edge per matching cluster, however many of
    that cluster's sets it matches. With `main_tile_only`, it probes just one tile of each list's
    largest cluster.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for build_side, probe_side in zip(batch["hosts"], batch["guests"]):
                yield _find_tile_edges(build_side.values, probe_side.values, threshold)

    def collect_signatures(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
        rows = sets.join(
            lookup_table(rows.select("node", "root", *keys), f"spot-{name}"), "node"
        )
        return rows.groupBy(*keys).agg(
            collect_list(struct("root", "signatures")).alias(name)
        )

    tiled = _assign_tiles(crowded)
    probes = materialize(_build_tile_probes(tiled, main_tile_only), "spot-visits")
    if probes.isEmpty():
        return probes.select("node", col("root").alias("other"))
    build_side = collect_signatures(
        tiled.join(probes.select("tile").distinct(), "tile"), ["tile"], "hosts"
    )
    probe_side = collect_signatures(
        _split_groups_by_size(probes, "tile", "party"), ["tile", "party"], "guests"
    )
    # Many probe groups may join the same tile, so repartition before comparing to avoid skew.
    tile_pairs = (
        probe_side.join(build_side.hint("merge"), "tile")
        .repartition("party")
        .select("hosts", "guests")
    )
    return materialize(
        tile_pairs.mapInArrow(compare_tiles, "node long, other long"), "spot-links"
    )


def _verified(meetings: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Keep candidate pairs that meet `threshold`, shuffling signatures once per distinct pair."""
    endpoints = "node", "other.node"
    pairs = meetings.select(
        least(*endpoints).alias("node"), greatest(*endpoints).alias("other")
    )
    pairs = materialize(
        pairs.filter(col("node") != col("other")).distinct(), "spot-pairs"
    )
    nodes = pairs.select(explode(array("node", "other")).alias("node")).distinct()
    candidate_sets = sets.join(lookup_table(nodes, "spot-nodes"), "node").select(
        "node", "signatures"
    )
    edges = (
        pairs.join(candidate_sets.hint("merge"), "node")
        .join(candidate_sets.toDF("other", "other_signatures").hint("merge"), "other")
        .filter(are_similar("signatures", "other_signatures", threshold))
    )
    return materialize(edges.select("node", "other"), "spot-links")


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _find_similarity_edges(
    index: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return edges (`node`, `other`) with the same connected components as all similar pairs."""
    initial_roots = connected_components(
        _verified(_find_representative_pairs(index), sets, threshold), "node", "other"
    )
    postings = _find_multi_cluster_postings(
        materialize(_with_roots(index, initial_roots), "spot-classes")
    )
    edge_dfs = [initial_roots.toDF("node", "other")]
    is_long_list = col("length") > SHORT_LIST
    if not (skewed_postings := postings.filter(is_long_list)).isEmpty():
        main_tile_edges = _find_skewed_list_edges(
            skewed_postings, sets, threshold, main_tile_only=True
        )
        merged_roots = connected_components(main_tile_edges, "node", "other").toDF(
            "root", "merged"
        )
        edge_dfs.append(merged_roots.toDF("node", "other"))
        clustered = postings.join(merged_roots, "root", "left")
        clustered = clustered.select(
            *index.columns, coalesce("merged", "root").alias("root")
        )
        postings = _find_multi_cluster_postings(clustered)
        if not (skewed_postings := postings.filter(is_long_list)).isEmpty():
            edge_dfs.append(
                _find_skewed_list_edges(
                    skewed_postings, sets, threshold, main_tile_only=False
                )
            )
    edge_dfs.append(_verified(_find_remaining_pairs(postings), sets, threshold))
    return reduce(DataFrame.union, edge_dfs)


def _cluster_documents(docs: DataFrame, threshold: float, spots: SpotSigs) -> DataFrame:
    """Return the row keys and `class_id` of documents in non-singleton clusters."""
    fingerprints = docs.select(
        *alias_columns(row_key_columns()),
        "doc_id",
        spots.signature_set("text").alias("set"),
    )
    fingerprints = numbered(
        fingerprints.select(*ROW_KEY, "doc_id", "set.*"), "spot-fingerprints"
    )
    canonical_nodes = fingerprints.groupBy("digest").agg(
        F.min("serial").alias("node"), count("*").alias("rows")
    )
    duplicates = lookup_table(
        canonical_nodes.filter(col("rows") > 1).drop("rows"), "spot-copies"
    )
    fingerprints = fingerprints.join(duplicates, "digest", "left").withColumn(
        "node", coalesce("node", "serial")
    )
    sets = fingerprints.filter(col("node") == col("serial"))

    index = materialize(_build_inverted_index(sets, threshold), "spot-index")
    roots = connected_components(
        _find_similarity_edges(index, sets, threshold), "node", "other"
    )

    clustered = materialize(
        _with_roots(fingerprints.select(*ROW_KEY, "doc_id", "node"), roots),
        "spot-roots",
    )
    clusters = clustered.groupBy("root").agg(
        F.min("doc_id").alias("class_id"), count("*").alias("rows")
    )
    duplicate_clusters = lookup_table(clusters.filter(col("rows") > 1), "spot-ids")
    return (
        clustered.join(duplicate_clusters, "root")
        .select(*ROW_KEY, "class_id")
        .distinct()
    )


def spot_groups(
    docs: DataFrame, threshold: float = 0.8, spots: SpotSigs = SpotSigs()
) -> DataFrame:
    """Add `class_id`, the smallest document id in each near-duplicate cluster.

    Clusters are connected components of fingerprints with Jaccard similarity of at least
    `threshold`. Identical fingerprints share a node, so null texts and texts with no words form one
    cluster. Each posting list is first compared with a single representative, which merges a large
    group of near-duplicates at linear cost. In long lists, sets still outside the largest cluster
    then probe one of its tiles to catch matches the representative missed. Only the remaining sets
    are compared with all other clusters in the list.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    clusters = apply_checkpointed_steps(
        docs, [("spot-groups", lambda rows: _cluster_documents(rows, threshold, spots))]
    )
    class_id = coalesce("class_id", "row.doc_id")
    return join_results(
        docs,
        row_key_columns(),
        lookup_table(clusters, "spot-groups"),
        {"class_id": class_id},
    )
