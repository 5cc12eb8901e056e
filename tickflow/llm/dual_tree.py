"""Assign integer points to their nearest codebook entries using dual k-d tree traversal.

See Curtin, "A dual-tree algorithm for fast k-means clustering with large k" (2017). Each node of the
query tree (points) is paired with the nodes of the reference tree (codebook) that may contain the
nearest entry for one of its points. Bounds are vectorized over all pairs in a level. A node with
one remaining candidate is assigned in bulk using its cached sums; per-point distances are only
computed for unresolved leaves.

Arrays have one row per dimension. All arithmetic uses integers, so ties are exact.
"""

from dataclasses import dataclass

import numpy as np

ROOT = 1


def _aggregate_bottom_up(leaf_values: np.ndarray, merge: np.ufunc) -> np.ndarray:
    """Aggregate leaf values up the tree, returning one value per node along the last axis."""
    levels = [leaf_values]
    while levels[0].shape[-1] > 1:
        levels.insert(0, merge(levels[0][..., ::2], levels[0][..., 1::2]))
    return np.concatenate([levels[0], *levels], axis=-1)


class KDTree:
    """A complete k-d tree in which node n has children 2n and 2n + 1.

    Leaves are padded to equal size with zero-weight copies of points.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.points, self.size = points, points.shape[1]
        self.depth = ((self.size - 1) // leaf_size).bit_length()
        self.first_leaf = 2**self.depth
        slots = np.arange(self.size + -self.size % self.first_leaf)[None]
        for _ in range(self.depth):
            node_points = points.take(slots, axis=1, mode="wrap")
            split_dims = (node_points.max(axis=2) - node_points.min(axis=2)).argmax(
                axis=0
            )
            split_order = node_points[split_dims, np.arange(len(slots))].argpartition(
                slots.shape[1] // 2
            )
            slots = np.take_along_axis(slots, split_order, axis=1).reshape(
                2 * len(slots), -1
            )

        # Per leaf and slot: point index, coordinates, and sum terms (coordinates and a count of 1).
        self.members = slots % self.size
        self.leaf_points = points.take(self.members, axis=1)
        ones = np.ones_like(self.leaf_points[:1])
        self.leaf_terms = np.concatenate([self.leaf_points, ones]) * (slots < self.size)
        # Per node: bounding box, term sums and minimum point index.
        self.low = _aggregate_bottom_up(self.leaf_points.min(axis=2), np.minimum)
        self.high = _aggregate_bottom_up(self.leaf_points.max(axis=2), np.maximum)
        self.sums = _aggregate_bottom_up(self.leaf_terms.sum(axis=2), np.add)
        self.first = _aggregate_bottom_up(self.members.min(axis=1), np.minimum)


@dataclass(frozen=True)
class Assignment:
    """The codebook entry for each bulk-assigned node and for each slot of the remaining leaves."""

    tree: KDTree
    entry_count: int
    whole_nodes: np.ndarray
    node_entries: np.ndarray
    open_leaves: np.ndarray
    slot_entries: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the coordinate sums of each entry's assigned points, followed by their count."""
        totals = np.zeros((len(self.tree.sums), self.entry_count), self.tree.sums.dtype)
        for total, sums, terms in zip(
            totals, self.tree.sums, self.tree.leaf_terms, strict=True
        ):
            np.add.at(total, self.node_entries, sums[self.whole_nodes])
            np.add.at(total, self.slot_entries.ravel(), terms[self.open_leaves].ravel())
        return totals.T

    def entries(self) -> np.ndarray:
        """Return the index of the codebook entry assigned to each point."""
        tree = self.tree
        by_node = np.zeros(2 * tree.first_leaf, np.int64)
        by_node[self.whole_nodes] = self.node_entries
        for width in 2 ** np.arange(tree.depth):
            by_node[2 * width : 4 * width] += by_node[width : 2 * width].repeat(2)
        by_point = np.empty(tree.size, np.int64)
        by_point[tree.members] = by_node[tree.first_leaf :, None]
        by_point[tree.members[self.open_leaves]] = self.slot_entries
        return by_point


def _find_node_runs(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and length of each run of equal node IDs."""
    starts = np.flatnonzero(np.diff(nodes, prepend=0))
    return starts, np.diff(starts, append=len(nodes))


def _argmin_per_run(
    distances: np.ndarray, entry_ids: np.ndarray, starts: np.ndarray, entry_count: int
):
    """Return the index of the nearest entry in each run, breaking ties by lowest index."""
    return (
        np.minimum.reduceat(distances * entry_count + entry_ids, starts) % entry_count
    ).astype(np.int64)


def _may_contain_nearest(
    query_tree: KDTree, nodes: np.ndarray, ref_tree: KDTree, ref_nodes: np.ndarray
) -> np.ndarray:
    """Check if each reference node may hold the nearest entry for a point in its query node's box.

    A query node's best candidate is the entry with the smallest upper bound on distance. A point's
    squared distance to the reference box minus its squared distance to that candidate is concave
    along each axis, so the minimum is at a corner.
    """
    starts, lengths = _find_node_runs(nodes)
    bounds = query_tree.low.take(nodes, axis=1), query_tree.high.take(nodes, axis=1)
    entry_ids = ref_tree.first[ref_nodes]
    ref_points = ref_tree.points.take(entry_ids, axis=1)
    max_distances = np.maximum(*((bound - ref_points) ** 2 for bound in bounds)).sum(
        axis=0
    )
    best_ids = _argmin_per_run(max_distances, entry_ids, starts, ref_tree.size).repeat(
        lengths
    )

    best_points = ref_tree.points.take(best_ids, axis=1)
    low = ref_tree.low.take(ref_nodes, axis=1)
    high = ref_tree.high.take(ref_nodes, axis=1)
    margins = (
        (bound - bound.clip(low, high)) ** 2 - (bound - best_points) ** 2
        for bound in bounds
    )
    min_margin = np.minimum(*margins).sum(axis=0)
    return (min_margin < 0) | ((min_margin == 0) & (entry_ids <= best_ids))


def assign(query_tree: KDTree, ref_tree: KDTree) -> Assignment:
    """Assign each point in `query_tree` to its nearest in `ref_tree`, which needs leaf size 1."""
    nodes = ref_nodes = np.array([ROOT])
    resolved_nodes, node_entries = [], []
    for level in range(max(query_tree.depth, ref_tree.depth) + 1):
        is_candidate = _may_contain_nearest(query_tree, nodes, ref_tree, ref_nodes)
        nodes = nodes[is_candidate]
        ref_nodes = ref_nodes[is_candidate]
        lengths = _find_node_runs(nodes)[1]
        is_resolved = (lengths.repeat(lengths) == 1) & (
            ref_nodes >= ref_tree.first_leaf
        )
        resolved_nodes.append(nodes[is_resolved])
        node_entries.append(ref_tree.first[ref_nodes[is_resolved]])
        nodes = nodes[~is_resolved]
        ref_nodes = ref_nodes[~is_resolved]
        if level < ref_tree.depth:
            nodes = nodes.repeat(2)
            ref_nodes = (2 * ref_nodes[:, None] + [0, 1]).ravel()
        if level < query_tree.depth:
            nodes = np.concatenate([2 * nodes, 2 * nodes + 1])
            ref_nodes = np.tile(ref_nodes, 2)

    starts = _find_node_runs(nodes)[0]
    leaves = nodes - query_tree.first_leaf
    entry_ids = ref_tree.first[ref_nodes, None]
    diffs = query_tree.leaf_points.take(leaves, axis=1) - ref_tree.points.take(
        entry_ids, axis=1
    )
    slot_entries = _argmin_per_run(
        (diffs**2).sum(axis=0), entry_ids, starts, ref_tree.size
    )
    node_assignments = np.concatenate(resolved_nodes), np.concatenate(node_entries)
    return Assignment(
        query_tree, ref_tree.size, *node_assignments, leaves[starts], slot_entries
    )
