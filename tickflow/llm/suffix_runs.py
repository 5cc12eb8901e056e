"""Front coding and merging of sorted suffix runs.

The merge uses longest common prefix (LCP) lengths to avoid comparing any byte twice.

Bingmann, Sanders and Schimek, "Communication-efficient string sorting" (2020), and Ng and Kakehi,
"Merging string sequences by longest common prefixes" (2008).
"""

from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from tickflow.llm.batches import to_python_objects, sizes_to_offsets

# Per suffix: its LCP with the previous suffix, its length and its left context length; then its
# document key and its offset in that document, or -1 if it is already a known repeat.
SUFFIX_DTYPE = np.dtype(
    [
        ("shared", "<i2"),
        ("length", "<i2"),
        ("back", "<i2"),
        ("key_id", "<i8"),
        ("key_text", "<i8"),
        ("place", "<i4"),
    ]
)
_BYTEWISE_COMPARE_LIMIT = 4


def _compress(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    compress = zstandard.ZstdCompressor(1).compress
    view = memoryview(data.view(np.uint8))
    return pa.array(
        [compress(view[start:end]) for start, end in pairwise(bounds.tolist())]
    )


def _decompress(frames: pa.Array) -> list[bytes]:
    return list(map(zstandard.ZstdDecompressor().decompress, to_python_objects(frames)))


class SortedRuns(NamedTuple):
    """Non-empty sorted runs of suffixes, stored contiguously.

    As the corpus grows, each task partitions its suffixes into more buckets, and its runs shrink
    to as little as one suffix. Runs are therefore processed together; only compression is per run.
    """

    suffixes: np.ndarray
    # Payload per suffix: its left context, then its tail (the bytes after the `shared` prefix).
    letters: np.ndarray
    # Start offset of each run in `suffixes`, followed by the end offset of the last run.
    bounds: np.ndarray

    def letter_bounds(self) -> np.ndarray:
        tail_lengths = self.suffixes["length"] - self.suffixes["shared"]
        return sizes_to_offsets(tail_lengths.astype(np.int64) + self.suffixes["back"])

    def before(self, indices: np.ndarray, width: int) -> np.ndarray:
        """Return the left context of each selected suffix as a row, left-padded with zeros."""
        left_length = self.suffixes["back"][indices]
        windows = sliding_window_view(np.pad(self.letters, (width, 0)), width)
        rows = windows[self.letter_bounds()[indices] + left_length]
        rows *= np.arange(width, 0, -1) <= left_length[:, None]
        return rows

    def to_arrow(self) -> tuple[pa.Array, pa.Array]:
        """Serialize each run as compressed suffix metadata and a compressed payload."""
        metadata = _compress(self.suffixes, self.bounds * SUFFIX_DTYPE.itemsize)
        return metadata, _compress(self.letters, self.letter_bounds()[self.bounds])

    @classmethod
    def from_arrow(cls, metadata: pa.Array, payload: pa.Array) -> Self:
        records = _decompress(metadata)
        return cls(
            np.frombuffer(b"".join(records), SUFFIX_DTYPE),
            np.frombuffer(b"".join(_decompress(payload)), np.uint8),
            sizes_to_offsets(list(map(len, records))) // SUFFIX_DTYPE.itemsize,
        )


def argsort_rows(rows: np.ndarray) -> np.ndarray:
    """Return the indices that sort a byte matrix's rows lexicographically."""
    return (
        np.ascontiguousarray(rows)
        .view(f"V{rows.shape[1]}")[:, 0]
        .argsort(kind="stable")
    )


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return each row's LCP length with the previous row, or 0 for the first row."""
    differs = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=differs[1:, :-1])
    return differs.argmax(axis=1)


def _extend_match(first: bytes, second: bytes, known_lcp: int) -> int:
    """Return the LCP length, skipping the first `known_lcp` bytes, which are known to match."""
    end = min(len(first), len(second))
    for position in range(known_lcp, min(end, known_lcp + _BYTEWISE_COMPARE_LIMIT)):
        if first[position] != second[position]:
            return position
    rest = slice(known_lcp + _BYTEWISE_COMPARE_LIMIT, end)
    diff_bits = int.from_bytes(first[rest]) ^ int.from_bytes(second[rest])
    return end - (diff_bits.bit_length() + 7) // 8


def merge_runs(runs: SortedRuns) -> tuple[np.ndarray, np.ndarray]:
    """Merge the runs and return the sorted suffix indices and their LCP array.

    Each node of the loser tree stores the LCP of its loser and its winner. Front coding provides
    the LCP of the winner and the next suffix in its run. The candidate with the longer LCP sorts
    first, so only ties require comparing the bytes after the common prefix.
    """
    run_lcps = runs.suffixes["shared"].tolist()
    payload = runs.letters.tobytes()
    offsets = runs.letter_bounds()
    tail_starts = (offsets[:-1] + runs.suffixes["back"]).tolist()
    tail_ends = offsets[1:].tolist()
    cursors = runs.bounds[:-1].tolist()
    ends = runs.bounds[1:].tolist()
    heads = [payload[tail_starts[cursor] : tail_ends[cursor]] for cursor in cursors]
    n_runs = len(heads)
    losers, node_lcps = [None] * n_runs, [0] * n_runs

    def sift_up(run: int, lcp: int) -> tuple[int, int] | None:
        """Update the tree from a run's leaf to the root. An exhausted run has LCP -1 and loses."""
        node = (run + n_runs) >> 1
        while node:
            other_run = losers[node]
            other_lcp = node_lcps[node]
            if other_run is None:
                losers[node] = run
                return None
            if lcp < other_lcp:
                losers[node], node_lcps[node], run, lcp = run, lcp, other_run, other_lcp
            elif lcp == other_lcp >= 0:
                head, other_head = heads[run], heads[other_run]
                node_lcps[node] = mismatch = _extend_match(head, other_head, lcp)
                if other_head[mismatch : mismatch + 1] < head[mismatch : mismatch + 1]:
                    losers[node], run = run, other_run
            node >>= 1
        return run, lcp

    # Build the tree. Insertion stops at the first empty node, so only the last returns a winner.
    run, lcp = [sift_up(run, 0) for run in range(n_runs)][-1]
    order, merged_lcps = [], []
    while lcp >= 0:
        order.append(cursors[run])
        merged_lcps.append(lcp)
        cursor = cursors[run] = cursors[run] + 1
        if cursor == ends[run]:
            run, lcp = sift_up(run, -1)
        else:
            tail = payload[tail_starts[cursor] : tail_ends[cursor]]
            heads[run] = heads[run][: run_lcps[cursor]] + tail
            run, lcp = sift_up(run, run_lcps[cursor])
    return np.array(order), np.array(merged_lcps)
