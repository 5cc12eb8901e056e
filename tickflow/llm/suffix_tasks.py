"""Map-side and reduce-side tasks for the shuffle of suffix runs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tickflow.llm.batches import (
    to_python_objects,
    unflatten_binary,
    flatten_binary,
    release_memory,
)
from tickflow.llm.hashing import hash_rows
from tickflow.llm.suffix_runs import (
    SUFFIX_DTYPE,
    SortedRuns,
    merge_runs,
    common_prefix_lengths,
    argsort_rows,
)
from tickflow.llm.suffix_sampling import Sampler, WindowRanges

# Number of suffixes a task sorts at once; each uses about twice the window length in bytes.
SORT_BATCH_SIZE = 2**16
_ENCODE_BATCH_SIZE = 2**12

SHUFFLE_SCHEMA = "bucket long, numbers binary, letters binary, settled binary"
SPAN_SCHEMA = "key_id long, key_text long, start long, end long"
_SPAN_BYTES = 4 * 8


def _batch_window_ranges(
    sampler: Sampler, data: np.ndarray, bounds: np.ndarray
) -> Iterator[WindowRanges]:
    pending, count = [], 0
    for ranges in sampler.stretches(data, bounds):
        pending.append(ranges)
        count += len(ranges.start)
        if count >= SORT_BATCH_SIZE:
            yield WindowRanges(*map(np.concatenate, zip(*pending)))
            pending, count = [], 0
    if count:
        yield WindowRanges(*map(np.concatenate, zip(*pending)))


def _to_big_endian(values: np.ndarray, size: int) -> np.ndarray:
    return values.astype(f">u{size}").view(np.uint8).reshape(-1, size)


def core_census(
    sampler: Sampler, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each window range's core hash and a hash of all its bytes, for skew detection."""
    for batch in batches:
        data, bounds = flatten_binary(batch["text"])
        for ranges in _batch_window_ranges(sampler, data, bounds):
            context_hash = hash_rows(np.hstack(sampler.contexts(data, ranges)))
            yield pa.record_batch(
                {
                    "core": ranges.core_hash.view(np.int64),
                    "context": context_hash.view(np.int64),
                }
            )


def _merge_overlapping_spans(
    keys: np.ndarray, bounds: np.ndarray, start, end
) -> np.ndarray:
    """Merge overlapping buffer ranges and return them as distinct `SPAN_SCHEMA` rows."""
    order = start.argsort()
    start = start[order]
    max_end = np.maximum.accumulate(end[order])
    is_new_span = start >= np.append(0, max_end)[:-1]
    start = start[is_new_span]
    end = max_end[np.roll(is_new_span, -1)]
    doc_index = bounds.searchsorted(start, "right") - 1
    spans = np.column_stack(
        [keys[doc_index], start - bounds[doc_index], end - bounds[doc_index]]
    )
    return np.unique(spans, axis=0)


def sorted_runs(
    sampler: Sampler, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort the sampled suffixes and front-code them as one run per bucket.

    Identical window ranges in a sort batch are known repeats and are deduplicated map-side. One
    copy is shuffled so that other tasks' suffixes can match it, and their spans are distributed
    evenly across the runs in the `settled` column.
    """
    release_memory()
    for batch in batches:
        data, bounds = flatten_binary(batch["text"])
        keys = np.column_stack(
            [batch["key_id"].to_numpy(), batch["key_text"].to_numpy()]
        )
        for ranges in _batch_window_ranges(sampler, data, bounds):
            yield _build_sorted_runs(sampler, buckets, data, bounds, keys, ranges)


def _front_encode(
    sampler: Sampler,
    rows: np.ndarray,
    indices: np.ndarray,
    field_offsets: np.ndarray,
    metadata: np.ndarray,
) -> np.ndarray:
    """Build the shuffle payload for the selected rows: each suffix's left context and tail."""
    positions = np.arange(-sampler.reach_back, sampler.length, dtype=np.int16)
    chunks = []
    for start in range(0, len(indices), _ENCODE_BATCH_SIZE):
        batch_slice = slice(start, start + _ENCODE_BATCH_SIZE)
        _, suffix, _, left_context, _ = np.split(
            rows[indices[batch_slice]], field_offsets, axis=1
        )
        lcp, length, left_length = (
            metadata[name][batch_slice, None] for name in ("shared", "length", "back")
        )
        payload_mask = (
            (positions >= -left_length)
            & (positions < length)
            & ((positions < 0) | (positions >= lcp))
        )
        chunks.append(np.hstack([left_context, suffix])[payload_mask])
    return np.concatenate(chunks)


def _build_sorted_runs(
    sampler: Sampler,
    buckets: int,
    data: np.ndarray,
    bounds: np.ndarray,
    keys: np.ndarray,
    ranges: WindowRanges,
) -> pa.RecordBatch:
    left_context, suffix = sampler.contexts(data, ranges)
    bucket = (ranges.core_hash % np.uint64(buckets)).astype(np.int64)
    length = ranges.end - ranges.anchor
    left_length = ranges.anchor - ranges.start
    fields = [
        _to_big_endian(bucket, 4),
        suffix,
        _to_big_endian(length, 2),
        left_context,
        _to_big_endian(left_length, 2),
    ]
    rows = np.hstack(fields)
    field_offsets = np.cumsum([field.shape[1] for field in fields[:-1]])
    del fields, left_context, suffix
    order = argsort_rows(rows)
    rows = rows[order]
    row_lcp = common_prefix_lengths(rows)
    is_first = row_lcp < rows.shape[1]
    is_duplicate = ~is_first | np.append(~is_first[1:], False)
    duplicates = order[is_duplicate]
    distinct = order[is_first]
    known_spans = _merge_overlapping_spans(
        keys, bounds, ranges.start[duplicates], ranges.end[duplicates]
    )

    length = length[distinct]
    left_length = left_length[distinct]
    bucket = bucket[distinct]
    # Exclude the four-byte bucket id and the suffix's padding from the common prefix length.
    lcp = np.clip(row_lcp[is_first] - 4, 0, np.minimum(length, np.roll(length, 1)))
    doc_index = bounds.searchsorted(ranges.anchor[distinct], "right") - 1
    position = np.where(
        is_duplicate[is_first], -1, ranges.anchor[distinct] - bounds[doc_index]
    )
    suffixes = np.empty(len(distinct), SUFFIX_DTYPE)
    for name, column in zip(
        SUFFIX_DTYPE.names, (lcp, length, left_length, *keys[doc_index].T, position)
    ):
        suffixes[name] = column

    bucket_ids, run_starts = np.unique(bucket, return_index=True)
    payload = _front_encode(
        sampler, rows, np.flatnonzero(is_first), field_offsets, suffixes
    )
    metadata, payload = SortedRuns(
        suffixes, payload, np.append(run_starts, len(distinct))
    ).to_arrow()
    span_offsets = np.arange(len(bucket_ids) + 1) * len(known_spans) // len(bucket_ids)
    known_spans = unflatten_binary(
        np.frombuffer(known_spans.tobytes(), np.uint8), span_offsets * _SPAN_BYTES
    )
    return pa.record_batch(
        [bucket_ids, metadata, payload, known_spans.cast(pa.binary())],
        ["bucket", "numbers", "letters", "settled"],
    )


def _find_repeated_offsets(
    window_length: int,
    lcp: np.ndarray,
    length: np.ndarray,
    left_length: np.ndarray,
    left_context: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max backward offset of a repeated window per sorted suffix, or -1 if none.

    The window starting `offset` bytes before a suffix is repeated if another suffix has the same
    `offset` bytes of left context and matches the rest of the window. Suffixes with such a common
    prefix are adjacent in merged order, and matching left contexts are adjacent when sorted by
    their reversed bytes.
    """
    reversed_context = np.column_stack(
        [left_context[:, ::-1], np.zeros(len(left_context), np.uint8)]
    )
    order = argsort_rows(reversed_context)
    context_lcp = common_prefix_lengths(reversed_context[order])
    rank = order.argsort()
    min_offset, max_offset = np.full((2, len(lcp)), -1)
    for offset in range(left_length.max() + 1):
        candidates = np.flatnonzero(
            (left_length >= offset) & (length >= window_length - offset)
        )
        suffix_group = np.cumsum(lcp < window_length - offset)[candidates]
        context_group = np.cumsum(context_lcp < offset)[rank[candidates]]
        _, group_ids, counts = np.unique(
            suffix_group << 32 | context_group, return_inverse=True, return_counts=True
        )
        repeated = candidates[counts[group_ids] > 1]
        max_offset[repeated] = offset
        min_offset[repeated[min_offset[repeated] < 0]] = offset
    return min_offset, max_offset


def find_repeats_in_bucket(sampler: Sampler, bucket_table: pa.Table) -> pa.Table:
    """Merge a bucket's runs and return the span covered by repeated windows in each range."""
    release_memory()
    runs = SortedRuns.from_arrow(bucket_table["numbers"], bucket_table["letters"])
    order, lcp = merge_runs(runs)
    spans = np.frombuffer(
        b"".join(to_python_objects(bucket_table["settled"])), np.int64
    ).reshape(-1, 4)

    shares_core = lcp >= sampler.cores[0]
    is_candidate = shares_core | np.append(shares_core[1:], False)
    if is_candidate.any():
        candidates = order[is_candidate]
        _, length, left_length, *keys, position = (
            runs.suffixes[name][candidates].astype(np.int64)
            for name in SUFFIX_DTYPE.names
        )
        left_context = runs.before(candidates, sampler.reach_back)
        min_offset, max_offset = _find_repeated_offsets(
            sampler.length, lcp[is_candidate], length, left_length, left_context
        )
        # Every window in a range contains its anchor, so the repeated windows form a single span.
        candidate_spans = np.column_stack(
            [*keys, position - max_offset, position - min_offset + sampler.length]
        )
        spans = np.concatenate(
            [spans, candidate_spans[(min_offset >= 0) & (position >= 0)]]
        )
    return pa.table(list(spans.T.copy()), names=["key_id", "key_text", "start", "end"])
