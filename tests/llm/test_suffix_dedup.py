import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    DETERMINISTIC_SETTINGS,
    collect_multiset,
    create_partitioned_df,
    generate_text,
)
from tickflow.llm import suffix_dedup
from tickflow.llm.batches import sizes_to_offsets
from tickflow.llm.rows import ROW_KEY, utf8
from tickflow.llm.suffix_runs import SUFFIX_DTYPE, SortedRuns, merge_runs
from tickflow.llm.suffix_sampling import Sampler
from tickflow.llm.suffix_tasks import core_census, find_repeats_in_bucket, sorted_runs


def brute_force_duplicate_masks(texts: list[bytes], min_length: int) -> list[bytearray]:
    """Return a mask per text, with 1 for each byte in a window that occurs more than once."""
    window_counts = Counter(
        t[i : i + min_length] for t in texts for i in range(len(t) - min_length + 1)
    )
    masks = [bytearray(len(text)) for text in texts]
    for text, mask in zip(texts, masks):
        for i in range(len(text) - min_length + 1):
            if window_counts[text[i : i + min_length]] > 1:
                mask[i : i + min_length] = b"\1" * min_length
    return masks


def expected_rows(rows, min_length=200) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    result = Counter()
    for (doc_id, _), text, mask in zip(
        rows, texts, brute_force_duplicate_masks(texts, min_length)
    ):
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
        )
        result[
            doc_id, tuple(s for s, _ in spans), tuple(e for _, e in spans), kept_bytes
        ] += 1
    return result


def actual_rows(result_df) -> Counter:
    return collect_multiset(
        result_df, "doc_id", "spans.start", "spans.end", "kept_bytes"
    )


@DETERMINISTIC_SETTINGS
@given(
    st.lists(st.lists(st.text("ab\0", max_size=12), min_size=1), min_size=1, max_size=9)
)
def test_loser_tree_merge_returns_sorted_order_and_lcp_lengths(text_lists):
    runs = [sorted(text.encode() for text in texts) for texts in text_lists]
    all_texts = [text for texts in runs for text in texts]
    run_lcps = [
        len(commonprefix(pair)) for texts in runs for pair in zip([b"", *texts], texts)
    ]
    suffixes = np.array(
        [(n, len(text), 1, 0, 0, 0) for text, n in zip(all_texts, run_lcps)],
        SUFFIX_DTYPE,
    )
    suffix_bytes = np.frombuffer(
        b"".join(b"<" + text[n:] for text, n in zip(all_texts, run_lcps)), np.uint8
    )
    encoded_runs = SortedRuns(
        suffixes, suffix_bytes, sizes_to_offsets(list(map(len, runs)))
    )
    order, merged_lcps = merge_runs(SortedRuns.from_arrow(*encoded_runs.to_arrow()))
    merged = [all_texts[index] for index in order]
    assert merged == sorted(all_texts) and sorted(order) == list(range(len(all_texts)))
    assert list(merged_lcps) == [
        len(commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]


PIECES = [
    generate_text(seed, 14).encode()[:size]
    for seed, size in enumerate([3, 9, 20, 35, 47, 70, 90])
]
PIECES += [b"\0" * 30, b"ab" * 9, b"x"]


@DETERMINISTIC_SETTINGS
@given(
    st.lists(st.lists(st.sampled_from(PIECES), max_size=8), max_size=7),
    st.sampled_from([8, 33, 60, 100]),
    st.booleans(),
    st.sampled_from([1, 3, 2**25]),
)
def test_suffix_tasks_match_brute_force_duplicate_masks(
    text_parts, min_length, split_cores, num_buckets
):
    texts = list(map(b"".join, text_parts))
    keys = pa.array(range(len(texts)), pa.int64())
    full_batch = pa.record_batch(
        [keys, keys, pa.array(texts, pa.binary())], [*ROW_KEY, "text"]
    )
    batches, sampler = [full_batch[:2], full_batch[2:3], full_batch[3:]], Sampler(
        min_length
    )
    for _ in sampler.cores[1:] if split_cores else ():
        cores = [
            core
            for b in core_census(sampler, batches)
            for core in b["core"].to_pylist()
        ]
        hot_cores = np.array(cores[::2], np.int64).view(np.uint64)
        sampler = Sampler(min_length, (*sampler.crowded, hot_cores))

    masks = [bytearray(len(text)) for text in texts]
    if runs := list(sorted_runs(sampler, num_buckets, batches)):
        runs_table = pa.Table.from_batches(runs)
        for bucket in set(runs_table["bucket"].to_pylist()):
            spans = find_repeats_in_bucket(
                sampler, runs_table.filter(pc.field("bucket") == bucket)
            )
            for doc_index, _, start, end in map(dict.values, spans.to_pylist()):
                masks[doc_index][start:end] = b"\1" * (end - start)
    assert masks == brute_force_duplicate_masks(texts, min_length)


def test_remove_repeats_handles_edge_cases_and_min_length_boundary(spark, odd_docs):
    passage = generate_text(20, 100).encode("ascii", "replace").decode()[:300]
    boundary_rows = [
        (1, f"<{passage[:199]}>"),
        (2, f"[{passage[:199]}]"),
        (3, f"({passage[100:]})"),
        (4, f"{{{passage[100:]}}}"),
        # A passage split across adjacent rows must not count as an occurrence.
        (5, "#" * 90 + passage[50:150]),
        (6, passage[150:250] + "+" * 90),
    ]
    docs = odd_docs.unionByName(
        create_partitioned_df(spark, boundary_rows), allowMissingColumns=True
    )
    result_df = suffix_dedup.remove_repeats(docs)
    assert actual_rows(result_df) == expected_rows(EDGE_CASE_ROWS + boundary_rows)
    assert collect_multiset(result_df.filter("doc_id IN (1, 3)"), "spans.end") == {
        ((),): 1,
        ((201,),): 1,
    }
    assert collect_multiset(result_df.filter("doc_id = 100"), "kept_text", "row") == {
        (None, "mine"): 1
    }


def test_passage_shared_by_all_documents_is_split_across_buckets(spark):
    passage = generate_text(0, 45)
    rows = [
        (n, f"{generate_text(n + 1, 9)} {passage} {generate_text(-n - 1, 9)}")
        for n in range(400)
    ]
    docs = create_partitioned_df(spark, rows)
    sampler, _ = suffix_dedup._plan_buckets(docs.select(utf8().alias("text")), 200, 100)
    assert len(sampler.crowded) == 2
    result_df = suffix_dedup.find_repeats(docs, bucket_suffixes=100)
    expected = Counter(row[:3] for row in expected_rows(rows).elements())
    assert collect_multiset(result_df, "doc_id", "spans.start", "spans.end") == expected


def test_kept_text_drops_partial_utf8_characters(spark):
    passage = "".join(chr(0x61 + n * n % 23) + str(n) for n in range(90))
    docs = create_partitioned_df(spark, [(1, f"1{passage}é!"), (2, f"2{passage}è?")])
    actual = collect_multiset(
        suffix_dedup.remove_repeats(docs), "kept_bytes", "kept_text"
    )
    assert actual == {(b"1\xa9!", "1!"): 1, (b"2\xa8?", "2?"): 1}


def test_empty_input_returns_no_rows(no_docs):
    assert not actual_rows(suffix_dedup.remove_repeats(no_docs))
