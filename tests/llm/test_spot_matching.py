"""Tests for fingerprint matching on large clusters and its report. All texts are synthetic."""

import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, left, lit, spark_partition_id, xxhash64

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    create_partitioned_df,
    min_component_ids,
)
from tests.llm.test_near_copies import (
    NEAR_DUPLICATE_ROWS,
    reference_jaccard,
    plain_spots,
)
from tickflow.llm import spot_matching
from tickflow.llm.neighbours import with_next_text
from tickflow.llm.spot_report import fingerprint_report


@pytest.fixture
def meetings(monkeypatch) -> list[int]:
    """Capture the number of candidate pair rows generated by each matching step."""
    counts = []
    original_verify = spot_matching._verified

    def count_and_verify(pairs_df, *args):
        counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(spot_matching, "_verified", count_and_verify)
    return counts


def text_with_signatures(words) -> str:
    """Build a text that produces one signature per input word."""
    return " ".join(f"the {word} x" for word in words)


def test_candidate_pairs_are_bounded_for_boilerplate_and_large_clusters(
    spark, meetings
):
    def build_page(doc_id: int, template_name: str, num_unique: int) -> tuple[int, str]:
        shared_words = (f"{template_name}{n}" for n in range(100 - num_unique))
        return doc_id, text_with_signatures(
            [*shared_words, *(f"own{doc_id}n{n}" for n in range(num_unique))]
        )

    rows = [build_page(n, "menu", 15) for n in range(400)] + [
        build_page(n, "news", 3) for n in range(400, 800)
    ]
    groups = collect_multiset(
        spot_matching.spot_groups(create_partitioned_df(spark, rows)),
        "doc_id",
        "class_id",
    )
    assert groups == Counter((n, min(n, 400)) for n in range(800))
    assert meetings[0] < 400 * 20 and meetings[1] == 0


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_tiled_grouping_of_overlapping_multisets_matches_brute_force(
    spark, monkeypatch, meetings, threshold
):
    monkeypatch.setattr(spot_matching, "TILE_SETS", 2)
    rng = random.Random(5)
    vocabulary = [f"w{n}" for n in range(9 if threshold == 0.8 else 40)]
    texts = [
        text_with_signatures(rng.choices(vocabulary, k=rng.randint(1, 18)))
        for _ in range(300)
    ]
    signatures = list(map(plain_spots, texts))
    ids = list(range(300))
    expected = min_component_ids(
        ids, lambda i, j: reference_jaccard(signatures[i], signatures[j]) >= threshold
    )
    groups_df = spot_matching.spot_groups(
        create_partitioned_df(spark, zip(ids, texts)), threshold
    )
    assert collect_multiset(groups_df, "doc_id", "class_id") == Counter(
        zip(ids, expected)
    )
    assert 30 < len(set(expected)) < 290 and meetings[1] > 0


def generate_cluster_with_outliers(count: int) -> list[str]:
    """Generate near-duplicates missing 2 of 60 shared signatures; every fifth is missing 6 to 8."""
    rng = random.Random(count)

    def generate_variant(doc_id: int) -> str:
        num_missing = 2 if doc_id % 5 else rng.randint(6, 8)
        shared_words = rng.sample([f"w{n}" for n in range(60)], 60 - num_missing)
        return text_with_signatures(
            [*shared_words, *(f"own{doc_id}n{n}" for n in range(min(num_missing, 4)))]
        )

    return list(map(generate_variant, range(count)))


def test_outliers_are_not_paired_with_every_cluster_member(spark, meetings):
    texts = generate_cluster_with_outliers(600)
    signatures = list(map(plain_spots, texts))
    ids = list(range(600))
    expected = min_component_ids(
        ids, lambda i, j: reference_jaccard(signatures[i], signatures[j]) >= 0.8
    )
    groups_df = spot_matching.spot_groups(create_partitioned_df(spark, zip(ids, texts)))
    assert collect_multiset(groups_df, "doc_id", "class_id") == Counter(
        zip(ids, expected)
    )
    assert sum(meetings) < 600 * 10


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_tile_only_matching_preserves_connectivity(
    spark, monkeypatch, meetings, threshold
):
    monkeypatch.setattr(spot_matching, "SHORT_LIST", 1)
    monkeypatch.setattr(spot_matching, "TILE_SIGNATURES", 40)
    rng = random.Random(7)
    vocabulary = [f"w{n}" for n in range(9 if threshold == 0.8 else 40)]
    texts = [
        text_with_signatures(rng.choices(vocabulary, k=rng.randint(1, 18)))
        for _ in range(300)
    ]
    signatures = list(map(plain_spots, texts))
    ids = list(range(300))
    expected = min_component_ids(
        ids, lambda i, j: reference_jaccard(signatures[i], signatures[j]) >= threshold
    )
    groups_df = spot_matching.spot_groups(
        create_partitioned_df(spark, zip(ids, texts)), threshold
    )
    assert collect_multiset(groups_df, "doc_id", "class_id") == Counter(
        zip(ids, expected)
    )
    assert 30 < len(set(expected)) < 290 and meetings[1] == 0


def test_with_next_text_balances_partitions_for_sparse_ids(spark):
    docs = spark.range(6000).select(
        xxhash64("id").alias("doc_id"), F.hex("id").alias("text")
    )
    paired_df = with_next_text(docs, slice_documents=1000)
    rows = sorted(paired_df.select("*", spark_partition_id()).collect())
    assert [row.next_text for row in rows] == [row.text for row in rows[1:] + rows[:1]]
    partition_sizes = Counter(row[-1] for row in rows)
    assert len(partition_sizes) == 6 and max(partition_sizes.values()) < 1300


def test_fingerprint_report_matches_reference(spark):
    rows = EDGE_CASE_ROWS[:-1] + NEAR_DUPLICATE_ROWS[::4]
    sorted_rows = sorted(
        ((n, text or "") for n, text in rows), key=lambda r: (r[0] is not None, r)
    )
    ids, texts = zip(*sorted_rows)
    signatures = list(map(plain_spots, texts))
    groups = min_component_ids(
        ids, lambda i, j: reference_jaccard(signatures[i], signatures[j]) >= 0.8
    )
    expected = Counter()
    for index, (doc_id, text) in enumerate(sorted_rows):
        next_text = texts[(index + 1) % len(texts)]
        edited_text = f"{text} {next_text[:40]}"
        similarities = (
            reference_jaccard(signatures[index], plain_spots(other))
            for other in (edited_text, next_text)
        )
        expected[
            doc_id,
            len(text),
            sha256(edited_text.encode()).hexdigest(),
            *similarities,
            groups[index],
        ] += 1

    edit_expr = concat_ws(" ", "text", left("next_text", lit(40)))
    report_df = fingerprint_report(create_partitioned_df(spark, rows), edit_expr)
    assert (
        collect_multiset(report_df.drop("fingerprint", "edited_fingerprint"), "*")
        == expected
    )
    paired_df = with_next_text(create_partitioned_df(spark, rows), slice_documents=3)
    assert collect_multiset(paired_df, "*") == Counter(
        zip(ids, texts, texts[1:] + texts[:1])
    )
