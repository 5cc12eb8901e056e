import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    create_partitioned_df,
    generate_text,
    min_component_ids,
)
from tickflow.llm import simhash
from tickflow.llm.spot_matching import spot_groups
from tickflow.llm.spot_signatures import COMMON_WORDS, SpotSigs, jaccard, likeness
from tickflow.plans import components, scratch
from tickflow.plans.components import connected_components


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def plain_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def edited(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


NEAR_DUPLICATE_ROWS = [
    (200 + n, edited(generate_text(30 + n % 3, 300), n, n % 13)) for n in range(60)
]


@pytest.fixture(scope="module")
def docs(spark, odd_docs):
    return odd_docs.unionByName(
        create_partitioned_df(spark, NEAR_DUPLICATE_ROWS), allowMissingColumns=True
    )


def test_simhash_groups_match_brute_force(docs):
    ids, texts = zip(*EDGE_CASE_ROWS, *NEAR_DUPLICATE_ROWS)
    fingerprints = list(map(plain_simhash, texts))
    groups = min_component_ids(
        ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 3
    )
    assert len(set(groups)) < len(set(fingerprints))
    expected = Counter(zip(ids, (f"{bits:016x}" for bits in fingerprints), groups))
    assert (
        collect_multiset(
            simhash.simhash_groups(docs), "doc_id", "fingerprint", "component_id"
        )
        == expected
    )

    deduplicated_df = simhash.drop_near_copies(docs)
    assert deduplicated_df.columns == docs.columns
    # ID 7 appears twice because its two unrelated texts form separate groups.
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in [*set(groups), 7]
    )


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each materialized DataFrame."""
    plans, original_store = [], scratch._stored

    def record_plan(df, path):
        plans.append(get_physical_plan(df))
        return original_store(df, path)

    monkeypatch.setattr(scratch, "_stored", record_plan)
    return plans


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_simhash_does_not_broadcast_per_document_tables(spark, stored_plans):
    groups_df = simhash.simhash_groups(
        create_partitioned_df(
            spark, [(1, generate_text(1, 80)), (2, generate_text(2, 80))]
        )
    )
    plans = "".join([*stored_plans, get_physical_plan(groups_df)])
    # Only the oversized bucket counts are broadcast: once for the index and once for its probes.
    broadcast_join_keys = re.findall(
        r"BroadcastHashJoin \[(.*?)\]", re.sub(r"#\d+L?", "", plans)
    )
    assert broadcast_join_keys == ["segment, value"] * 2


def test_connected_components_avoids_broadcast_for_large_graphs(spark, stored_plans):
    count = components.MAX_BROADCAST_NODES + 1
    edges_df = spark.range(count).select(
        (2 * col("id")).alias("one"), expr("one + 1 AS other")
    )
    roots_df = connected_components(
        edges_df.union(edges_df.select("other", "one")), "one", "other"
    )
    assert (
        roots_df.filter("node = root + 1 AND root % 2 = 0").count()
        == roots_df.count()
        == count
    )
    assert stored_plans and "Broadcast" not in "".join(stored_plans)


@pytest.mark.parametrize("distance, segments", [(3, 2), (5, 3)])
def test_dense_clusters_preserve_connectivity(spark, distance, segments):
    rng, fingerprints = random.Random(1), [0, 2**63, 2**64 - 1]
    while len(fingerprints) < 400:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 2))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = list(set(fingerprints))
    signed = [value - (value >> 63 << 64) for value in fingerprints]
    adjacency = [
        [(left ^ right).bit_count() <= distance for right in fingerprints]
        for left in fingerprints
    ]
    expected = min_component_ids(signed, lambda i, j: adjacency[i][j])
    nodes_df = create_partitioned_df(spark, zip(signed), "bits long")
    edges_df = simhash.find_near_duplicate_edges(
        nodes_df, distance, segments, row_size=2
    )
    roots = collect_multiset(
        connected_components(edges_df, "one", "other"), "node", "root"
    )
    assert roots == Counter(
        pair for pair in zip(signed, expected) if pair[0] != pair[1]
    )


def plain_spots(text: str | None) -> Counter:
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", lower_ascii(text))
    anchor_flags = [word in COMMON_WORDS for word in words]
    signatures, next_words = Counter(), ()
    for word, is_anchor in zip(words[::-1], anchor_flags[::-1]):
        if is_anchor or True not in anchor_flags:
            signatures[word, *next_words] += 1
        if not is_anchor:
            next_words = (word, *next_words[:1])
    return signatures


def reference_jaccard(left: Counter, right: Counter) -> float:
    return 1.0 if left == right else (left & right).total() / (left | right).total()


def test_signature_combines_anchor_with_next_content_words():
    texts = ["The cat of a DOG, barks!", "menu | the cat dog", "the cat bird", "only a"]
    first, second, third, last = (
        SpotSigs().fingerprints(pa.array(texts, pa.binary())).to_pylist()
    )
    assert (len(first), len(second), len(last)) == (24, 8, 8)
    assert (jaccard(first, second), jaccard(first, third)) == (1 / 3, 0)
    assert jaccard(first, second, threshold=0.5) == 0
    assert (jaccard(None, ""), jaccard("", first)) == (1, 0)


def test_fingerprint_similarity_matches_reference_jaccard(spark):
    texts = [text for _, text in EDGE_CASE_ROWS[:-1] + NEAR_DUPLICATE_ROWS[::3]]
    pairs = list(zip(range(len(texts)), texts, texts[1:] + texts[:1]))
    pairs_df = create_partitioned_df(spark, pairs, "n long, one string, other string")
    spot_sigs = SpotSigs()
    stepwise_similarity = likeness(
        spot_sigs.fingerprint("one"), spot_sigs.fingerprint("other")
    )
    direct_similarity = spot_sigs.compare(col("one"), col("other"))["likeness"][0]
    expected = [
        (n, reference_jaccard(plain_spots(left), plain_spots(right)))
        for n, left, right in pairs
    ]
    assert (
        collect_multiset(pairs_df, "n", stepwise_similarity)
        == collect_multiset(pairs_df, "n", direct_similarity)
        == Counter(expected)
    )


def test_spot_groups_match_brute_force(docs):
    ids, texts = zip(*EDGE_CASE_ROWS, *NEAR_DUPLICATE_ROWS)
    signatures = list(map(plain_spots, texts))
    expected = min_component_ids(
        ids, lambda i, j: reference_jaccard(signatures[i], signatures[j]) >= 0.8
    )
    assert collect_multiset(spot_groups(docs), "doc_id", "class_id") == Counter(
        zip(ids, expected)
    )


def test_empty_input_returns_no_rows(no_docs):
    for operator in (simhash.simhash_groups, simhash.drop_near_copies, spot_groups):
        assert operator(no_docs).isEmpty()
