"""Test product quantisation against a reference Lloyd's algorithm, using synthetic vectors."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    DETERMINISTIC_SETTINGS,
    collect_multiset,
    create_partitioned_df,
    with_conflicting_columns,
)
from tickflow.llm import queries, vector_codes
from tickflow.llm.dual_tree import KDTree, assign
from tickflow.llm.vector_codes import (
    Codebooks,
    decode_vectors,
    encode_vectors,
    train_codebooks,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def find_nearest_centroid(subvector, codebook) -> tuple[int, int]:
    distances = [
        sum((a - b) ** 2 for a, b in zip(subvector, centroid)) for centroid in codebook
    ]
    return distances.index(min(distances)), min(distances)


def reference_quantization(vectors, num_subspaces, num_centroids, iterations=2):
    """Return the codebooks and each vector's code and error. Vectors must be sorted by id."""
    subspace_dim = len(vectors[0]) // num_subspaces
    scaled = [[math.floor(Fraction(x) * 256) for x in vector] for vector in vectors]
    codebooks, assignments = [], []
    for start in range(0, num_subspaces * subspace_dim, subspace_dim):
        subvectors = [vector[start : start + subspace_dim] for vector in scaled]
        codebook = subvectors[:num_centroids]
        for _ in range(iterations):
            clusters = defaultdict(list)
            for subvector in subvectors:
                clusters[find_nearest_centroid(subvector, codebook)[0]].append(
                    subvector
                )
            means = {
                n: [sum(c) // len(members) for c in zip(*members)]
                for n, members in clusters.items()
            }
            codebook = [
                means.get(index, centroid) for index, centroid in enumerate(codebook)
            ]
        codebooks.append(codebook)
        assignments.append(
            [find_nearest_centroid(subvector, codebook) for subvector in subvectors]
        )
    return codebooks, [
        (bytes(n for n, _ in row), sum(d for _, d in row)) for row in zip(*assignments)
    ]


@DETERMINISTIC_SETTINGS
@given(
    st.integers(1, 300),
    st.integers(1, 70),
    st.integers(1, 4),
    st.sampled_from([1, 3, 200]),
)
def test_dual_tree_assignment_matches_brute_force(
    num_points, num_centroids, dim, spread
):
    rng = np.random.default_rng(num_points * num_centroids)
    points, codebook = (
        rng.integers(-spread, spread + 1, (dim, n)) for n in (num_points, num_centroids)
    )
    expected = (
        ((points[:, :, None] - codebook[:, None]) ** 2).sum(axis=0).argmin(axis=1)
    )
    assignment = assign(KDTree(points, 4), KDTree(codebook, 1))
    assert assignment.entries().tolist() == expected.tolist()
    totals = [
        [*points[:, expected == n].sum(axis=1), (expected == n).sum()]
        for n in range(num_centroids)
    ]
    assert assignment.totals().tolist() == totals


def test_clustered_points_are_mostly_assigned_at_node_level():
    rng = np.random.default_rng(0)
    codebook = rng.integers(-5000, 5000, (4, 64))
    points = codebook[:, rng.integers(0, 64, 30_000)] + rng.integers(
        -20, 20, (4, 30_000)
    )
    assignment = assign(KDTree(points, 8), KDTree(codebook, 1))
    assert assignment.slot_entries.size < 30_000 / 10
    assert len(assignment.whole_nodes) < 30_000 / 20


def test_encoding_handles_edge_case_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK_COMPONENTS", 60)
    rng = np.random.default_rng(1)
    valid = [
        (n, (rng.integers(-3, 4, 6) / 512).tolist(), n % 3) for n in range(-5, 120)
    ]
    valid += [valid[-1], (500, [1e300, 0, 0, 0, -2e5, 0], None), (501, [3e5] * 6, 1)]
    valid += [(None, [-0.001] * 6, None)]
    wrong_length = [(-9, [], 0), (-8, [0.5] * 3, 0), (-7, [0.5] * 7, 0)]
    invalid = [
        (-20, None, 0),
        *((-21, [0, 0, 0, 0, 0, x], 0) for x in (None, math.nan, -math.inf)),
    ]
    vectors_df = with_conflicting_columns(
        create_partitioned_df(spark, valid + wrong_length + invalid, VECTOR_SCHEMA)
    )
    vectors_df = vectors_df.selectExpr("*", "1 AS code", "2 AS length")

    codebooks = train_codebooks(vectors_df, parts=3, entries=10)
    expected_codebooks, expected_codes = reference_quantization(
        [vector for _, vector, _ in valid], 3, 10
    )
    assert codebooks.entries == expected_codebooks
    expected_rows = [
        (n, code, e if e < 2**63 else None)
        for (n, *_), (code, e) in zip(valid, expected_codes)
    ]
    expected_rows += [(n, None, None) for n, *_ in wrong_length]
    encoded_df = encode_vectors(vectors_df, codebooks)
    assert collect_multiset(encoded_df, "vec_id", "code", "error") == Counter(
        expected_rows
    )
    assert set(collect_multiset(encoded_df, "score")) == {("mine",)}


def test_few_vectors_become_centroids_and_decode_to_bin_midpoints(spark):
    rows = [
        (1, [0.0, 1.0, -0.001, 0.5], 0),
        (2, [2.0, 2.0, 2.0, 2.0], 0),
        (3, [1.0], 0),
    ]
    vectors_df = create_partitioned_df(spark, rows, VECTOR_SCHEMA)
    codebooks = train_codebooks(vectors_df, parts=2)
    decoded_df = decode_vectors(encode_vectors(vectors_df, codebooks), codebooks)
    assert collect_multiset(decoded_df, "code", "error", "decoded") == Counter(
        [
            (b"\0\0", 0, tuple(n / 512 for n in (1, 513, -1, 257))),
            (b"\1\1", 0, (1025 / 512,) * 4),
            (None, None, None),
        ]
    )


def test_persisted_codebooks_decode_only_valid_codes(spark, tmp_path):
    centroids = [[[0, 1], [2**70, -3]], [[4, 5], [6, 7]]]
    for name, codebooks in (
        ("full", Codebooks(centroids, 1)),
        ("empty", Codebooks([], 256)),
    ):
        codebooks.write(spark, f"{tmp_path}/{name}")
        assert Codebooks.read(spark, f"{tmp_path}/{name}") == codebooks
    expected = {b"\0\1": (0.5, 1.5, 6.5, 7.5), b"\1\0": (2.0**70, -2.5, 4.5, 5.5)}
    codes = [None, b"", b"\0", b"\0\1", b"\0\2", b"\0\0\0", b"\1\0"] * 2
    encoded_df = create_partitioned_df(
        spark, [(code,) for code in codes], "code binary"
    )
    decoded_df = decode_vectors(encoded_df, Codebooks.read(spark, f"{tmp_path}/full"))
    assert collect_multiset(decoded_df, "code", "decoded") == Counter(
        (code, expected.get(code)) for code in codes
    )
    assert set(collect_multiset(decoded_df.filter("code IS NULL"), "decoded")) == {
        (None,)
    }
    assert set(
        collect_multiset(decode_vectors(encoded_df, Codebooks([], 256)), "decoded")
    ) == {(None,)}


@pytest.mark.parametrize("rows, kept", [([], 0), ([(1, None, 0), (2, [0.5], 0)], 1)])
def test_query_handles_table_without_valid_vectors(spark, tmp_path, rows, kept):
    create_partitioned_df(spark, rows, VECTOR_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result = queries.vector_codes(spark, str(tmp_path))
    assert result.collect() == [(2, None, None, None, sha256().hexdigest())] * kept


def test_query_matches_reference_quantization(spark, sample_dir):
    rows = sorted(queries.table(spark, sample_dir, "embeddings").collect())
    codebooks, expected_codes = reference_quantization(
        [row.embedding for row in rows], 16, 64
    )
    digest = sha256(",".join(map(str, np.ravel(codebooks))).encode()).hexdigest()
    error_by_label = Counter()
    for row, (_, error) in zip(rows, expected_codes):
        error_by_label[row.label] += error
    assert sorted(map(tuple, queries.vector_codes(spark, sample_dir).collect())) == [
        (row.vec_id, code.hex(), error, error_by_label[row.label], digest)
        for row, (code, error) in zip(rows, expected_codes)
    ]
