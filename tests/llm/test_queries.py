"""Compare named query output with pure-Python references on edge cases. All texts are synthetic."""

import math
import re
import struct
import zlib
from collections import Counter
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    create_partitioned_df,
    generate_text,
    min_component_ids,
)
from tests.llm.test_filters import reference_contamination
from tests.llm.test_near_copies import lower_ascii, plain_simhash
from tests.llm.test_suffix_dedup import brute_force_duplicate_masks
from tickflow.llm import queries
from tickflow.llm.batches import get_tokenizer_path
from tickflow.llm.quality_features import vectorize

PASSAGE = generate_text(1, 70)
ITEM = generate_text(2, 15)
LICENCES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed // 2, 60) for seed in range(20, 50)),
    *(f"BUY {seed} $$$ NOW !!! " * 5 for seed in range(10)),
    *(
        f"{generate_text(seed, 30)} {PASSAGE} {generate_text(-seed, 9)}"
        for seed in (60, 61)
    ),
    f"{generate_text(62, 200)} {ITEM}",
    "MIT License, or CC-BY cc by; not the mit licenses, but the GNU General\nPublic License",
    "x apache_license é apache é license",
    "".join(sha256(bytes([n])).hexdigest() for n in range(250)),
]
ROWS = [(7 * i - 20, text) for i, text in enumerate(TEXTS)]
IDS = [doc_id for doc_id, _ in ROWS]
WHOLE = [text or "" for text in TEXTS]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, int("$$$" not in text)) for doc_id, text in zip(IDS, WHOLE)]
    tables = {
        "documents": create_partitioned_df(spark, ROWS),
        "labels": create_partitioned_df(spark, labels, "doc_id long, quality int"),
        "benchmark": create_partitioned_df(
            spark, [(0, ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def assert_rows(result_df, expected):
    """Assert that `result_df` matches the `expected` rows, each prefixed with its document ID."""
    assert collect_multiset(result_df, "*") == Counter(
        (doc_id, *row) for doc_id, row in zip(IDS, expected, strict=True)
    )


def test_repeated_passages(spark, data_dir):
    def build_expected_row(text: bytes, mask: bytearray) -> tuple:
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
        )
        return (
            len(text),
            sum(mask),
            len(re.findall(b"\1+", mask)),
            sha256(kept_bytes).hexdigest(),
        )

    texts = [text.encode() for text in WHOLE]
    assert_rows(
        queries.repeated_passages(spark, data_dir),
        map(build_expected_row, texts, brute_force_duplicate_masks(texts, 200)),
    )


def test_piece_ids(spark, data_dir):
    reference_tokenizer = SentencePieceProcessor(
        get_tokenizer_path(queries.PIECE_MODEL)
    )
    encoded = zip(reference_tokenizer.encode(WHOLE), WHOLE)
    expected = [
        (tuple(ids), len(ids), reference_tokenizer.decode(ids) == text)
        for ids, text in encoded
    ]
    assert_rows(queries.piece_ids(spark, data_dir), expected)


def test_simhash_components(spark, data_dir):
    fingerprints = list(map(plain_simhash, TEXTS))
    groups = min_component_ids(
        IDS, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 3
    )
    expected = zip((f"{bits:016x}" for bits in fingerprints), groups)
    assert_rows(queries.simhash_components(spark, data_dir), expected)


def test_token_counts_and_files(spark, data_dir):
    reference_tokenizer = Tokenizer.from_file(
        get_tokenizer_path(queries.BYTE_TOKENIZER)
    )
    encoded = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in WHOLE
    ]
    expected_counts = [
        (len(text.encode()), len(ids), len(ids) > 1024)
        for text, ids in zip(WHOLE, encoded)
    ]
    assert_rows(queries.token_counts(spark, data_dir), expected_counts)

    lengths = [len(ids) + 1 for ids in encoded]
    checksums = (
        zlib.crc32(struct.pack(f"<{n}I", *ids, 2)) for n, ids in zip(lengths, encoded)
    )
    expected_index = zip(accumulate(lengths, initial=0), lengths, checksums)
    assert_rows(queries.token_file_index(spark, data_dir), expected_index)


def plain_features(text: str) -> dict:
    """Compute the quality classifier's features without feature hashing."""
    pattern = r"[0-9A-Za-z\x80-\U0010ffff]+|[\n!-/:-@\[-`{-\x7f]+"
    tokens = re.findall(pattern, text)
    words = list(map(lower_ascii, tokens))

    def get_token_shape(index: int, token: str):
        if token.isascii() and not token.isalnum():
            return token
        is_recent_repeat = words[index] in words[max(index - 2, 0) : index]
        return (
            "A" <= token[0] <= "Z",
            "A" <= token[-1] <= "Z",
            "0" <= token[0] <= "9",
            is_recent_repeat,
        )

    ngram_counts = Counter()
    for kind, stream in enumerate(
        [words, [get_token_shape(*token) for token in enumerate(tokens)]]
    ):
        ngram_counts.update((kind, ngram) for ngram in [*stream, *pairwise(stream)])
    return {"constant": 1.0} | {
        ngram: math.sqrt(n / len(tokens)) for ngram, n in ngram_counts.items()
    }


def test_feature_hashing_preserves_dot_products():
    indices, values, offsets = vectorize(pa.array(WHOLE, pa.binary()))
    hashed = [
        dict(zip(indices[start:end], values[start:end]))
        for start, end in pairwise(offsets)
    ]

    def compute_gram_matrix(vectors: list[dict]) -> np.ndarray:
        return np.array(
            [
                [sum(v * b.get(k, 0) for k, v in a.items()) for a in vectors]
                for b in vectors
            ]
        )

    # Allow for occasional hash collisions, which occur even with a million buckets.
    is_close = np.isclose(
        compute_gram_matrix(hashed),
        compute_gram_matrix(list(map(plain_features, WHOLE))),
        rtol=1e-4,
    )
    assert is_close.mean() > 0.97


def test_quality_scores(spark, data_dir):
    weights = queries.fit_quality_model(
        queries.table(spark, data_dir, "documents"), data_dir
    )
    actual = sorted(queries.quality_scores(spark, data_dir).collect())
    for (doc_id, held_out, score, predicted), text in zip(actual, WHOLE, strict=True):
        indices, values, _ = vectorize(pa.array([text], pa.binary()))
        logit = sum(
            float(weights[index]) * float(value)
            for index, value in zip(indices, values)
        )
        assert score == pytest.approx(1 / (1 + math.exp(-logit)), abs=1e-5)
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert predicted == (score >= 0.3) == ("$$$" not in text)


def test_benchmark_leaks(spark, data_dir):
    contamination = (reference_contamination(text, [(0, ITEM)]) for text in TEXTS)
    expected = [(ratio > 0, ratio, item_ids) for item_ids, ratio in contamination]
    assert_rows(queries.benchmark_leaks(spark, data_dir), expected)


def test_license_mentions(spark, data_dir):
    def build_expected_row(text: str) -> tuple:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
        matches = {
            start: label
            for phrase, label in LICENCES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        position_bounds = min(matches, default=None), max(matches, default=None)
        return (
            len(words),
            len(matches),
            *position_bounds,
            ",".join(sorted(set(matches.values()))),
        )

    assert_rows(
        queries.license_mentions(spark, data_dir).drop("labels", "score"),
        map(build_expected_row, WHOLE),
    )
