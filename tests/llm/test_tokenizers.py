import base64
import json
import random
import struct
import tracemalloc
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    DETERMINISTIC_SETTINGS,
    collect_multiset,
    create_partitioned_df,
    generate_text,
)
from tickflow.llm import simple8b, tokenizing, word_memo
from tickflow.llm.batches import get_tokenizer_path
from tickflow.llm.piece_model import SentencePieceModel
from tickflow.llm.pieces import decode_pieces, encode_pieces
from tickflow.llm.token_counts import count_tokens
from tickflow.llm.token_files import read_token_files, write_token_files
from tickflow.llm.token_shards import ShardReader, ShardWriter

BYTE_BPE = get_tokenizer_path("byte_bpe_50k.json")
PIECES = get_tokenizer_path("piece_bpe_32k.model")
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000.,!'sathe1é日\u2581🙂\0",
    *["  ", " " * 17, "'ll", "ing", " the", "<|endoftext|>"],
]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
TEXT_BATCH_STRATEGY = st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), max_size=6)


@pytest.fixture(scope="module")
def byte_bpe():
    reference_tokenizer = Tokenizer.from_file(BYTE_BPE)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def memo():
    return tokenizing._load_json_tokenizer(Path(BYTE_BPE).read_bytes())


def build_unigram_model() -> bytes:
    """Build a serialized synthetic unigram model without byte fallback."""

    def encode_field(field_number: int, value: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(value)]) + value

    pieces = "▁ a t h e s i n g 1 . ▁t th he the ▁the ▁a at in ing ng ▁▁ as".split()
    entries = [encode_field(1, b"<unk>") + b"\x18\x02"] + [
        encode_field(1, piece.encode()) + b"\x15" + struct.pack("<f", -2 - 1.37**i % 3)
        for i, piece in enumerate(pieces)
    ]
    normalizer = encode_field(1, b"identity") + b"\x18\x01\x20\x00"
    return b"".join(encode_field(1, entry) for entry in entries) + encode_field(
        3, normalizer
    )


@pytest.fixture(scope="module", params=["bpe", "unigram"])
def piece_models(request):
    model_bytes = (
        Path(PIECES).read_bytes() if request.param == "bpe" else build_unigram_model()
    )
    return (
        SentencePieceModel(model_bytes),
        SentencePieceProcessor(model_proto=model_bytes),
        request.param,
    )


def split(ids, offsets) -> list[list[int]]:
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def to_binary_array(texts) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.binary())


@settings(DETERMINISTIC_SETTINGS, max_examples=300)
@given(TEXT_BATCH_STRATEGY)
def test_splitting_texts_preserves_token_ids(memo, byte_bpe, texts):
    expected = list(map(byte_bpe, texts))
    assert split(*memo.encode(to_binary_array(texts))) == expected
    assert memo.lengths(to_binary_array(texts)).tolist() == list(map(len, expected))


def test_encodes_multi_chunk_text_when_cache_is_full(memo, byte_bpe, monkeypatch):
    monkeypatch.setattr(word_memo, "CHUNK_BYTES", 500)
    monkeypatch.setattr(word_memo, "MEMO_BYTES", 0)
    texts = [generate_text(1, 900), "", generate_text(2, 30)]
    assert split(*memo.encode(to_binary_array(texts))) == list(map(byte_bpe, texts))
    assert memo.lengths(to_binary_array(texts)).tolist() == [
        len(byte_bpe(text)) for text in texts
    ]


def test_only_standard_byte_level_tokenizers_support_splitting():
    for name, can_split in (("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)):
        config = json.loads(Path(get_tokenizer_path(name)).read_bytes())
        assert tokenizing._uses_byte_level_regex(config) == can_split


@settings(DETERMINISTIC_SETTINGS, max_examples=300)
@given(TEXT_BATCH_STRATEGY)
def test_viterbi_token_ids_match_sentencepiece(piece_models, texts):
    model, reference_tokenizer, model_type = piece_models
    ids, offsets = model.encode(to_binary_array(texts))
    expected = [reference_tokenizer.encode(text) for text in texts]
    if model_type == "bpe":
        assert split(ids, offsets) == expected
    else:
        # Ignore order: permutations of the same pieces score equally, so rounding breaks the tie.
        assert list(map(sorted, split(ids, offsets))) == list(map(sorted, expected))
    assert model.decode(ids, offsets) == [
        reference_tokenizer.decode(row) for row in expected
    ]


def test_peak_memory_is_bounded_for_long_text_without_whitespace():
    reference_tokenizer = SentencePieceProcessor(PIECES)
    model = SentencePieceModel(reference_tokenizer.serialized_model_proto())
    blob = base64.b64encode(random.Random(0).randbytes(300)).decode() * 150
    model.encode(to_binary_array([blob[:900]]))
    tracemalloc.start()
    ids, _ = model.encode(to_binary_array([blob]))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ids.tolist() == reference_tokenizer.encode(blob)
    assert peak_bytes < 25 * len(blob)


def test_sentencepiece_round_trip_on_edge_case_rows(spark, odd_docs, no_docs):
    reference_tokenizer = SentencePieceProcessor(model_file=PIECES)
    encoded_df = encode_pieces(odd_docs, PIECES)
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    expected = [
        (n, tuple(reference_tokenizer.encode(text)), "\u2581" not in text)
        for n, text in texts
    ]
    assert collect_multiset(encoded_df, "doc_id", "ids", "round_trip") == Counter(
        expected
    )
    decoded = collect_multiset(decode_pieces(encoded_df, PIECES), "doc_id", "text")
    assert decoded == Counter((n, text.replace("\u2581", " ")) for n, text in texts)
    malformed_df = create_partitioned_df(
        spark, [(None,), ([1, 2],), ([None, 10**6],), ([3 + 0xC3],)], "ids array<int>"
    )
    decoded_malformed = collect_multiset(decode_pieces(malformed_df, PIECES), "text")
    assert decoded_malformed == {("",): 2, ("⁇  ⁇ ",): 1, ("\ufffd",): 1}
    assert not collect_multiset(encode_pieces(no_docs, PIECES), "ids")


def test_token_counts(odd_docs, no_docs, byte_bpe):
    columns = "doc_id", "n_bytes", "n_tokens", "over_limit"
    actual = collect_multiset(count_tokens(odd_docs, BYTE_BPE, limit=1), *columns)
    sizes = [
        (n, len((text or "").encode()), len(byte_bpe(text)))
        for n, text in EDGE_CASE_ROWS
    ]
    assert actual == Counter((*row, row[2] > 1) for row in sizes)
    reference_tokenizer = SentencePieceProcessor(model_file=PIECES)
    expected = Counter(
        (n, len(reference_tokenizer.encode(text or ""))) for n, text in EDGE_CASE_ROWS
    )
    assert (
        collect_multiset(count_tokens(odd_docs, PIECES), "doc_id", "n_tokens")
        == expected
    )
    assert not collect_multiset(count_tokens(no_docs, BYTE_BPE), "n_tokens")


@DETERMINISTIC_SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=8), st.data()
)
def test_shard_round_trips_arbitrary_token_ranges(sequence_specs, data):
    rng = np.random.default_rng(0)
    sequences = [rng.integers(0, 2**bits, count) for bits, count in sequence_specs]
    sequences.append(np.array([simple8b.ESCAPE - 1, simple8b.ESCAPE, 2**32 - 1]))
    writer = ShardWriter()
    sink = pa.BufferOutputStream()
    for batch in (sequences[:2], sequences[2:]):
        if batch:
            ids = np.concatenate(batch).astype(np.uint32)
            writer.add(
                pa.array(range(len(batch))), ids, np.cumsum([0, *map(len, batch)])
            )
    writer.write(sink)
    reader = ShardReader(pa.BufferReader(sink.getvalue()))
    ids = np.concatenate(sequences)
    start = data.draw(st.integers(0, len(ids) - 1))
    end = data.draw(st.integers(start + 1, len(ids)))
    assert reader.ids(start, end).tolist() == ids[start:end].tolist()
    assert np.diff(reader.bounds).tolist() == list(map(len, sequences))


def test_simple8b_packs_maximum_ids_per_word():
    ids = np.array([0] * 240 + [1] * 60 + [255] * 7 + [50_000, 9, 9, 9], np.uint32)
    packed = simple8b.pack(ids)
    assert simple8b.COUNTS[packed.words[:4] >> 60].tolist() == [240, 60, 7, 4]
    assert packed.escapes.tolist() == [50_000]


def test_token_files_are_sorted_by_doc_id(spark, odd_docs, byte_bpe, tmp_path):
    path = str(tmp_path / "with space")
    write_token_files(odd_docs, path, BYTE_BPE, end_id=2, shard_tokens=500)
    # An orphaned shard from a failed task is not in the manifest and must be ignored.
    (Path(path) / "shards" / "000000-0000-lost.s8b").write_bytes(
        b"made up for the test"
    )
    rows = sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == sorted(doc_ids, key=lambda n: (n is not None, n))
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows])[:-1],
    ]
    expected = [
        (n, np.array([*byte_bpe(text), 2], "<u4").tobytes())
        for n, text in EDGE_CASE_ROWS
    ]
    assert Counter((r.doc_id, zlib.crc32(r.ids)) for r in rows) == Counter(
        (n, zlib.crc32(token_bytes)) for n, token_bytes in expected
    )
    with pytest.raises(Exception, match="already exists"):
        write_token_files(odd_docs, path, BYTE_BPE, end_id=2)


def test_token_files_handle_empty_input(spark, no_docs, tmp_path):
    write_token_files(no_docs, str(tmp_path), BYTE_BPE, end_id=2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
