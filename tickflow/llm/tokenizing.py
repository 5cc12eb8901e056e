"""Load public tokenizer files and find split points that preserve a text's tokenization."""

import json
import os
from collections.abc import Callable
from itertools import batched

import numpy as np
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickflow.llm.batches import broadcast_model
from tickflow.llm.word_memo import CachedTokenizer

_WORDS_PER_CALL = 4096
_WHITESPACE = b" \t\n\v\f\r"
_PUNCTUATION = b".,!?:;"


def _byte_mask(data: np.ndarray, values: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(b in values for b in range(256))), bool
    )


def byte_level_cuts(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the byte-level regex splits regardless of wider context.

    No regex match extends from a non-whitespace character into whitespace, or from a letter into
    punctuation. Non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3, so no split is made
    after characters that start with those bytes.
    """
    split_mask = _byte_mask(data, _WHITESPACE).copy()
    split_mask[1:] &= data[:-1] > 0x20
    split_mask[2:] &= data[:-2] != 0xC2
    split_mask[3:] &= data[:-3] - 0xE1 > 2
    split_mask[1:] |= _byte_mask(data[1:], _PUNCTUATION) & (
        (data[:-1] | 0x20) - ord("a") < 26
    )
    return split_mask


def _no_split_points(data: np.ndarray) -> np.ndarray:
    return np.zeros(len(data), bool)


def _uses_byte_level_regex(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    delimiters = set(_WHITESPACE + _PUNCTUATION)
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["rstrip"]
            or token["single_word"]
            or delimiters & set(token["content"].encode())
            for token in config["added_tokens"]
        )
    )


def _load_json_tokenizer(file: bytes) -> CachedTokenizer:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(file)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(words: list[str]) -> list[list[int]]:
        batches = (list(batch) for batch in batched(words, _WORDS_PER_CALL))
        encoded = (
            tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return [encoding.ids for batch in encoded for encoding in batch]

    can_split = _uses_byte_level_regex(json.loads(file))
    return CachedTokenizer(byte_level_cuts if can_split else _no_split_points, encode)


def _load_sentencepiece_tokenizer(file: bytes) -> CachedTokenizer:
    processor = SentencePieceProcessor(model_proto=file)
    return CachedTokenizer(
        _no_split_points, lambda texts: processor.encode(texts, num_threads=1)
    )


def load_tokenizer(spark: SparkSession, path: str) -> Callable[[], CachedTokenizer]:
    """Broadcast a `.json` (tokenizers) or `.model` (sentencepiece) file and return its loader.

    Call the loader inside tasks. Token IDs match the library's, without BOS, EOS or other added
    tokens, truncation or padding. Texts are pre-split only for byte-level tokenizers, because no
    split point is known to be safe for the others.
    """
    if not path.endswith((".json", ".model")):
        raise ValueError(f"{path} is neither a .json nor a .model file")
    return broadcast_model(
        spark,
        (
            _load_json_tokenizer
            if path.endswith(".json")
            else _load_sentencepiece_tokenizer
        ),
        path,
    )
