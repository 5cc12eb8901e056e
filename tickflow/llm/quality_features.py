"""Convert texts to sparse vectors of hashed n-gram features."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickflow.llm.batches import flatten_binary
from tickflow.llm.hashing import combine, hash_slices, mix_bits
from tickflow.llm.tokens import WORD, WORDS_AND_PUNCTUATION, find_tokens, lower_ascii

FEATURE_BITS = 20
NUM_FEATURES = 2**FEATURE_BITS
# Index of the bias feature, which is present in every vector.
BIAS_INDEX = 0
_IS_WORD = np.frombuffer(WORDS_AND_PUNCTUATION, np.uint8) == WORD


class SparseVectors(NamedTuple):
    """Vectors in CSR format: feature indices (`slots`), `values` and row offsets (`bounds`)."""

    slots: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[self.slots] * self.values, self.bounds[:-1])


def _compute_word_shapes(
    data: np.ndarray, starts, ends, word_hashes: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Hash each word's shape: casing, leading digit and whether it repeats a recent token.

    Repeats are checked against the previous two tokens. Non-word tokens are their own shape.
    """
    first_byte = data[starts]
    last_byte = data[ends - 1]
    is_repeat = np.zeros(len(word_hashes), bool)
    for lag in (1, 2):
        is_repeat[lag:] |= (word_hashes[lag:] == word_hashes[:-lag]) & (
            text_indices[lag:] == text_indices[:-lag]
        )
    shape = (
        1
        + (first_byte - ord("A") < 26)
        + 2 * (last_byte - ord("A") < 26)
        + 4 * (first_byte - ord("0") < 10)
    )
    return np.where(
        _IS_WORD[first_byte],
        mix_bits((shape + 8 * is_repeat).astype(np.uint64)),
        ~word_hashes,
    )


def vectorize(texts: pa.Array) -> SparseVectors:
    """Hash the unigrams and bigrams of words and word shapes. Shapes generalize to unseen words.

    Punctuation and newlines also count as tokens. Each value is the square root of the feature's
    relative term frequency, which normalizes for length and stops a repeated word from dominating.
    """
    data, text_offsets = flatten_binary(texts)
    tokens = find_tokens(data, text_offsets, WORDS_AND_PUNCTUATION)
    text_indices = tokens.owners()
    word_hashes = hash_slices(lower_ascii(data), tokens.starts, tokens.ends)
    shape_hashes = _compute_word_shapes(
        data, tokens.starts, tokens.ends, word_hashes, text_indices
    )

    def pack_keys(hashes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        feature_indices = np.maximum(
            hashes >> (64 - FEATURE_BITS), BIAS_INDEX + 1
        ).view(np.int64)
        return row_indices << FEATURE_BITS | feature_indices

    base_keys = np.arange(len(texts)) << FEATURE_BITS
    keys = [base_keys | BIAS_INDEX]
    is_same_text = text_indices[1:] == text_indices[:-1]
    for unigrams in (word_hashes, shape_hashes):
        bigrams = combine(unigrams[:-1], unigrams[1:])
        keys += [
            pack_keys(unigrams, text_indices),
            pack_keys(bigrams, text_indices[1:])[is_same_text],
        ]
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)

    offsets = np.append(unique_keys.searchsorted(base_keys), len(unique_keys))
    values = np.sqrt(
        counts / np.maximum(np.diff(tokens.bounds), 1)[unique_keys >> FEATURE_BITS]
    )
    values[offsets[:-1]] = 1
    return SparseVectors(
        (unique_keys % NUM_FEATURES).astype(np.int32),
        values.astype(np.float32),
        offsets,
    )
