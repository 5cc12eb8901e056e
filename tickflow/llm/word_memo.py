"""Tokenize texts with a word-level cache to avoid re-encoding repeated words."""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickflow.llm.batches import (
    to_python_objects,
    iter_batch_slices,
    sizes_to_offsets,
    unflatten_binary,
    flatten_binary,
    lists,
)

CHUNK_BYTES = 2**22
MEMO_BYTES = 2**25


class CachedTokenizer:
    """A caching tokenizer built from a split-point function and a batch word encoder.

    `find_split_points` marks the bytes before which a split does not change the tokens. Words are
    cached up to `MEMO_BYTES`. Frequent words should be cached by then; the rest are re-encoded.
    """

    def __init__(
        self,
        find_split_points: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[list[str]], Sequence[Sequence[int]]],
    ):
        self._find_cuts = find_split_points
        self._encode_words = encode_words
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))

        new_words = words.take(cache_misses)
        encoded = self._encode_words(
            [w.decode(errors="replace") for w in to_python_objects(new_words)]
        )
        values = np.fromiter(chain.from_iterable(encoded), np.int32)
        ids = pa.concat_arrays(
            [self._ids, lists(values, sizes_to_offsets(list(map(len, encoded))))]
        )
        if self._words.nbytes + new_words.nbytes + ids.nbytes <= MEMO_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        ids_by_word = ids.take(cache_indices)
        # Each time the cache grows, it frees a buffer that is too small to be reused.
        pa.default_memory_pool().release_unused()
        return ids_by_word

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of words and return it with each text's offsets."""
        data, text_offsets = flatten_binary(texts)
        split_mask = np.append(self._find_cuts(data), True)
        split_mask[text_offsets] = True
        split_points = np.flatnonzero(split_mask)
        return unflatten_binary(data, split_points), np.searchsorted(
            split_points, text_offsets
        )

    def _chunks(self, words: pa.Array) -> Iterator[tuple[pa.ListArray, np.ndarray]]:
        """For each chunk, yield the distinct words' token IDs and each word's dictionary index."""
        for chunk_slice in iter_batch_slices(flatten_binary(words)[1], CHUNK_BYTES):
            dict_encoded = words[chunk_slice].dictionary_encode()
            yield self._encode_distinct(
                dict_encoded.dictionary
            ), dict_encoded.indices.to_numpy()

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text without materializing its token IDs."""
        words, offsets = self._split(texts)
        token_counts = [
            ids.value_lengths().to_numpy()[indices]
            for ids, indices in self._chunks(words)
        ]
        return np.diff(
            sizes_to_offsets(np.concatenate([np.zeros(0, np.int32), *token_counts]))[
                offsets
            ]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's offsets into them."""
        words, offsets = self._split(texts)
        chunks = [ids.take(indices) for ids, indices in self._chunks(words)]
        ids_by_word = (
            chunks[0]
            if len(chunks) == 1
            else pa.concat_arrays([self._ids[:0], *chunks])
        )
        return ids_by_word.values.to_numpy(), ids_by_word.offsets.to_numpy()[
            offsets
        ].astype(np.int64)
