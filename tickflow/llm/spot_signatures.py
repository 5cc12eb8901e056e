"""SpotSigs fingerprints: the chains of content words that follow stop words.

Theobald, Siddharth and Paepcke, "SpotSigs: robust and efficient near duplicate detection in large
web collections" (2008). Stop words are frequent in prose and rare in navigation boilerplate, so the
signatures describe a page's content. A fingerprint is the multiset of its signatures' 32-bit
hashes, sorted and hex-encoded.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_128_digest

from tickflow.llm.batches import (
    to_python_objects,
    iter_batch_slices,
    unflatten_binary,
    flatten_binary,
    lists,
    make_batched_text_udf,
)
from tickflow.llm.hashing import combine, hash_slices
from tickflow.llm.rows import utf8
from tickflow.llm.tokens import find_tokens, lower_ascii

# Articles, forms of "to be" and other stop words in English, German, French and Spanish.
COMMON_WORDS = (
    "a an the is are was were be been of and to in that this it for with as on by "
    "der die das den dem des ein eine ist sind war und zu von mit nicht für "
    "le la les un une du de est sont et en que qui dans pour "
    "el los las una del es son y por con se"
).split()
DIGITS = 8
_BATCH_BYTES = 2**18


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = flatten_binary(texts)
    tokens = find_tokens(data, bounds)
    return hash_slices(lower_ascii(data), tokens.starts, tokens.ends), tokens.owners()


@dataclass(frozen=True)
class SpotSigs:
    """Builds signatures from an anchor word and `chain` content words spaced `distance` apart."""

    anchors: Sequence[str] = tuple(COMMON_WORDS)
    chain: int = 2
    distance: int = 1

    @cached_property
    def _anchor_hashes(self) -> np.ndarray:
        return np.sort(_hash_words(pa.array([" ".join(self.anchors).encode()]))[0])

    def _sorted_signatures(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of signatures, sorted within each text, and each text's offsets."""
        word_hashes, doc_indices = _hash_words(texts)
        padded_anchors = np.append(self._anchor_hashes, np.uint64(0))
        is_anchor = (
            padded_anchors[self._anchor_hashes.searchsorted(word_hashes)] == word_hashes
        )
        has_anchor = np.bincount(doc_indices[is_anchor], minlength=len(texts)) > 0
        chain_starts = np.flatnonzero(is_anchor | ~has_anchor[doc_indices])

        # Zero-pad chains that run past the end of their text.
        content_hashes = np.append(word_hashes[~is_anchor], np.uint64(0))
        content_doc_indices = np.append(doc_indices[~is_anchor], -1)
        signatures = word_hashes[chain_starts]
        next_content = np.cumsum(~is_anchor)[chain_starts]
        for step in range(1, self.chain + 1):
            positions = np.minimum(
                next_content + step * self.distance - 1, len(content_hashes) - 1
            )
            in_same_doc = content_doc_indices[positions] == doc_indices[chain_starts]
            signatures = combine(signatures, content_hashes[positions] * in_same_doc)

        keys = np.sort(
            doc_indices[chain_starts] << 32 | (signatures >> 32).view(np.int64)
        )
        return keys.astype(np.uint32), keys.searchsorted(
            np.arange(len(texts) + 1) << 32
        )

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        signatures, bounds = self._sorted_signatures(texts)
        hex_digits = np.frombuffer(
            signatures.astype(">u4").tobytes().hex().encode(), np.uint8
        )
        return unflatten_binary(hex_digits, DIGITS * bounds).cast(pa.string())

    def signature_set(self, text: Column | str) -> Column:
        """Return a text's fingerprint as a struct of `signatures`, `size` and `digest`."""

        def build_signature_sets(texts: pa.Array) -> pa.Array:
            signatures, bounds = self._sorted_signatures(texts)
            digests = [
                xxh3_128_digest(signatures[start:end])
                for start, end in pairwise(bounds)
            ]
            columns = (
                lists(signatures.view(np.int32), bounds),
                np.diff(bounds),
                pa.array(digests),
            )
            return pa.StructArray.from_arrays(columns, ["signatures", "size", "digest"])

        schema = "signatures array<int>, size long, digest binary"
        return make_batched_text_udf(build_signature_sets, schema, _BATCH_BYTES)(text)

    def fingerprint(self, text: Column | str) -> Column:
        """Return a text's fingerprint, which depends only on its ASCII-lowercased words.

        In a text without any anchor, such as a list, every word starts a chain. A null text, or
        one without words, has an empty fingerprint.
        """
        return make_batched_text_udf(self.fingerprints, "string", _BATCH_BYTES)(text)

    def compare(self, text: Column, *others: Column) -> Column:
        """Return a struct of all `fingerprints` and the `likeness` of `text` to each of `others`.

        Equivalent to calling `fingerprint` and `likeness`, but in a single Python UDF call.
        """

        def compare_batch(*columns: pa.Array) -> pa.Array:
            fingerprints = [self._in_batches(texts) for texts in columns]
            similarities = [
                list(
                    map(
                        jaccard,
                        to_python_objects(fingerprints[0]),
                        to_python_objects(fp),
                    )
                )
                for fp in fingerprints[1:]
            ]
            return pa.StructArray.from_arrays(
                [
                    _columns_to_list_array(fingerprints),
                    _columns_to_list_array(
                        [pa.array(scores, pa.float64()) for scores in similarities]
                    ),
                ],
                ["fingerprints", "likeness"],
            )

        schema = "fingerprints array<string>, likeness array<double>"
        return arrow_udf(compare_batch, schema)(*map(utf8, (text, *others)))

    def _in_batches(self, texts: pa.Array) -> pa.Array:
        slices = iter_batch_slices(flatten_binary(texts)[1], _BATCH_BYTES)
        return pa.concat_arrays(
            [self.fingerprints(texts[batch_slice]) for batch_slice in slices]
        )


def _columns_to_list_array(columns: Sequence[pa.Array]) -> pa.ListArray:
    """Combine equal-length columns into one list of values per row."""
    n_rows, n_cols = len(columns[0]), len(columns)
    row_major = np.arange(n_rows * n_cols).reshape(n_cols, n_rows).T.ravel()
    return lists(
        pa.concat_arrays(columns).take(row_major), np.arange(n_rows + 1) * n_cols
    )


def _decode_signatures(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u4").astype(np.uint32)


def _jaccard(left: np.ndarray, right: np.ndarray, threshold: float) -> float:
    smaller, larger = sorted((left, right), key=len)
    if not len(larger):
        return 1.0
    if len(smaller) / len(larger) < threshold:
        return 0.0
    # A signature's n-th occurrence is in the intersection if the other multiset has at least n.
    occurrence = np.arange(len(smaller)) - smaller.searchsorted(smaller)
    intersection_size = int(
        np.count_nonzero(
            occurrence
            < larger.searchsorted(smaller, "right") - larger.searchsorted(smaller)
        )
    )
    similarity = intersection_size / (len(smaller) + len(larger) - intersection_size)
    return similarity if similarity >= threshold else 0.0


def jaccard(first: str | None, second: str | None, threshold: float = 0.0) -> float:
    """Return the multiset Jaccard similarity of two fingerprints, or 0 if it is below `threshold`.

    The size ratio is an upper bound on the similarity, so pairs whose ratio is below `threshold`
    are pruned without being compared. Equal fingerprints score 1, including empty or null ones.
    """
    return _jaccard(
        _decode_signatures(first or ""), _decode_signatures(second or ""), threshold
    )


def are_similar(first: Column | str, second: Column | str, threshold: float) -> Column:
    """Check whether two `signatures` columns from `signature_set` meet the Jaccard `threshold`."""

    def compare_batch(left: pa.Array, right: pa.Array) -> pa.Array:
        sides = (
            (row.values.to_numpy().view(np.uint32) for row in side)
            for side in (left, right)
        )
        return pa.array(
            [_jaccard(*pair, threshold) > 0 for pair in zip(*sides)], pa.bool_()
        )

    return arrow_udf(compare_batch, "boolean")(first, second)


def likeness(
    first: Column | str, second: Column | str, threshold: float = 0.0
) -> Column:
    """Compute the row-wise `jaccard` similarity of two fingerprint columns."""

    def compare_batch(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(to_python_objects(left), to_python_objects(right))
        return pa.array([jaccard(a, b, threshold) for a, b in pairs], pa.float64())

    return arrow_udf(compare_batch, "double")(first, second)
