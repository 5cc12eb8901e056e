"""Vectorized, deterministic hashing of short byte strings."""

import numpy as np

from tickflow.llm.batches import iter_batch_slices

# Multipliers from the SplitMix64 generator.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))
_BLOCK_BYTES = 2**16


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values so each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one. The result depends on argument order."""
    return mix_bits(first * HASH_MULTIPLIER + second)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(base, count))


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Hash each row of a byte matrix."""
    words = np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8))).view("<u8")
    return mix_bits(mix_bits(words) @ _powers(HASH_MULTIPLIER, words.shape[1]))


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each slice of a buffer using polynomial prefix sums. Slices must be sorted by offset."""
    hashes = np.empty(len(starts), np.uint64)
    for batch in iter_batch_slices(np.append(starts, len(data)), _BLOCK_BYTES):
        offset = starts[batch.start]
        block = data[offset : ends[batch.stop - 1]]
        low = starts[batch] - offset
        high = ends[batch] - offset
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_powers(HASH_MULTIPLIER, len(block)) * block, out=prefix_sums[1:])
        hashes[batch] = (prefix_sums[high] - prefix_sums[low]) * _powers(
            _HASH_MULTIPLIER_INVERSE, low[-1] + 1
        )[low]
    return mix_bits(hashes)
