"""Simple-8b integer compression: pack as many values per 64-bit word as the widest one allows.

Anh and Moffat, "Index compression using 64-bit words" (2010). The top four bits of a word select
the layout of the other sixty. There are two extensions for token ids. Ids of `ESCAPE` or more are
stored separately and replaced by `ESCAPE`, so a rare id does not increase its neighbours' bit
width. Words never cross block boundaries, so blocks can be packed in parallel and unpacked
independently.
"""

from typing import NamedTuple

import numpy as np

from tickflow.llm.batches import sizes_to_offsets

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE = 2**15 - 1
BLOCK_IDS = 1024


class PackedBlocks(NamedTuple):
    """Complete encoded blocks. Each row of `sizes` holds a block's id, word and escape counts."""

    words: np.ndarray
    escapes: np.ndarray
    sizes: np.ndarray


def _choose_selectors(blocks: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values into a word starting at each position."""
    selectors = np.full(blocks.shape, len(COUNTS) - 1, np.uint8)
    window_max = blocks
    for selector in reversed(range(len(COUNTS) - 1)):
        step = COUNTS[selector] - COUNTS[selector + 1]
        window_max = np.maximum(window_max[:, :-step], window_max[:, step:])
        # If a selector fits, all less dense ones do too, so counting the fits gives the densest.
        selectors[:, : window_max.shape[1]] -= window_max < 1 << int(WIDTHS[selector])
    return selectors.ravel()


def _word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return word start offsets for greedy packing, advancing all blocks one word at a time."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_IDS)
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        positions = positions[positions % BLOCK_IDS != 0]
    return np.flatnonzero(is_start)


def pack(ids: np.ndarray) -> PackedBlocks:
    """Pack unsigned 32-bit ids, zero-padding the last block."""
    block_count = -(-len(ids) // BLOCK_IDS)
    slots = np.zeros(block_count * BLOCK_IDS, np.uint16)
    slots[: len(ids)] = np.minimum(ids, ESCAPE)
    candidate_selectors = _choose_selectors(slots.reshape(block_count, BLOCK_IDS))
    starts = _word_starts(candidate_selectors)
    selectors = candidate_selectors[starts]

    words = selectors.astype(np.uint64) << 60
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        offsets = starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(COUNTS[selector] if WIDTHS[selector] else 0):
            payload |= slots[offsets + slot].astype(np.uint64) << int(
                slot * WIDTHS[selector]
            )
        words[word_indices] |= payload

    escape_indices = np.flatnonzero(slots == ESCAPE)
    block_offsets = np.arange(block_count + 1) * BLOCK_IDS
    bounds = (
        np.minimum(block_offsets, len(ids)),
        starts.searchsorted(block_offsets),
        escape_indices.searchsorted(block_offsets),
    )
    return PackedBlocks(
        words,
        ids[escape_indices].astype(np.uint32),
        np.diff(np.stack(bounds, 1), axis=0),
    )


def unpack(packed: PackedBlocks) -> np.ndarray:
    """Decode the ids from any sequence of complete blocks."""
    selectors = (packed.words >> 60).astype(np.uint8)
    starts = sizes_to_offsets(COUNTS[selectors])
    slots = np.zeros(starts[-1], np.uint32)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        width = int(WIDTHS[selector])
        offsets = starts[word_indices]
        words = packed.words[word_indices]
        for slot in range(COUNTS[selector] if width else 0):
            slots[offsets + slot] = (words >> slot * width) & ((1 << width) - 1)
    slots[slots == ESCAPE] = packed.escapes
    return slots[(np.arange(BLOCK_IDS) < packed.sizes[:, :1]).ravel()]
