"""Minimizer sampling of the suffixes that must be sorted to find every repeated window.

A window is a substring of the minimum repeat length. Its anchor is the position whose eight bytes
have the lowest hash (a minimizer: Roberts et al., 2004), among those with room for a full core, the
fixed-length substring starting there. This depends only on the window's bytes, so equal windows
have the same anchor and core. Consecutive windows usually share an anchor; such a window range is
represented by the suffix starting at the anchor plus its left context, the range's preceding bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickflow.llm.hashing import HASH_MULTIPLIER, hash_rows

MIN_CORE_LENGTH = 32
_BLOCK_WINDOWS = 2**16
_POSITION_MASK = np.uint64(2**32 - 1)


class WindowRanges(NamedTuple):
    """Buffer offsets per range: the first window's start, the anchor and the last window's end."""

    start: np.ndarray
    anchor: np.ndarray
    end: np.ndarray
    core_hash: np.ndarray


def _find_minimizers(block: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each sliding window of `width` hashes."""
    ngrams = np.ndarray(len(block) - 7, "<u8", block, strides=(1,))
    minima = (ngrams * HASH_MULTIPLIER) & ~_POSITION_MASK | np.arange(
        len(ngrams), dtype=np.uint64
    )
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & _POSITION_MASK).view(np.int64)


@dataclass(frozen=True)
class Sampler:
    """Groups windows of `length` bytes into ranges that share an anchor.

    Suffixes are partitioned by core. For each core length, `crowded` lists the hashes of hot cores,
    which are shared by too many distinct ranges. Their windows are re-anchored with the next longer
    core. At the last level each window is its own core, so equal cores mean equal windows.
    """

    length: int
    crowded: tuple[np.ndarray, ...] = ()

    @property
    def cores(self) -> list[int]:
        shortest = min(MIN_CORE_LENGTH, self.length)
        return sorted({shortest, max(shortest, self.length - 15), self.length})

    @property
    def reach_back(self) -> int:
        """The maximum left context length, in bytes."""
        return self.length - self.cores[0]

    def _refine(
        self, block: np.ndarray, windows: np.ndarray, level: int
    ) -> Iterator[WindowRanges]:
        core_length = self.cores[level]
        anchors = _find_minimizers(block, self.length - core_length + 1)[windows]
        breaks = np.flatnonzero((np.diff(anchors) != 0) | (np.diff(windows) != 1)) + 1
        first = np.append(0, breaks)
        last = np.append(breaks, len(windows)) - 1
        hashes = hash_rows(sliding_window_view(block, core_length)[anchors[first]])
        ranges = WindowRanges(
            windows[first], anchors[first], windows[last] + self.length, hashes
        )
        if (
            level < len(self.crowded)
            and (is_hot := np.isin(hashes, self.crowded[level])).any()
        ):
            yield from self._refine(
                block, windows[np.repeat(is_hot, last - first + 1)], level + 1
            )
            ranges = WindowRanges(*(column[~is_hot] for column in ranges))
        yield ranges

    def stretches(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[WindowRanges]:
        """Yield window ranges in bounded blocks. Each window belongs to exactly one range."""
        for offset in range(0, len(data) - self.length + 1, _BLOCK_WINDOWS):
            block = data[offset : offset + _BLOCK_WINDOWS + self.length - 1]
            within_doc = np.ones(len(block) - self.length + 1, bool)
            low, high = bounds.searchsorted([offset + 1, offset + len(block)])
            for end in np.unique(bounds[low:high] - offset):
                within_doc[max(0, end - self.length + 1) : end] = False
            if within_doc.any():
                for *positions, hashes in self._refine(
                    block, np.flatnonzero(within_doc), 0
                ):
                    yield WindowRanges(
                        *(position + offset for position in positions), hashes
                    )

    def contexts(
        self, data: np.ndarray, ranges: WindowRanges
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return zero-padded matrices of left contexts and suffixes, one row per window range."""
        left_width = self.reach_back
        min_start = ranges.start.min()
        padded = np.pad(data[min_start : ranges.end.max()], (left_width, self.length))
        rows = sliding_window_view(padded, left_width + self.length)[
            ranges.anchor - min_start
        ]
        positions = np.arange(-left_width, self.length, dtype=np.int16)
        rows *= positions >= (ranges.start - ranges.anchor).astype(np.int16)[:, None]
        rows *= positions < (ranges.end - ranges.anchor).astype(np.int16)[:, None]
        return rows[:, :left_width], rows[:, left_width:]
