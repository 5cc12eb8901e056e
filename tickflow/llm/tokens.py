"""Split a batch of texts into tokens represented as byte offsets."""

from typing import NamedTuple

import numpy as np

BLANK, WORD, SIGN = 0, 1, 2


def _classify_byte(byte: int) -> int:
    if byte >= 0x80 or chr(byte).isalnum():
        return WORD
    return BLANK if byte <= 0x20 and byte != ord("\n") else SIGN


# Words are runs of ASCII alphanumeric characters and any non-ASCII characters.
WORDS_AND_PUNCTUATION = bytes(map(_classify_byte, range(256)))
WORDS_ONLY = bytes(
    byte_class if byte_class == WORD else BLANK for byte_class in WORDS_AND_PUNCTUATION
)


class Tokens(NamedTuple):
    """Start and end byte offsets of each token, plus each text's offsets into the token arrays."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each token."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().lower(), np.uint8)


def find_tokens(
    data: np.ndarray, text_offsets: np.ndarray, class_table: bytes = WORDS_ONLY
) -> Tokens:
    """Find the maximal runs of same-class bytes within each text, excluding `BLANK` runs."""
    byte_classes = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
    is_boundary[text_offsets] = True
    in_token = byte_classes != BLANK
    starts = np.flatnonzero(is_boundary[:-1] & in_token)
    ends = np.flatnonzero(is_boundary[1:] & in_token) + 1
    return Tokens(starts, ends, starts.searchsorted(text_offsets))
