"""SentencePiece tokenization using Viterbi search over a trie of words.

Visiting distinct words in sorted order is a depth-first traversal of their trie. A stack holds the
best segmentation of each prefix on the current path, so each word reuses the prefix it shares with
the previous word. The stack uses ten bytes per character, so even megabytes of text without
whitespace fit in memory.

For a unigram model, a path's score is the sum of its piece scores. BPE scores are merge ranks and
cannot be meaningfully summed. However, the BPE encoding is the unique path on which every pair of
adjacent pieces, re-encoded in isolation, yields the same two pieces (Berglund and van der Merwe,
"Formalizing BPE tokenization", 2023). Scoring those transitions 0 and all others negative infinity
lets the same search reproduce the BPE encoding exactly.
"""

import math
import struct
from array import array
from collections.abc import Iterator, Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tickflow.llm.batches import to_python_objects, unflatten_binary, flatten_binary
from tickflow.llm.word_memo import CachedTokenizer

WORD_BOUNDARY_MARKER = "\u2581"
# Field numbers and enum values from the SentencePiece model's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _ADD_DUMMY_PREFIX = 3, 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
# For unknown characters: the penalty sentencepiece subtracts from the minimum score, and the
# text they decode to.
_UNKNOWN_PENALTY = 10.0
_UNKNOWN_TEXT = " \u2047 "

_MAX_CACHED_STEPS = 300_000


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[offset : offset + size]
            offset += size


class SentencePieceModel:
    """Encoder and decoder matching the sentencepiece library for unigram and BPE models.

    Raises ValueError for models with user-defined or unused pieces, or pieces that span words.
    """

    def __init__(self, file: bytes):
        self._library = SentencePieceProcessor(model_proto=file)
        fields = list(_iter_protobuf_fields(file))
        specs = {
            number: dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number != _PIECES
        }
        model_type = specs.get(_TRAINER, {}).get(_MODEL_TYPE, _UNIGRAM)
        self._has_prefix = specs.get(_NORMALIZER, {}).get(_ADD_DUMMY_PREFIX, 1)
        self._ids = {}
        self._scores = {}
        self._byte_ids = {}
        surfaces = []
        for entry in (
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECES
        ):
            piece, piece_type = entry[_TEXT].decode(), entry.get(_KIND, _NORMAL)
            if piece_type == _NORMAL and WORD_BOUNDARY_MARKER not in piece.lstrip(
                WORD_BOUNDARY_MARKER
            ):
                self._ids[piece] = len(surfaces)
                (self._scores[piece],) = struct.unpack(
                    "<f", entry.get(_SCORE, bytes(4))
                )
                surfaces.append(piece.replace(WORD_BOUNDARY_MARKER, " ").encode())
            elif piece_type == _BYTE:
                self._byte_ids[int(piece[1:-1], 16)] = len(surfaces)
                surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif piece_type in (_UNKNOWN, _CONTROL):
                surfaces.append(
                    _UNKNOWN_TEXT.encode() if piece_type == _UNKNOWN else b""
                )
            else:
                raise ValueError(
                    f"the piece {piece!r} is of a kind that is not supported"
                )
        if model_type not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models are supported")

        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._endings = {
            piece[start:] for piece in self._ids for start in range(len(piece))
        }
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._is_bpe, self._steps = model_type == _BPE, {}
        self._cuts_lines = bool(self._byte_ids) and not any(
            "\n" in piece for piece in self._ids
        )
        self._memo = CachedTokenizer(self._word_starts, self.segment)

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of word starts, one at the beginning of each run of boundary markers.

        With byte fallback, each newline is a separate word unless some piece contains a newline.
        """
        first, second, third = WORD_BOUNDARY_MARKER.encode()
        is_start = np.zeros(len(data), bool)
        is_start[:-2] = (
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_start[3:] &= ~is_start[:-3]
        if self._cuts_lines:
            is_newline = data == ord("\n")
            is_start |= is_newline | np.roll(is_newline, 1)
        return is_start

    def _survives_merging(self, prev_piece: str, piece: str) -> bool:
        """Check whether applying BPE merges to the concatenated pieces yields the same pieces."""
        symbols = list(prev_piece + piece)
        scores = self._scores
        while len(symbols) > 1:
            merge_scores = [
                scores.get(pair, -math.inf)
                for pair in map(str.__add__, symbols, symbols[1:])
            ]
            best_index = merge_scores.index(max(merge_scores))
            if merge_scores[best_index] == -math.inf:
                break
            symbols[best_index : best_index + 2] = [
                symbols[best_index] + symbols[best_index + 1]
            ]
        return symbols == ([prev_piece, piece] if prev_piece else [piece])

    def _step_score(self, prev_piece: str, piece: str) -> float:
        if not self._is_bpe:
            return self._scores.get(piece, self._unknown_score)
        # Pieces never span words, so a space is an unambiguous delimiter.
        cache_key = f"{prev_piece} {piece}"
        is_valid = self._steps.get(cache_key)
        if is_valid is None:
            if len(self._steps) >= _MAX_CACHED_STEPS:
                self._steps.clear()
            is_valid = self._steps[cache_key] = self._survives_merging(
                prev_piece, piece
            )
        return 0.0 if is_valid else -math.inf

    def _extend(self, word: str, scores: array, piece_lengths: array) -> None:
        """Push the best score and last piece length for each prefix not yet on the stack."""
        for end in range(len(piece_lengths), len(word) + 1):
            min_start = end - 1
            while min_start and word[min_start - 1 : end] in self._endings:
                min_start -= 1
            best_score, best_length = -math.inf, 0
            for start in range(min_start, end):
                piece = word[start:end]
                if piece in self._ids or start == end - 1:
                    prev_piece = word[start - piece_lengths[start] : start]
                    score = scores[start] + self._step_score(prev_piece, piece)
                    if score > best_score:
                        best_score, best_length = score, end - start
                        # BPE has exactly one valid transition.
                        if self._is_bpe:
                            break
            scores.append(best_score)
            piece_lengths.append(best_length)

    def _trace_back(self, word: str, piece_lengths: array) -> array:
        ids = array("i")
        end = len(word)
        unk_id = self._library.unk_id
        while end:
            piece = word[end - piece_lengths[end] : end]
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in reversed(piece.encode()))
            elif not ids or ids[-1] != unk_id():
                ids.append(unk_id())
            end -= len(piece)
        ids.reverse()
        return ids

    def segment(self, words: list[str]) -> list[Sequence[int]]:
        """Return the piece ids for each word. Words must already include their boundary markers."""
        encoded, stack_word = [()] * len(words), ""
        scores = array("d", [0.0])
        piece_lengths = array("H", [0])
        for index in sorted(range(len(words)), key=words.__getitem__):
            shared_depth = len(commonprefix([stack_word, words[index]])) + 1
            del scores[shared_depth:], piece_lengths[shared_depth:]
            stack_word = words[index]
            self._extend(stack_word, scores, piece_lengths)
            encoded[index] = self._trace_back(stack_word, piece_lengths)
        return encoded

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as a flat array of token ids and per-text offsets into that array."""
        normalized = [
            self._library.normalize(text) or b"" for text in to_python_objects(texts)
        ]
        return self._memo.encode(pa.array(normalized, pa.large_binary()))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode the output of `encode`. Out-of-vocabulary ids map to the unknown token."""
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._library.unk_id()
        )
        data, piece_offsets = flatten_binary(self._surfaces.take(valid_ids))
        prefix = b" " if self._has_prefix else b""
        texts = to_python_objects(unflatten_binary(data, piece_offsets[offsets]))
        return [text.removeprefix(prefix).decode(errors="replace") for text in texts]
