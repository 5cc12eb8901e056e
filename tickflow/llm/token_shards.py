"""Binary shard format for the token ids of consecutive documents.

All integers are little-endian.

    header      the 8 magic bytes `TFS8B001`; the document and block counts, 64 bits each
    documents   per document, 64 bits each: its id, a null flag (1 if null), its token count
    offsets     per block plus an end entry, 64 bits each: the token, word and escape offsets
    words       Simple-8b words, 64 bits each
    escapes     the token ids that overflowed their slots, 32 bits each
"""

from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from tickflow.llm.batches import iter_batch_slices, sizes_to_offsets
from tickflow.llm.simple8b import PackedBlocks, pack, unpack

MAGIC = b"TFS8B001"
_HEADER_BYTES = 24
_IDS_PER_READ = 2**20


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme, authority, path, _, _ = urlsplit(uri.replace("s3a://", "s3://", 1))
    return FileSystem.from_uri(f"{scheme}://{authority}{quote(path)}")


class ShardWriter:
    """Buffers packed documents in memory and writes them as one shard."""

    def __init__(self):
        self._documents: list[np.ndarray] = []
        self._parts: list[PackedBlocks] = []
        self.n_docs = self.n_tokens = 0

    def add(self, doc_ids: pa.Array, token_ids: np.ndarray, bounds: np.ndarray) -> None:
        is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
        columns = doc_ids.fill_null(0).to_numpy(), is_null, np.diff(bounds)
        self._documents.append(np.stack(columns, 1))
        self._parts.append(pack(token_ids))
        self.n_docs, self.n_tokens = self.n_docs + len(doc_ids), self.n_tokens + len(
            token_ids
        )

    def write(self, file: pa.NativeFile) -> None:
        sizes = np.concatenate(
            [np.zeros((1, 3), np.int64), *(p.sizes for p in self._parts)]
        )
        file.write(MAGIC)
        for table in (
            np.array([self.n_docs, len(sizes) - 1]),
            *self._documents,
            sizes.cumsum(0),
        ):
            file.write(table.astype("<i8").tobytes())
        for part in self._parts:
            file.write(part.words.astype("<u8").tobytes())
        for part in self._parts:
            file.write(part.escapes.astype("<u4").tobytes())


class ShardReader:
    """Random-access reader for a shard's token ids that fetches only the required blocks."""

    def __init__(self, file: pa.NativeFile):
        if file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("not a token shard")
        self._file = file
        n_docs, n_blocks = self._numbers("<i8", len(MAGIC), 0, 2)
        tables = self._numbers("<i8", _HEADER_BYTES, 0, 3 * (n_docs + n_blocks + 1))
        documents, self._offsets = np.split(tables.reshape(-1, 3), [n_docs])
        self._words_at = _HEADER_BYTES + tables.nbytes
        self._escapes_at = self._words_at + 8 * self._offsets[-1, 1]
        self.doc_ids = pa.array(documents[:, 0], mask=documents[:, 1] == 1)
        self.bounds = sizes_to_offsets(documents[:, 2])

    def _numbers(
        self, dtype: str, section_offset: int, start: int, end: int
    ) -> np.ndarray:
        itemsize = np.dtype(dtype).itemsize
        data = self._file.read_at(
            itemsize * (end - start), section_offset + itemsize * start
        )
        return np.frombuffer(data, dtype, end - start)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at positions [`start`, `end`)."""
        block_starts = self._offsets[:, 0]
        low = block_starts.searchsorted(start, "right") - 1
        high = block_starts.searchsorted(end)
        blocks = self._offsets[low : high + 1]
        words = self._numbers("<u8", self._words_at, blocks[0, 1], blocks[-1, 1])
        escapes = self._numbers("<u4", self._escapes_at, blocks[0, 2], blocks[-1, 2])
        token_ids = unpack(PackedBlocks(words, escapes, np.diff(blocks, axis=0)))
        return token_ids[start - blocks[0, 0] : end - blocks[0, 0]]

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield batches of documents as (document ids, token offsets in the shard, token ids)."""
        for batch_slice in iter_batch_slices(self.bounds, _IDS_PER_READ):
            bounds = self.bounds[batch_slice.start : batch_slice.stop + 1]
            yield self.doc_ids[batch_slice], bounds, self.ids(bounds[0], bounds[-1])
