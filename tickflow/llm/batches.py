"""Helpers for processing Arrow batches of text in size-bounded chunks."""

import gc
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tickflow.llm.rows import utf8

BATCH_BYTES = 2**20
ARROW_BATCH_BYTES = 2**22
_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a size.

    By default a batch of texts takes 64 MB in the JVM's buffers and again in the Python worker. The
    setting must stay in place because it is only read at execution time.
    """
    if spark.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)


def release_memory() -> None:
    """Release unused memory that a reused worker's allocators still hold from earlier tasks."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten_binary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's concatenated bytes, and the value offsets."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    offsets = np.frombuffer(offsets_buffer, offset_dtype)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def unflatten_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of `flatten_binary`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lists(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_python_objects(values: pa.Array) -> list:
    """Convert binary or string values to Python objects, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def iter_batch_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items totalling at most `max_size`; a larger item gets its own."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def make_batched_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array],
    result_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that passes texts to `batch_fn` as bytes, about `batch_bytes` at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        for texts in batches:
            for batch_slice in iter_batch_slices(flatten_binary(texts)[1], batch_bytes):
                yield batch_fn(texts[batch_slice])

    limit_arrow_batches(SparkSession.active())
    udf = arrow_udf(apply, result_type)
    return lambda text: udf(utf8(text))


def get_tokenizer_path(filename: str) -> str:
    """Return the path of `filename` in the directory set by the `TOKENIZER_DIR` environment variable."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / filename)


def broadcast_model[T](
    spark: SparkSession, load_model: Callable[[bytes], T], path: str
) -> Callable[[], T]:
    """Broadcast a model file and return a getter that loads the model once per Python worker.

    Workers cache broadcast values across tasks, so any state the model accumulates is reused too.
    """
    broadcast = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})

    def get_model() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = load_model(cache["file"])
        return cache["built"]

    return get_model
