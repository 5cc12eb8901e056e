"""Read and write a tokenized corpus as binary shards, ordered by document id.

Each task attempt writes shards under unique names, and Spark then commits a Parquet manifest of
them. Only shards in the manifest belong to the corpus, so a failed or retried task leaves at worst
an orphan file. Executors access the directory through Arrow file systems: a shared mount, HDFS,
S3 or GCS.
"""

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tickflow.llm.batches import (
    iter_batch_slices,
    unflatten_binary,
    flatten_binary,
    limit_arrow_batches,
)
from tickflow.llm.rows import utf8
from tickflow.llm.token_shards import ShardReader, ShardWriter, resolve_filesystem
from tickflow.llm.tokenizing import load_tokenizer
from tickflow.llm.word_memo import CHUNK_BYTES
from tickflow.sources.folders import Folder

MANIFEST_SCHEMA = "task long, sequence long, file string, n_docs long, n_tokens long"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 2**24,
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids to an unused directory.

    A null or empty text produces only `end_id`. Null document ids sort first, and ties are broken
    by a hash of the text. A shard is closed at a document boundary once it holds at least
    `shard_tokens` tokens. An empty DataFrame produces an empty manifest.
    """
    limit_arrow_batches(docs.sparkSession)
    base_uri = Folder(docs.sparkSession, path).qualified()
    tokenizer = load_tokenizer(docs.sparkSession, tokenizer_path)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[ShardWriter]:
        shard = ShardWriter()
        for batch in batches:
            for batch_slice in iter_batch_slices(
                flatten_binary(batch["text"])[1], min(CHUNK_BYTES, shard_tokens)
            ):
                token_ids, bounds = tokenizer().encode(batch["text"][batch_slice])
                ids_with_eos = np.insert(
                    token_ids.astype(np.uint32), bounds[1:], end_id
                )
                shard.add(
                    batch["doc_id"][batch_slice],
                    ids_with_eos,
                    bounds + np.arange(len(bounds)),
                )
                if shard.n_tokens >= shard_tokens:
                    yield shard
                    shard = ShardWriter()
        if shard.n_docs:
            yield shard

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, shard_dir = resolve_filesystem(f"{base_uri}/shards")
        partition_id = TaskContext.get().partitionId()
        for sequence, shard in enumerate(build_shards(batches)):
            filename = f"{partition_id:06}-{sequence:04}-{uuid4().hex[:12]}.s8b"
            fs.create_dir(shard_dir)
            with fs.open_output_stream(f"{shard_dir}/{filename}") as file:
                shard.write(file)
            entry = {"task": partition_id, "sequence": sequence, "file": filename}
            yield pa.RecordBatch.from_pylist(
                [entry | {"n_docs": shard.n_docs, "n_tokens": shard.n_tokens}]
            )

    sort_keys = col("doc_id"), xxhash64("text")
    (
        docs.select(col("doc_id").cast("long"), utf8().alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, MANIFEST_SCHEMA)
        .write.parquet(f"{path}/manifest")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers that a training loop can map directly.
    """
    base_uri = Folder(spark, path).qualified()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, shard_dir = resolve_filesystem(f"{base_uri}/shards")
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{shard_dir}/{entry['file']}") as file:
                for doc_ids, bounds, token_ids in ShardReader(file).documents():
                    token_bytes = unflatten_binary(
                        token_ids.astype("<u4").view(np.uint8), 4 * (bounds - bounds[0])
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids,
                            "start": entry["start"] + bounds[:-1],
                            "n_tokens": np.diff(bounds),
                            "ids": token_bytes.cast(pa.binary()),
                        }
                    )

    # The manifest has only one row per file, so a single-partition window is acceptable.
    running_total = F.sum("n_tokens").over(Window.orderBy("task", "sequence"))
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    return (
        manifest.select("file", (running_total - col("n_tokens")).alias("start"))
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
        .mapInArrow(
            read_partition, "doc_id long, start long, n_tokens long, ids binary"
        )
    )
