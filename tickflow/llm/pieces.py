"""Encode and decode a corpus with SentencePiece. Requires no shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tickflow.llm.batches import (
    iter_batch_slices,
    sizes_to_offsets,
    lists,
    broadcast_model,
    make_batched_text_udf,
)
from tickflow.llm.piece_model import SentencePieceModel
from tickflow.llm.rows import with_struct_fields

# Sized so that two batches cover one Spark batch, including the text that exceeds Spark's limit.
_BATCH_BYTES = 2**21 + 2**17
_DECODE_BATCH_SIZE = 2**20


def encode_pieces(docs: DataFrame, model_path: str, verify: bool = True) -> DataFrame:
    """Tokenize `text` as the sentencepiece library does, adding `ids`, `n_tokens` and `round_trip`.

    No BOS or EOS token is added, so a null or empty text has no ids. `round_trip` indicates whether
    decoding the ids reproduces the text. Normalization, unknown characters or a literal word
    boundary marker (U+2581) can make it false. If `verify` is False, decoding is skipped and
    `round_trip` is null.
    """
    get_model = broadcast_model(docs.sparkSession, SentencePieceModel, model_path)

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = get_model().encode(texts)
        round_trip = pa.nulls(len(texts), pa.bool_())
        if verify:
            round_trip = pc.equal(
                pa.array(get_model().decode(ids, offsets), texts.type), texts
            )
        columns = lists(ids, offsets), pa.array(np.diff(offsets)), round_trip
        return pa.StructArray.from_arrays(columns, ["ids", "n_tokens", "round_trip"])

    schema = "ids array<int>, n_tokens long, round_trip boolean"
    encoded = make_batched_text_udf(encode, schema, _BATCH_BYTES)("text")
    return with_struct_fields(docs, encoded, "ids", "n_tokens", "round_trip")


def decode_pieces(encoded_docs: DataFrame, model_path: str) -> DataFrame:
    """Decode the `ids` column into a `text` column.

    A null array decodes to an empty string, control tokens are skipped, and null or
    out-of-vocabulary ids map to the unknown token. Invalid UTF-8 is replaced with U+FFFD.
    """
    get_model = broadcast_model(
        encoded_docs.sparkSession, SentencePieceModel, model_path
    )

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            offsets = sizes_to_offsets(batch.value_lengths().fill_null(0).to_numpy())
            for batch_slice in iter_batch_slices(offsets, _DECODE_BATCH_SIZE):
                ids = batch[batch_slice].flatten().fill_null(-1).to_numpy()
                slice_offsets = (
                    offsets[batch_slice.start : batch_slice.stop + 1]
                    - offsets[batch_slice.start]
                )
                yield pa.array(get_model().decode(ids, slice_offsets), pa.string())

    return encoded_docs.withColumn("text", arrow_udf(decode, "string")("ids"))
