"""Per-document token counts, computed without storing the tokens."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from tickflow.llm.batches import make_batched_text_udf
from tickflow.llm.rows import utf8
from tickflow.llm.tokenizing import load_tokenizer
from tickflow.llm.word_memo import CHUNK_BYTES


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and `over_limit`, which flags texts with more than `limit` tokens.

    Texts are tokenized in batches of equal byte size, split only where tokenization is unaffected,
    and only the counts are returned. No shuffle is needed. A null or empty text has no tokens;
    special-token strings within a text follow the tokenizer library's default handling.
    """
    tokenizer = load_tokenizer(docs.sparkSession, tokenizer_path)
    token_count_udf = make_batched_text_udf(
        lambda texts: pa.array(tokenizer().lengths(texts)), "long", CHUNK_BYTES
    )
    docs_with_counts = docs.withColumns(
        {"n_bytes": length(utf8()).cast("long"), "n_tokens": token_count_udf("text")}
    )
    return docs_with_counts.withColumn("over_limit", col("n_tokens") > limit)
