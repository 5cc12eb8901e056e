"""Corpus queries with production settings, each a function of `(spark, data_dir)`.

`data_dir` holds `documents`, `labels`, `benchmark`, `pages` and `embeddings` as `<name>.parquet`.
Tokenizer files are loaded from the directory set by `TOKENIZER_DIR`.
"""

from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    crc32,
    every,
    isnotnull,
    length,
    lit,
    lower,
    sha2,
    size,
    try_sum,
    when,
)

from tickflow.llm.batches import get_tokenizer_path
from tickflow.llm.decontamination import mark_contamination
from tickflow.llm.license_templates import BASE_PHRASES
from tickflow.llm.licenses import format_labels, scan_licenses
from tickflow.llm.mixing import mix_sources, cycle_weights
from tickflow.llm.pieces import encode_pieces
from tickflow.llm.quality import score_quality, train_quality_model
from tickflow.llm.rows import utf8
from tickflow.llm.simhash import simhash_groups
from tickflow.llm.spot_matching import spot_groups
from tickflow.llm.suffix_dedup import remove_repeats
from tickflow.llm.token_counts import count_tokens
from tickflow.llm.token_files import read_token_files, write_token_files
from tickflow.llm.url_filter import (
    ALLOW,
    BLOCK,
    label_by_keywords,
    filter_urls,
    create_rule_table,
)
from tickflow.llm.vector_codes import encode_vectors, train_codebooks
from tickflow.plans.lookups import join_null_safe, lookup_table
from tickflow.plans.scratch import materialize, scratch_path
from tickflow.sources.tables import spread

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
# Keywords found in the URLs of gambling, adult, advertising and pharmacy spam sites.
SPAM_WORDS = (
    "casino poker bet bets betting jackpot lottery porn xxx escort "
    "ads adserver popunder spam pills viagra cialis"
).split()
SOURCE_WEIGHTS = (5, 2, 1)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(table(spark, data_dir, "documents"), f"{data_dir}/documents.parquet")


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout used to evaluate the quality classifier."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def fit_quality_model(docs: DataFrame, data_dir: str) -> np.ndarray:
    labels = table(docs.sparkSession, data_dir, "labels")
    return train_quality_model(docs, labels.filter(~is_held_out()))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 200-byte substrings and hash the remaining bytes."""
    n_bytes = length(utf8()).cast("long")
    n_removed = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeats(documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded = encode_pieces(documents(spark, data_dir), get_tokenizer_path(PIECE_MODEL))
    return encoded.select("doc_id", "ids", "n_tokens", "round_trip")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return simhash_groups(documents(spark, data_dir))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards, read them back and return each document's offset, length and checksum."""
    path = scratch_path(spark, "tokens")
    docs = table(spark, data_dir, "documents")
    write_token_files(docs, path, get_tokenizer_path(BYTE_TOKENIZER), END_ID)
    stored = read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model trained on the labels outside the holdout set."""
    weights = fit_quality_model(table(spark, data_dir, "documents"), data_dir)
    scored = score_quality(documents(spark, data_dir), weights)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the matching benchmark items."""
    flagged = mark_contamination(
        documents(spark, data_dir), table(spark, data_dir, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "containment", "item_ids")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a spam classifier."""
    pages = table(spark, data_dir, "pages")
    rules = create_rule_table(spark, URL_RULES)
    examples = label_by_keywords(pages, SPAM_WORDS)
    classified = filter_urls(pages, rules, examples, learn_from_rules=False)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster based on SpotSigs fingerprints."""
    return spot_groups(documents(spark, data_dir)).select("doc_id", "class_id")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the 1,024-token context limit."""
    counts = count_tokens(
        documents(spark, data_dir), get_tokenizer_path(BYTE_TOKENIZER)
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of license family mentions and all detected licenses per document."""
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scan_licenses(documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        "labels",
        "score",
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 16-byte vector codes, quantization error per vector and label, and a codebook hash."""
    vectors = table(spark, data_dir, "embeddings")
    codebooks = train_codebooks(vectors)
    encoded = encode_vectors(vectors, codebooks).select(
        "vec_id", "label", "code", "error"
    )
    encoded = materialize(encoded, "vector-codes")
    # An error that overflows 64 bits is null, and the null propagates to its label's sum.
    label_error = when(every(isnotnull("error")), try_sum("error")).alias("label_error")
    errors_by_label = (
        encoded.filter(isnotnull("code")).groupBy("label").agg(label_error)
    )
    digest = sha256(",".join(map(str, codebooks.components())).encode()).hexdigest()
    return join_null_safe(
        encoded, lookup_table(errors_by_label, "label-errors"), ["label"], "left"
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in a source-weighted mixture sized at 150% of the corpus."""
    mix = mix_sources(
        documents(spark, data_dir), cycle_weights(SOURCE_WEIGHTS), volume=1.5
    )
    return mix.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )
