"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve their input columns. `sf_dir` contains the `documents`, `labels` and
`benchmark` tables. Null, empty and duplicate rows are handled as described in `tickflow.llm`, and
every stage accepts an empty table.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, octet_length, size, struct, when

from tickflow.llm.batches import get_tokenizer_path
from tickflow.llm.decontamination import mark_contamination
from tickflow.llm.pieces import encode_pieces
from tickflow.llm.quality import score_quality
from tickflow.llm.queries import PIECE_MODEL, documents, fit_quality_model, table
from tickflow.llm.simhash import drop_near_copies
from tickflow.llm.suffix_dedup import remove_repeats
from tickflow.plans.scratch import apply_checkpointed_steps, scratch_scope
from tickflow.session import build_session


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select operator inputs and nest the full row in `document` to avoid column collisions."""
    return docs.select("doc_id", "text", struct("*").alias("document"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank documents and those rejected by the quality classifier. Requires labels."""
    non_blank_docs = _wrap_documents(docs).filter(col("text").rlike(r"\S"))
    scored = score_quality(non_blank_docs, fit_quality_model(docs, sf_dir))
    return scored.filter(col("predicted") == 1).select("document.*")


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each SimHash cluster. Texts without words form a single cluster."""
    return drop_near_copies(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated 200-byte substrings and drop documents left empty as a result.

    `n_chars` is recomputed for modified documents. Other documents are unchanged.
    """
    has_repeats = size("spans") > 0
    text = col("kept_text")
    document = col("document").withField("text", text)
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        n_chars = when(has_repeats, length).otherwise(col("document.n_chars"))
        document = document.withField("n_chars", n_chars)
    removed_bytes = aggregate(
        "spans", lit(0).cast("long"), lambda acc, s: acc + s.end - s.start
    )
    return (
        remove_repeats(_wrap_documents(docs))
        .filter(~has_repeats | (removed_bytes < octet_length("text")))
        .select(document.alias("document"))
        .select("document.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least 80% of a benchmark item's five-word shingles."""
    marked = mark_contamination(
        _wrap_documents(docs), table(spark, sf_dir, "benchmark")
    )
    return marked.filter(~col("contaminated")).select("document.*")


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, verify: bool = True
) -> DataFrame:
    """Encode documents as SentencePiece ids. With `verify`, report whether each round-trips."""
    encoded = encode_pieces(docs, get_tokenizer_path(PIECE_MODEL), verify)
    return encoded.select("doc_id", "ids", "n_tokens", "round_trip")


STAGES = [
    ("quality", keep_good_quality),
    ("near_copies", keep_one_near_copy),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("piece_ids", encode),
]


def run(spark: SparkSession, sf_dir: str, verify: bool = True) -> DataFrame:
    """Apply all stages to `documents`, checkpointing each result as Parquet for the next stage.

    Each checkpoint is deleted once the next is complete, so at most two copies of the corpus exist
    in addition to the input. If `verify` is false, the round-trip check is skipped.
    """
    stages = dict(STAGES, piece_ids=partial(encode, verify=verify))
    steps = [
        (name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in stages.items()
    ]
    return apply_checkpointed_steps(documents(spark, sf_dir), steps)


def main() -> None:
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument("out", help="a new folder for the token ids")
    parser.add_argument(
        "--verify", action="store_true", help="decode every document again"
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    with scratch_scope(spark):
        run(spark, args.data_dir, args.verify).write.parquet(args.out)


if __name__ == "__main__":
    main()
