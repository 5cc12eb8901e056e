"""Evaluate how well SpotSigs fingerprints match near-duplicates and separate distinct documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, sha2

from tickflow.llm.neighbours import with_next_text
from tickflow.llm.spot_matching import spot_groups
from tickflow.llm.spot_signatures import SpotSigs


def fingerprint_report(
    docs: DataFrame,
    edited_text: Column,
    threshold: float = 0.8,
    spots: SpotSigs = SpotSigs(),
) -> DataFrame:
    """Return each document's fingerprint, two similarity scores and `class_id`.

    Each fingerprint is compared with those of `edited_text`, an expression over `text` and
    `next_text`, and of the next document. Clusters come from `spot_groups`. Null text is treated as
    empty.
    """
    clustered = spot_groups(docs.select("doc_id", "text"), threshold, spots)
    texts = with_next_text(clustered, ids=docs).withColumn("edited", edited_text)
    comparison = spots.compare(col("text"), col("edited"), col("next_text"))
    return texts.select(
        "doc_id",
        length("text").cast("long").alias("n_chars"),
        sha2("edited", 256).alias("edited_sha256"),
        comparison["fingerprints"][0].alias("fingerprint"),
        comparison["fingerprints"][1].alias("edited_fingerprint"),
        comparison["likeness"][0].alias("near_edited"),
        comparison["likeness"][1].alias("near_next"),
        "class_id",
    )
