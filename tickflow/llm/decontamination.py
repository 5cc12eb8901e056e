"""Detect benchmark contamination in documents using only DataFrame operations.

Jaccard similarity between a short item and a long document is close to zero, so matching uses
containment: the fraction of the item's shingles found in the document. As in LSH Ensemble (Zhu et
al., 2016), indexed sets are partitioned by size, and each partition's MinHash parameters are derived
from its maximum size. Signatures are bottom-k MinHashes, with k greater than the number of shingles
a match may be missing. A document probes each partition with all of its hashes up to the maximum
in that partition's signatures. This guarantees no false negatives; candidates are then verified
against the actual shingles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    explode_outer,
    flatten,
    get,
    isnotnull,
    least,
    lit,
    log2,
    lower,
    regexp_extract_all,
    sequence,
    sha2,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from tickflow.llm.rows import ROW_KEY, join_results, alias_columns, row_key_columns
from tickflow.plans.lookups import lookup_table
from tickflow.plans.scratch import materialize

# Signature hashes beyond the allowed misses, so one common phrase is not enough for a candidate.
_EXTRA_HASHES = 2


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0).alias(
        "words"
    )


def _explode_shingle_positions(df: DataFrame) -> DataFrame:
    """Return one row per start position (`place`) of a `width`-word shingle in `words`."""
    last_start = F.size("words") - col("width")
    positions = explode_outer(when(last_start >= 0, sequence(lit(0), last_start)))
    return df.withColumn("place", positions).filter(isnotnull("place"))


def _shingle_columns(max_words: int) -> list[Column]:
    """Return one column per word of the shingle at `place`, null-padded beyond its `width`."""
    return [
        when(col("width") > index, get("words", col("place") + index))
        for index in range(max_words)
    ]


def _document_shingle_positions(
    docs: DataFrame, widths: Sequence[int], *keys: str
) -> DataFrame:
    tokenized = docs.select(*keys, _words())
    return _explode_shingle_positions(
        tokenized.withColumn("width", explode(lit(list(widths)).cast("array<int>")))
    )


def _min_required_matches(size: Column, threshold: float) -> Column:
    """Return how many of `size` shingles must match to meet `threshold`, using exact decimals."""
    return ceil(size * lit(threshold).cast("decimal(9, 8)")).cast("int")


def _build_item_index(
    items: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Build an index with one row per distinct tokenized item text.

    Rows hold `item_ids`, the size `partition`, `shingles`, `signature` and the required `hits`.
    """
    unique_items = (
        items.select("item_id", _words())
        .filter(F.size("words") > 0)
        .groupBy("words")
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn("item", sha2(array_join("words", " "), 256))
        .withColumn("width", least(F.size("words"), lit(shingle_words)))
    )

    def shingle_at(position: Column) -> Column:
        return array_join(F.slice("words", position, col("width")), " ")

    def hash_shingle(words: Column) -> Column:
        return xxhash64(*(get(words, index) for index in range(shingle_words)))

    positions = sequence(lit(1), F.size("words") - col("width") + 1)
    size = F.size("shingles")
    # Partition by shingle count, rounded up to a power of two.
    max_size = F.pow(lit(2), ceil(log2(size))).cast("int")
    signature_length = least(
        size, max_size - _min_required_matches(max_size, threshold) + _EXTRA_HASHES
    )
    shingled = unique_items.withColumn(
        "shingles", array_distinct(transform(positions, shingle_at))
    )
    hashes = transform(
        transform("shingles", lambda shingle: split(shingle, " ")), hash_shingle
    )
    return shingled.select(
        "item",
        "item_ids",
        "width",
        max_size.alias("partition"),
        "shingles",
        F.slice(sort_array(hashes), 1, signature_length).alias("signature"),
        (signature_length - (size - _min_required_matches(size, threshold))).alias(
            "hits"
        ),
    )


def _compute_hash_upper_bounds(index: DataFrame) -> DataFrame:
    """Return the maximum signature hash and item count per shingle `width` and size `partition`."""
    max_hash = F.max(array_max("signature")).alias("ceiling")
    return index.groupBy("width", "partition").agg(max_hash, count("*").alias("items"))


def estimate_partition_costs(
    items: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Estimate search cost as the fraction of a document's shingles that probe each partition."""
    upper_bounds = _compute_hash_upper_bounds(
        _build_item_index(items, shingle_words, threshold)
    )
    return upper_bounds.withColumn(
        "probed_share", col("ceiling") / 2.0**64 + 0.5
    ).drop("ceiling")


def find_contaminated_documents(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each contaminated document's row key, matched `item_ids` and maximum `containment`."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    index = materialize(
        _build_item_index(items, shingle_words, threshold), "benchmark-index"
    )
    # Safe to collect: size bounds double between partitions, so there are a few dozen at most.
    partitions = _compute_hash_upper_bounds(index).collect()
    widths = sorted({part.width for part in partitions})
    probed_partitions = [
        when(
            (col("width") == part.width) & (col("hash") <= part.ceiling), part.partition
        )
        for part in partitions
    ]

    keyed_docs = docs.select(*alias_columns(row_key_columns()), "text")
    signatures = index.select(
        "item", "hits", "partition", explode("signature").alias("hash")
    )
    candidates = lookup_table(
        _document_shingle_positions(keyed_docs, widths, *ROW_KEY)
        .select(
            *ROW_KEY, "width", xxhash64(*_shingle_columns(shingle_words)).alias("hash")
        )
        .withColumn("partition", explode(array(*probed_partitions).cast("array<int>")))
        .join(lookup_table(signatures, "signatures"), ["partition", "hash"])
        .groupBy(*ROW_KEY, "item", "hits")
        .count()
        .filter(col("count") >= col("hits"))
        .select(*ROW_KEY, "item"),
        "leak-candidates",
    )

    candidate_docs = keyed_docs.join(candidates, list(ROW_KEY), "left_semi")
    shingles = index.select(
        "item", F.size("shingles").alias("size"), explode("shingles").alias("shingle")
    )
    verified = (
        _document_shingle_positions(candidate_docs, widths, *ROW_KEY)
        .select(
            *ROW_KEY, concat_ws(" ", *_shingle_columns(shingle_words)).alias("shingle")
        )
        .join(lookup_table(shingles, "benchmark-shingles"), "shingle")
        .join(candidates, [*ROW_KEY, "item"], "left_semi")
        .groupBy(*ROW_KEY, "item", "size")
        .agg(count_distinct("shingle").alias("shared"))
        .filter(col("shared") >= _min_required_matches(col("size"), threshold))
    )
    return (
        verified.join(
            lookup_table(index.select("item", "item_ids"), "item-ids"), "item"
        )
        .groupBy(*ROW_KEY)
        .agg(
            sort_array(array_distinct(flatten(collect_list("item_ids")))).alias(
                "item_ids"
            ),
            F.max(col("shared") / col("size")).alias("containment"),
        )
    )


def mark_contamination(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Add `contaminated`, the matched `item_ids` and their maximum `containment` (0 if none).

    A document is contaminated if it contains at least a `threshold` fraction of the distinct
    shingles of an item (`item_id`, `text`), in any position or order. Words are lowercased runs of
    letters and digits. An item shorter than one shingle must match in full. Items and documents
    with no words or null text never match. An item with a null ID still flags the document but is
    omitted from `item_ids`.
    """
    matches = lookup_table(
        find_contaminated_documents(docs, items, shingle_words, threshold), "leaks"
    )
    result_cols = {
        "contaminated": isnotnull("containment"),
        "item_ids": coalesce(
            "item_ids", array().cast(matches.schema["item_ids"].dataType)
        ),
        "containment": coalesce("containment", lit(0.0)),
    }
    return join_results(docs, row_key_columns(), matches, result_cols)
