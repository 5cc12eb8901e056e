"""Mix corpus sources according to target weights, using only DataFrame operations.

Each source's documents are concatenated in random order and split into blocks of words. The
source's target determines its block quota: zero or more full passes, each permuted independently,
followed by a partial pass. `splitting_tree` allocates the quotas across shards. Each shard takes a
contiguous range of every source's block sequence and randomizes the order of its blocks. Planning
uses only word counts, so text is not shuffled until the mix is written. No step collects a source's
documents in one partition, so heavily skewed sources are supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    concat,
    count,
    explode,
    floor,
    get,
    greatest,
    ifnull,
    inline,
    least,
    lit,
    ltrim,
    regexp_count,
    regexp_extract_all,
    regexp_substr,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tickflow.functions.exact import int_div
from tickflow.llm.draws import permute_index
from tickflow.llm.ordering import numbered, with_offsets
from tickflow.llm.rows import ROW_KEY, alias_columns, row_key_columns
from tickflow.llm.splitting_tree import allocate_shard_quotas
from tickflow.plans.lookups import join_null_safe, lookup_table
from tickflow.plans.scratch import materialize

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_WORD_PATTERN = f"(?:[^{_WHITESPACE_CHARS}]++[{_WHITESPACE_CHARS}]*+)"
_PER_SOURCE_COLUMNS = ("source_size", "target")
_BLOCK_KEYS = ["number", "block"]
_MAX_DRAWING_TASKS = 50_000


def cycle_weights(weights: Sequence[float]) -> Column:
    """Return an expression that assigns `weights` to sources round-robin by source number."""
    return get(array(*map(lit, weights)), (col("number") % len(weights)).cast("int"))


def _target_word_count(sources: DataFrame, volume: float, max_passes: float) -> Column:
    """Allocate words to sources by weight, capping each source and redistributing the excess."""
    weight = col("weight")
    max_words = col("source_size") * float(max_passes)
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (max_words <= weight * words_per_weight)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_words)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_estimate = (
            (volume * total_words - (capped_words or 0)) / float(uncapped_weight)
            if uncapped_weight
            else 0
        )
        if next_estimate <= words_per_weight:
            return least(max_words, weight * words_per_weight)
        words_per_weight = next_estimate


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, volume: float, max_passes: float
) -> DataFrame:
    """Compute each source's `number`, size, word offset, `target` and rounded target (`wanted`)."""
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    increments = {"number": lit(1), "source_start": col("source_size")}
    # Cast to decimal so that the sum of weights does not depend on row order.
    clamped_weight = greatest(weight.cast("decimal(38, 12)"), lit(0))
    ranked = with_offsets(source_sizes, [asc_nulls_last("source")], **increments)
    sources = materialize(ranked.withColumn("weight", clamped_weight), "source-weights")
    rounded_target = least(
        floor(col("target") + 0.5), floor(col("source_size") * max_passes)
    )
    targets = sources.withColumn(
        "target", _target_word_count(sources, volume, max_passes)
    )
    return lookup_table(targets.withColumn("wanted", rounded_target), "source-targets")


def _sample_blocks(
    sources: DataFrame, block_words: int, shard_blocks: int, min_shards: int, seed: int
) -> DataFrame:
    """Sample a source `block` for each `shard` and `slot`, with the number of `words` to take."""
    source_size = col("source_size")
    target_words = col("wanted")

    def count_blocks(num_words: Column) -> Column:
        return int_div(num_words + (block_words - 1), block_words)

    quota = int_div(target_words, source_size) * count_blocks(
        source_size
    ) + count_blocks(target_words % source_size)
    quotas = sources.select(
        "number", when(source_size > 0, quota).otherwise(0).alias("quota")
    )
    total_blocks = quotas.agg(F.sum("quota")).first()[0] or 0
    num_shards = max(min_shards, -(-total_blocks // shard_blocks))
    allocations = allocate_shard_quotas(quotas, num_shards, seed)
    # Allocations are small until exploded into blocks, so Spark would otherwise use a single task.
    num_partitions = min(num_shards, _MAX_DRAWING_TASKS)

    draw_index = explode(sequence("first", col("first") + col("count") - 1))
    pass_index = int_div(col("draw"), count_blocks(source_size))
    position = col("draw") % count_blocks(source_size)
    # A source's partial block comes last in every pass, so only the final draw needs truncating.
    # The permutation references its size and seed at every swap, so precompute them as columns.
    permutation_columns = {
        "full": int_div(source_size, block_words),
        "key": xxhash64(lit(seed), "number", pass_index),
    }
    num_full_blocks = col("full")
    permuted_index = permute_index(position, num_full_blocks, col("key"))
    remaining_words = (
        least(source_size, target_words - pass_index * source_size)
        - position * block_words
    )
    random_order = xxhash64(lit(seed), "shard", "number", "draw"), "number", "draw"
    slot = row_number().over(Window.partitionBy("shard").orderBy(*random_order)) - 1
    return (
        allocations.join(sources, "number")
        .repartition(num_partitions, "shard")
        .withColumn("draw", draw_index)
        .withColumns(permutation_columns)
        .select(
            "shard",
            slot.alias("slot"),
            "number",
            when(position < num_full_blocks, permuted_index)
            .otherwise(position)
            .alias("block"),
            least(remaining_words, lit(block_words)).alias("words"),
        )
    )


def _leading_words_pattern(num_words: Column) -> Column:
    """Build a regex matching the first `num_words` words, including trailing whitespace."""
    return concat(lit(rf"\A{_WORD_PATTERN}{{"), num_words.cast("string"), lit("}+"))


@dataclass(frozen=True)
class MixPlan:
    """A planned mix: each document's offset in its source (`layout`) and the sampled `blocks`."""

    docs: DataFrame
    sources: DataFrame
    layout: DataFrame
    blocks: DataFrame
    block_words: int

    def _fragments(self) -> Column:
        """Split a non-empty document's word range into one fragment per block it overlaps."""
        start = col("start")
        end = col("start") + col("size")

        def build_fragment(block: Column) -> Column:
            fragment_start = greatest(start, block * self.block_words)
            return struct(
                block.alias("block"),
                (fragment_start - block * self.block_words).alias("offset"),
                (fragment_start - start).alias("first_word"),
                (least(end, (block + 1) * self.block_words) - fragment_start).alias(
                    "length"
                ),
            )

        blocks = sequence(
            int_div(start, self.block_words), int_div(end - 1, self.block_words)
        )
        return transform(blocks, build_fragment)

    @staticmethod
    def _taken() -> Column:
        return least("length", greatest(col("words") - col("offset"), lit(0)))

    def usage(self) -> DataFrame:
        """Return each document's `size`, source size and `target`, and words sampled (`taken`)."""
        columns = ("doc_id", "source", "size", *_PER_SOURCE_COLUMNS)
        has_words = col("size") > 0
        doc_usage = (
            self.layout.filter(has_words)
            .select("*", inline(self._fragments()))
            .join(self.blocks, _BLOCK_KEYS, "left")
            .groupBy("serial", *columns)
            .agg(F.sum(self._taken()).alias("taken"))
        )
        return doc_usage.drop("serial").union(
            self.layout.filter(~has_words).select(*columns, lit(0))
        )

    def manifest(self) -> DataFrame:
        """Count `blocks` and `words` per `shard` and `source`, without reading any text."""
        aggregations = count("*").alias("blocks"), F.sum("words").alias("words")
        allocations = self.blocks.groupBy("shard", "number").agg(*aggregations)
        return allocations.join(self.sources, "number").select(
            "shard", "source", "blocks", "words"
        )

    def texts(self) -> DataFrame:
        """Return the mixed corpus as `text` fragments of `n_words` words starting at `first_word`.

        Sort by `shard`, `slot` and `offset` to read it in order. Trailing whitespace is preserved.
        """
        texts = self.docs.select(
            *alias_columns(row_key_columns()), "text"
        ).dropDuplicates(list(ROW_KEY))
        # Split each text directly into fragments: the rest of its first block, then full blocks.
        first_block_capacity = self.block_words - col("start") % self.block_words
        fragment_pattern = concat(
            _leading_words_pattern(first_block_capacity),
            lit(f"|{_WORD_PATTERN}{{1,{self.block_words}}}+"),
        )
        fragment_texts = regexp_extract_all(
            ltrim("text", lit(" \t\n\v\f\r")), fragment_pattern, 0
        )
        fragments = zip_with(
            self._fragments(),
            fragment_texts,
            lambda fragment, text: fragment.withField("text", text),
        )
        is_full_fragment = col("n_words") == col("length")
        truncated_text = regexp_substr("text", _leading_words_pattern(col("n_words")))
        return (
            self.layout.filter(col("size") > 0)
            .join(texts, list(ROW_KEY))
            .select("doc_id", "source", "number", inline(fragments))
            .join(self.blocks, _BLOCK_KEYS)
            .withColumn("n_words", self._taken())
            .filter(col("n_words") > 0)
            .withColumn(
                "text", when(is_full_fragment, col("text")).otherwise(truncated_text)
            )
            .select(
                "shard",
                "slot",
                "offset",
                "source",
                "doc_id",
                "first_word",
                "n_words",
                "text",
            )
        )

    def write(self, path: str) -> None:
        """Write `texts` to a new Parquet directory, partitioned by shard and sorted within each."""
        sorted_texts = (
            self.texts()
            .repartition("shard")
            .sortWithinPartitions("shard", "slot", "offset")
        )
        sorted_texts.write.partitionBy("shard").parquet(path)


def mix_sources(
    docs: DataFrame,
    weight: Column,
    volume: float = 1.0,
    max_passes: float = 2,
    block_words: int = 1024,
    shard_blocks: int = 16_384,
    min_shards: int = 8,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with `volume` times the word count of `docs` (columns `doc_id`, `text`, `source`).

    `weight` may reference `source`, `source_size` and `number`, the source's zero-based index in
    code point order. Rows with a null source form the last source. Null or negative weights are
    treated as 0. Each source's target is capped at `max_passes` times its size, so the mix may be
    smaller than `volume` requests. Targets are met to the nearest word, and the number of times
    each word in a source is sampled differs by at most one.

    Null or blank texts have size 0 and are never sampled. Duplicate rows count as separate
    documents, other columns are ignored, and empty input produces an empty mix. The result is
    deterministic for the same rows and `seed`, regardless of partitioning.
    """
    if min(block_words, shard_blocks, min_shards) < 1 or min(volume, max_passes) < 0:
        raise ValueError(
            "sizes must be positive, and volume and max_passes must not be negative"
        )
    word_count = ifnull(
        regexp_count("text", lit(f"[^{_WHITESPACE_CHARS}]++")), lit(0)
    ).cast("long")
    word_counts = docs.select(
        "doc_id", "source", *alias_columns(row_key_columns()), word_count.alias("size")
    )
    doc_sizes = numbered(word_counts, "document-sizes")
    sources = _compute_source_targets(doc_sizes, weight, volume, max_passes)

    sort_keys = [
        asc_nulls_last("source"),
        xxhash64(lit(seed), *ROW_KEY),
        "doc_id",
        "serial",
    ]
    doc_offsets = with_offsets(doc_sizes, sort_keys, start=col("size"))
    start_in_source = (col("start") - col("source_start")).alias("start")
    layout = join_null_safe(doc_offsets, sources, ["source"], "inner")
    layout = layout.select(
        *doc_sizes.columns, *_PER_SOURCE_COLUMNS, "number", start_in_source
    )
    blocks = _sample_blocks(sources, block_words, shard_blocks, min_shards, seed)
    return MixPlan(
        docs, sources, layout, lookup_table(blocks, "mix-blocks"), block_words
    )
