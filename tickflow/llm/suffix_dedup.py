"""Exact substring deduplication using a distributed merge sort of suffixes.

Each task sorts a sample of its suffixes that is guaranteed to cover every repeat
(`suffix_sampling`) and shuffles them as front-coded runs. Each bucket merges its runs with a loser
tree (`suffix_runs`) into part of a sparse suffix array and its longest common prefix (LCP) array,
which identify the repeats. Hashes are used only for partitioning; equality is checked on the bytes.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    length,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tickflow.llm.batches import to_python_objects, limit_arrow_batches
from tickflow.llm.rows import (
    ROW_KEY,
    join_results,
    alias_columns,
    row_key_columns,
    utf8,
)
from tickflow.llm.suffix_sampling import Sampler
from tickflow.llm.suffix_tasks import (
    SHUFFLE_SCHEMA,
    SPAN_SCHEMA,
    core_census,
    find_repeats_in_bucket,
    sorted_runs,
)
from tickflow.plans.lookups import lookup_table

SUFFIXES_PER_BUCKET = 2**16
# Maximum hot cores to split per core length. The rest are merged unsplit, with the same result.
MAX_HOT_CORES = 100_000
# Expected number of occurrences in the sample for a core right at the skew threshold.
_SAMPLE_HITS = 64


def _plan_buckets(
    texts: DataFrame, min_bytes: int, bucket_suffixes: int
) -> tuple[Sampler, int]:
    """Choose the bucket count and detect hot cores, which would each fill half a bucket.

    Like range partition boundaries, hot cores come from a sample and affect only load balancing.
    """
    sampler = Sampler(min_bytes)
    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    estimated_suffixes = 2 * total_bytes // (sampler.reach_back + 2)
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(n_partitions, estimated_suffixes // bucket_suffixes)
    skew_threshold = max(_SAMPLE_HITS, estimated_suffixes // n_buckets // 2)
    sample = texts.select("text").sample(_SAMPLE_HITS / skew_threshold, seed=0)
    for _ in sampler.cores[1:]:
        hot_cores = (
            sample.mapInArrow(partial(core_census, sampler), "core long, context long")
            .groupBy("core")
            .agg(count_distinct("context").alias("contexts"))
            .filter(col("contexts") >= _SAMPLE_HITS)
            .orderBy(desc("contexts"))
            .limit(MAX_HOT_CORES)
            .collect()
        )
        if not hot_cores:
            break
        core_hashes = np.array([row.core for row in hot_cores]).view(np.uint64)
        sampler = replace(sampler, crowded=(*sampler.crowded, core_hashes))
    return sampler, n_buckets


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted array per document."""
    by_start = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = coalesce(col("start") > prev_max_end, lit(True))
    return (
        spans.withColumn("opens", is_new_span.cast("int"))
        .withColumn("number", F.sum("opens").over(by_start))
        .groupBy(*ROW_KEY, "number")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*ROW_KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def find_repeats(
    docs: DataFrame, min_bytes: int = 200, bucket_suffixes: int = SUFFIXES_PER_BUCKET
) -> DataFrame:
    """Add `spans`: the maximal byte ranges [`start`, `end`) covered by repeated substrings.

    A substring of `min_bytes` UTF-8 bytes is repeated if it also occurs at another position in any
    document. Occurrences may overlap, and all of them count. Matches never cross documents, so
    null, empty and shorter texts have no spans. Duplicate rows are covered in full.
    """
    if not 8 <= min_bytes < 2**15:
        raise ValueError("min_bytes must be from 8 to 32767")
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(*alias_columns(row_key_columns()), utf8().alias("text"))
    texts = texts.filter(length("text") >= min_bytes)
    sampler, n_buckets = _plan_buckets(texts, min_bytes, bucket_suffixes)

    def merge_bucket(bucket_table: pa.Table) -> pa.Table:
        return find_repeats_in_bucket(sampler, bucket_table)

    # Some buckets may read a failed task's runs while others read its retry's. Both attempts must
    # produce identical runs, so the input row order has to be deterministic.
    sorted_texts = texts.sortWithinPartitions(*ROW_KEY)
    runs = sorted_texts.mapInArrow(
        partial(sorted_runs, sampler, n_buckets), SHUFFLE_SCHEMA
    )
    repeats = lookup_table(
        _merge_spans(runs.groupBy("bucket").applyInArrow(merge_bucket, SPAN_SCHEMA)),
        "repeats",
    )
    empty_spans = array().cast(repeats.schema["spans"].dataType)
    return join_results(
        docs, row_key_columns(), repeats, {"spans": coalesce("spans", empty_spans)}
    )


def _concat_outside_spans(
    concat: Callable[[list[bytes]], bytes | str],
    arrow_type: pa.DataType,
    spark_type: str,
) -> Column:
    """Concatenate the bytes outside a document's spans using `concat`; null if it has no spans."""

    def remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        results = []
        for text, span_starts, span_ends in zip(
            to_python_objects(texts), starts.to_pylist(), ends.to_pylist()
        ):
            gaps = zip([0, *span_ends], [*span_starts, None])
            results.append(text and concat([text[start:end] for start, end in gaps]))
        return pa.array(results, arrow_type)

    text_with_repeats = when(size("spans") > 0, utf8())
    return arrow_udf(remove_spans, spark_type)(
        text_with_repeats, col("spans.start"), col("spans.end")
    )


def remove_repeats(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Add `spans` from `find_repeats`, and the remaining content as `kept_bytes` and `kept_text`.

    A span boundary can split a multi-byte character; `kept_text` drops the leftover bytes. For a
    null text, `kept_bytes` is empty and `kept_text` is null.
    """

    def decode_segments(segments: list[bytes]) -> str:
        return "".join(segment.decode(errors="ignore") for segment in segments)

    return find_repeats(docs, min_bytes).withColumns(
        {
            "kept_bytes": coalesce(
                _concat_outside_spans(b"".join, pa.binary(), "binary"), utf8()
            ),
            "kept_text": coalesce(
                _concat_outside_spans(decode_segments, pa.string(), "string"), "text"
            ),
        }
    )
