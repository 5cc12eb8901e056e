"""Tests for source mixing targets and sampling distributions. All texts are synthetic."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, lit, sequence, when

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    create_partitioned_df,
    generate_text,
    with_conflicting_columns,
)
from tickflow.llm import draws, queries, splitting_tree
from tickflow.llm.mixing import mix_sources, cycle_weights

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
SOURCES = ["web", None, "", "Books", "\uffff", "🙂", "web", "web"]


def words(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_targets(rows) -> tuple[Counter, dict]:
    """Return per-source word counts and targets for weights 5, 2, 1, 150% volume and max two passes."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    active_weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }
    targets, remaining = {}, Fraction(3, 2) * sizes.total()
    while True:
        shares = {
            source: remaining * weight / sum(active_weights.values())
            for source, weight in active_weights.items()
        }
        capped_sources = [
            source for source in active_weights if shares[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return sizes, targets | shares
        for source in capped_sources:
            targets[source], remaining = (
                2 * sizes[source],
                remaining - 2 * sizes[source],
            )
            del active_weights[source]


def assert_meets_targets(usage_df, rows):
    sizes, targets = reference_targets(rows)
    usage_rows = usage_df.collect()
    sampled_words = Counter()
    assert Counter((r.doc_id, r.size, r.source) for r in usage_rows) == Counter(
        (doc_id, len(words(text)), source) for doc_id, text, source in rows
    )
    for row in usage_rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(float(targets[row.source]), rel=1e-12)
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    counts, num_trials = (3, 0, 5, 2), 20_000
    population = lit(list(counts)).cast("array<long>")
    sample = draws.multivariate_hypergeometric(population, lit(4), col("id"))
    observed = collect_multiset(
        spark.range(num_trials).select(sample.alias("drawn")), "drawn"
    )
    assert len(observed) == 11
    for (outcome,), frequency in observed.items():
        expected = (
            num_trials * math.prod(map(math.comb, counts, outcome)) / math.comb(10, 4)
        )
        assert sum(outcome) == 4 and abs(frequency - expected) < 4 * math.sqrt(expected)


def test_large_hypergeometric_sample_has_expected_mean_and_stddev(spark):
    successes, failures, sample_size = (
        lit(n).cast("long") for n in (30_000, 5 * 10**9, 10**9)
    )
    sample = draws.hypergeometric(successes, failures, sample_size, col("id"))
    mean, stddev = spark.range(400).agg(avg(sample), F.stddev(sample)).first()
    assert mean == pytest.approx(6000, abs=14)
    assert stddev == pytest.approx(math.sqrt(30_000 * 0.2 * 0.8), rel=0.15)


def hypergeometric_pmf(successes: int, failures: int, sample_size: int) -> list[float]:
    outcome_counts = (
        math.comb(successes, k) * math.comb(failures, sample_size - k)
        for k in range(sample_size + 1)
    )
    return [
        count / math.comb(successes + failures, sample_size) for count in outcome_counts
    ]


def test_rejection_envelope_bounds_pmf_and_meets_min_acceptance_rate():
    sizes = [*range(1, 13), 30, 100, 10_000]
    for successes, failures, sample_size in product(sizes, sizes, sizes[:-1]):
        if sample_size < successes + failures:
            pmf = list(enumerate(hypergeometric_pmf(successes, failures, sample_size)))
            mean, peak = sum(count * p for count, p in pmf), max(p for _, p in pmf)
            variance = sum((count - mean) ** 2 * p for count, p in pmf)
            width = draws.HAT_SLOPE * math.sqrt(variance + 0.5) + draws.HAT_BASE
            assert all(
                (abs(n - mean) + 0.5) * math.sqrt(p / peak) <= width / 2 for n, p in pmf
            )
            assert 1 / (2 * width * peak) > 0.2


def test_hypergeometric_samples_match_pmf_for_narrow_and_wide_distributions(spark):
    cases = [
        (0, 0, 0),
        (4, 0, 2),
        (1, 1, 1),
        (2, 900, 30),
        (900, 2, 880),
        (300, 500, 350),
    ]
    trials_df = create_partitioned_df(spark, cases, "good long, bad long, taken long")
    trials_df = trials_df.withColumn("trial", explode(sequence(lit(1), lit(20_000))))
    sample = draws.hypergeometric(*map(col, trials_df.columns)).alias("drawn")
    observed = collect_multiset(
        trials_df.select("*", sample), "good", "bad", "taken", "drawn"
    )
    expected = {
        (*params, n): 20_000 * p
        for params in cases
        for n, p in enumerate(hypergeometric_pmf(*params))
        if p
    }
    assert observed.keys() <= expected.keys()
    assert all(
        abs(observed[key] - n) < 4 * math.sqrt(n) + 2 for key, n in expected.items()
    )


def test_log_factorial_ratio_preserves_precision_for_large_inputs(spark):
    cases = [(0, 0), (0, 40), (31, 1), (33, -33), (10**12, 50_000), (10**12, -7)]
    log_ratio = draws.log_factorial_ratio(col("n"), col("step"))
    for n, step, actual in (
        create_partitioned_df(spark, cases, "n long, step long")
        .select("*", log_ratio)
        .collect()
    ):
        expected = math.fsum(
            map(math.log, range(min(n, n + step) + 1, max(n, n + step) + 1))
        )
        assert actual == pytest.approx(
            math.copysign(expected, step), rel=1e-14, abs=1e-12
        )


def test_permute_index_produces_permutation_for_each_size(spark):
    indices_df = spark.range(1, 60).select(
        "id", explode(sequence(lit(0), col("id") - 1))
    )
    permuted = indices_df.select(
        "*", draws.permute_index(col("col"), col("id"), lit(7))
    ).collect()
    assert sorted((size, new_index) for size, _, new_index in permuted) == sorted(
        (size, index) for size, index, _ in permuted
    )
    assert sum(index == new_index for _, index, new_index in permuted) < 100


@pytest.mark.parametrize("group_size", [128, 4])
def test_quotas_are_fully_allocated_and_balanced_across_shards(
    spark, monkeypatch, group_size
):
    monkeypatch.setattr(splitting_tree, "GROUP_SIZE", group_size)
    quotas = dict(enumerate([3000, 0, 1, 40, 700, 2, 2, 90, 1500, 11]))
    quotas_df = create_partitioned_df(spark, quotas.items(), "number long, quota long")
    by_shard, by_source = Counter(), defaultdict(list)
    for shard, source_id, start, count in splitting_tree.allocate_shard_quotas(
        quotas_df, 3, seed=1
    ).collect():
        by_shard[shard] += count
        by_source[source_id] += range(start, start + count)
        assert abs(count - quotas[source_id] / 3) < 3 * math.sqrt(quotas[source_id])
    assert by_shard == dict.fromkeys(range(3), 1782)
    assert all(
        sorted(by_source[source_id]) == list(range(quota))
        for source_id, quota in quotas.items()
    )


def test_edge_case_rows_meet_targets_regardless_of_partitioning(spark):
    rows = [(*row, SOURCES[i % len(SOURCES)]) for i, row in enumerate(EDGE_CASE_ROWS)]
    rows += [
        (1, None, "silent"),
        (2, " ", "silent"),
        *[(3, generate_text(9, 900), "copies")] * 40,
    ]
    docs = with_conflicting_columns(
        create_partitioned_df(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    ).selectExpr("*", "1 size", "2 serial")
    size_options = {"block_words": 100, "shard_blocks": 300, "min_shards": 1}
    mixes = [
        mix_sources(df, cycle_weights([5, 2, 1]), 1.5, **size_options)
        for df in (docs, docs.repartition(7))
    ]
    assert_meets_targets(mixes[0].usage(), rows)
    assert (
        len(
            {
                frozenset(collect_multiset(mix.usage(), "doc_id", "taken").items())
                for mix in mixes
            }
        )
        == 1
    )
    assert len({frozenset(collect_multiset(mix.blocks, "*")) for mix in mixes}) == 1


def test_written_shards_match_usage_and_manifest(spark, tmp_path):
    texts = [" \n".join(f"{n}.{word}" for word in range(n * 7 % 90)) for n in range(90)]
    rows = [(n, text, "abc"[n % 3]) for n, text in enumerate(texts)]
    weight = when(col("source") == "a", 3.0).when(col("source") == "b", 1.0)
    mix = mix_sources(
        create_partitioned_df(spark, rows, SOURCE_DOCUMENT_SCHEMA),
        weight,
        0.7,
        block_words=16,
        min_shards=4,
    )
    mix.write(f"{tmp_path}/mix")
    written_rows = spark.read.parquet(f"{tmp_path}/mix").collect()
    word_counts = Counter()
    sampled_words = Counter()
    slots = defaultdict(dict)
    for row in written_rows:
        span = range(row.first_word, row.first_word + row.n_words)
        assert words(row.text) == [f"{row.doc_id}.{word}" for word in span]
        word_counts.update((row.source, word) for word in words(row.text))
        sampled_words[row.doc_id] += row.n_words
        slots[row.shard][row.slot] = row.source
    assert sampled_words == Counter(
        dict(mix.usage().select("doc_id", "taken").collect())
    )
    assert {(source, n) for (source, _), n in word_counts.items()} == {
        ("a", 1),
        ("a", 2),
        ("b", 1),
    }
    for shard, source, n_blocks, n_words in mix.manifest().collect():
        matching_rows = [
            row for row in written_rows if (row.shard, row.source) == (shard, source)
        ]
        assert (n_blocks, n_words) == (
            len({r.slot for r in matching_rows}),
            sum(r.n_words for r in matching_rows),
        )
    assert mix.manifest().agg(F.sum("words")).first()[0] == sampled_words.total()
    shard_sizes = sorted(map(len, slots.values()))
    assert len(shard_sizes) == 4 and shard_sizes[-1] - shard_sizes[0] <= 1
    for shard in slots.values():
        assert list(shard) == list(range(len(shard)))
        assert re.search("ab+a", "".join(shard.values()))


@pytest.mark.parametrize("block_words", [7, 40_000])
def test_single_pass_preserves_texts_except_leading_whitespace(spark, block_words):
    texts = ["\v\f é\u00a0ö\u2028 \x1c\r\n𝔘\t", "w " * 90_000, "x" * 500_000, " one"]
    rows = [(doc_id, text, "web") for doc_id, text in enumerate([*texts, " ", None])]
    mix = mix_sources(
        create_partitioned_df(spark, rows, SOURCE_DOCUMENT_SCHEMA),
        lit(1),
        block_words=block_words,
        min_shards=2,
    )
    reconstructed = defaultdict(str)
    for row in sorted(mix.texts().collect(), key=lambda row: row.first_word):
        assert len(words(row.text)) == row.n_words
        reconstructed[row.doc_id] += row.text
    assert reconstructed == {
        doc_id: text.lstrip(" \v\f") for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, "", "web"), (2, None, None)], [(1, "one", None)]]
)
def test_empty_and_single_word_corpora_meet_targets(spark, rows):
    mix = mix_sources(
        create_partitioned_df(spark, rows, SOURCE_DOCUMENT_SCHEMA),
        cycle_weights([5, 2, 1]),
        1.5,
        min_shards=2,
    )
    assert_meets_targets(mix.usage(), rows)


def test_source_mix_query_meets_targets_without_python_udfs(spark, sample_dir):
    docs = queries.table(spark, sample_dir, "documents")
    usage_df = queries.source_mix(spark, sample_dir)
    assert_meets_targets(usage_df, docs.select("doc_id", "text", "source").collect())
    assert not re.search(
        "Python|Arrow", usage_df._jdf.queryExecution().executedPlan().toString()
    )
