import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    create_partitioned_df,
    generate_text,
    with_conflicting_columns,
)
from tickflow.llm import queries
from tickflow.llm.decontamination import mark_contamination, estimate_partition_costs
from tickflow.llm.quality import FtrlOptimizer, score_quality, train_quality_model
from tickflow.llm.url_filter import label_by_keywords, filter_urls, create_rule_table
from tickflow.llm.url_model import MarkovClassifier, calibrate

ITEMS = "item_id long, text string"
LABELS = "doc_id long, quality int"
PAGES = "n long, url string"
EXAMPLE_SCHEMA = "url string, rejected boolean"


def uses_python_udf(df) -> bool:
    return bool(re.search("Python|Pandas|Arrow", df._jdf.queryExecution().toString()))


def test_quality_on_held_out_labels(spark, sample_dir):
    scored = queries.quality_scores(spark, sample_dir).where("held_out")
    rows = scored.join(queries.table(spark, sample_dir, "labels"), "doc_id").collect()
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= 0.9
        )


def test_shard_averaging_is_independent_of_partitioning(spark, odd_docs):
    texts = [
        generate_text(n, 60) if n % 2 else " | ".join(generate_text(n, 60).split())
        for n in range(1000, 1120)
    ]
    docs = create_partitioned_df(spark, enumerate(texts))
    ignored_labels = [(None, 1), (0, None), (2, 7), (500, 0), (4, 1)]
    labels = create_partitioned_df(
        spark, [(n, n % 2) for n in range(80)] + ignored_labels, LABELS
    )
    weights = train_quality_model(docs, labels, shard_examples=30)
    repartitioned_weights = train_quality_model(
        docs.repartition(5), labels, shard_examples=30
    )
    assert np.array_equal(weights, repartitioned_weights)
    held_out = score_quality(docs.where("doc_id >= 80"), weights, threshold=0.5)
    assert collect_multiset(held_out, "doc_id", "predicted") == Counter(
        (n, n % 2) for n in range(80, 120)
    )
    scores = [
        row.score for row in score_quality(odd_docs, weights).select("score").collect()
    ]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores
    )


def test_training_deduplicates_examples(spark):
    rows = [(n, generate_text(n, 40)) for n in range(30)]
    labels = create_partitioned_df(spark, [(n, n % 2) for n in range(30)], LABELS)
    expected = train_quality_model(
        create_partitioned_df(spark, rows), labels, shard_examples=8
    )
    docs_with_duplicates = create_partitioned_df(
        spark, rows + rows[:3] + rows[5:6] * 200
    )
    assert np.array_equal(
        train_quality_model(docs_with_duplicates, labels, shard_examples=8), expected
    )


def test_max_labels_samples_by_hash(spark):
    docs = create_partitioned_df(spark, [(n, generate_text(n, 12)) for n in range(400)])
    labels = create_partitioned_df(spark, [(n, n % 2) for n in range(400)], LABELS)
    sampled_labels = labels.orderBy(xxhash64("doc_id")).limit(25)
    weights = train_quality_model(docs, labels, max_labels=25)
    assert np.array_equal(weights, train_quality_model(docs, sampled_labels))
    assert not np.array_equal(weights, train_quality_model(docs, labels))


def test_empty_training_set_gives_neutral_scores(spark, odd_docs, no_docs):
    weights = train_quality_model(
        no_docs, create_partitioned_df(spark, [(1, 1)], LABELS)
    )
    assert collect_multiset(score_quality(odd_docs, weights), "score", "predicted") == {
        (0.5, 1): len(EDGE_CASE_ROWS)
    }
    assert score_quality(no_docs, weights).isEmpty()


def test_ftrl_update_matches_published_formula():
    example = np.array([3, 5]), np.array([1.0, 0.1], np.float32), 1
    weights = FtrlOptimizer(alpha=0.5, beta=1, l1=0.1, l2=1, epochs=1).fit([example])
    # The gradients are -0.5 and -0.05; the second is within the L1 threshold, so its weight is 0.
    assert weights[[3, 5]] == pytest.approx([0.4 / (1.5 / 0.5 + 1), 0])


def reference_contamination(text: str | None, items) -> tuple[tuple, float]:
    def extract_shingles(text: str | None, width: int) -> set:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}

    containment = {}
    for item_id, item in items:
        if width := min(5, len(re.findall(r"[^\W_]+", item or ""))):
            item_shingles = extract_shingles(item, width)
            overlap = len(item_shingles & extract_shingles(text, width))
            if 5 * overlap >= 4 * len(item_shingles):
                containment[item_id] = overlap / len(item_shingles)
    return tuple(sorted(n for n in containment if n is not None)), max(
        containment.values(), default=0.0
    )


def test_contamination_matches_brute_force(spark, odd_docs):
    sizes = [5, 6, 9, 14, 19, 20, 21, 36, 37, 70]
    items = [
        (n, generate_text(50 + n, size).replace("ß", "s"))
        for n, size in enumerate(sizes)
    ]
    overlapping_texts = [
        f"{generate_text(offset, 30)} {' '.join(text.upper().split()[offset:])} {generate_text(-offset, 30)}"
        for _, text in items
        for offset in (0, 1, 2, 3, 4, 6, 7, 13, 14)
    ]
    rows = list(
        enumerate([*overlapping_texts, items[0][1] + " and " + items[9][1]], start=1000)
    )
    items += [
        (20, None),
        (21, " ... "),
        (22, "two, WORDS"),
        (23, items[3][1]),
        items[4],
    ]
    items += [
        (None, "echo " * 9),
        (24, " ".join(EDGE_CASE_ROWS[-1][1].split()[50_000:50_012])),
    ]
    docs = odd_docs.unionByName(
        create_partitioned_df(spark, rows), allowMissingColumns=True
    )
    marked = mark_contamination(docs, create_partitioned_df(spark, items, ITEMS))
    expected = [
        (doc_id, *reference_contamination(text, items))
        for doc_id, text in EDGE_CASE_ROWS + rows
    ]
    assert 0.8 in {row[2] for row in expected}
    assert collect_multiset(
        marked, "doc_id", "item_ids", "containment", "contaminated"
    ) == Counter((*row, row[2] > 0) for row in expected)
    assert not uses_python_udf(marked)


def test_partitions_of_longer_items_are_probed_by_fewer_shingles(spark):
    items = [
        (n, generate_text(n, length))
        for n, length in enumerate([6, 12, 60, 60, 1000, 1000])
    ]
    costs = sorted(
        estimate_partition_costs(create_partitioned_df(spark, items, ITEMS)).collect()
    )
    assert [(row.partition, row["items"]) for row in costs] == [
        (2, 1),
        (8, 1),
        (64, 2),
        (1024, 2),
    ]
    assert costs[-1].probed_share == pytest.approx(0.21, abs=0.04)


def test_contamination_with_empty_benchmark_or_corpus(spark, odd_docs, no_docs):
    marked = mark_contamination(odd_docs, create_partitioned_df(spark, [], ITEMS))
    assert collect_multiset(marked, "contaminated") == {(False,): len(EDGE_CASE_ROWS)}
    assert mark_contamination(
        no_docs, create_partitioned_df(spark, [(1, "an item")], ITEMS)
    ).isEmpty()


# All URLs in these tests are synthetic.
URL_RULE_CASES = [
    (
        "HTTP://M.Example.NET/en/P?q=/x#y",
        "m.example.net",
        "/en/P",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    (
        "https://a.b.example.com/de/1",
        "a.b.example.com",
        "/de/1",
        "example.com/de/",
        "block",
    ),
    ("x://É.org/fr/a://b\nc", "É.org", "/fr/a://b\nc", "org/fr/", "allow"),
    ("http://example.net?/en/", "example.net", "", None, None),
    ("http://example.net:80/en/", "example.net:80", "/en/", None, None),
    ("http://internet/", "internet", "/", None, None),
    ("http://long.com/" + "é" * 50_000, "long.com", "/" + "é" * 50_000, None, None),
    ("example.net/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def test_longest_matching_rule_takes_precedence(spark):
    rows = [(n, case[0]) for n, case in enumerate(URL_RULE_CASES)]
    pages = with_conflicting_columns(
        create_partitioned_df(spark, [*rows, rows[0], (None, rows[1][1])], PAGES)
    )
    rules = create_rule_table(
        spark, [*queries.URL_RULES, ("block", None, "/"), ("maybe", "com", "/")]
    )
    classified = filter_urls(pages, rules)
    assert not uses_python_udf(classified)
    result = classified.collect()
    cases = {case[0]: case[1:] for case in URL_RULE_CASES}
    assert len(result) == len(URL_RULE_CASES) + 2
    for row in result:
        model_verdict = "block" if row.block_probability > 0.5 else "allow"
        *fields, verdict = cases[row.url]
        assert [row.host, row.path, row.rule, row.verdict] == [
            *fields,
            verdict or model_verdict,
        ]


def test_falls_back_to_model_when_no_rule_matches(spark):
    def build_url(index: int, domain: str) -> str:
        topic = ("news", "science")[index % 4 // 2] if index % 2 else "win-cash-now"
        return f"https://site{index}.{domain}/{topic}/{index * 37 % 101}"

    examples = create_partitioned_df(
        spark, [(build_url(n, "org"), n % 2 == 0) for n in range(200)], EXAMPLE_SCHEMA
    )
    pages = create_partitioned_df(
        spark, [(n, build_url(n, "com")) for n in range(300, 340)], PAGES
    )
    verdicts = collect_multiset(
        filter_urls(pages, create_rule_table(spark, []), examples), "n", "verdict"
    )
    assert verdicts == Counter(
        (n, "allow" if n % 2 else "block") for n in range(300, 340)
    )


def test_likelihoods_match_reference_witten_bell_model(spark):
    examples = [
        ("abab", False),
        ("abc", False),
        ("cab", True),
        ("ccc", True),
        ("bca", True),
    ]

    def extract_trigrams(url: str) -> list[str]:
        return [f"\2\2{url}\3"[i : i + 3] for i in range(len(url) + 1)]

    def estimate_probability(trigram: str, rejected: bool) -> float:
        estimate = 1 / 256
        for context in ("", trigram[1], trigram[:2]):
            successors = [
                (g[2], r)
                for u, r in examples
                for g in extract_trigrams(u)
                if g[:2].endswith(context)
            ]
            class_chars = [char for char, label in successors if label == rejected]
            if len(successors) >= 2 and class_chars:
                num_distinct = len(set(class_chars))
                estimate = (class_chars.count(trigram[2]) + num_distinct * estimate) / (
                    len(class_chars) + num_distinct
                )
        return estimate

    model = MarkovClassifier.fit(
        create_partitioned_df(spark, examples, EXAMPLE_SCHEMA), 2, 2
    )
    for url, ratio in model.score(
        create_partitioned_df(spark, zip(["abca", "zc", ""]), "url string")
    ).collect():
        ratios = [
            math.log(estimate_probability(g, True) / estimate_probability(g, False))
            for g in extract_trigrams(url)
        ]
        assert ratio == pytest.approx(np.mean(ratios), abs=1e-5)


def test_calibration_matches_two_class_gaussian_posterior(spark):
    ratios = {False: [-1.0, -0.2, 0.3, -0.7], True: [0.4, 1.5]}
    rows = [
        (ratio, label)
        for label, class_ratios in ratios.items()
        for ratio in class_ratios
    ]
    scored = create_partitioned_df(spark, rows, "ratio double, rejected boolean")
    variance = np.mean([(ratio - np.mean(ratios[label])) ** 2 for ratio, label in rows])
    for ratio, probability in scored.select("ratio", calibrate(scored)).collect():
        allow_likelihood, block_likelihood = (
            np.exp(-((ratio - np.mean(class_ratios)) ** 2) / 2 / variance)
            for class_ratios in ratios.values()
        )
        assert probability == pytest.approx(
            block_likelihood / (block_likelihood + allow_likelihood), abs=1e-5
        )


def test_unmatched_urls_are_classified_by_keywords_not_domain(spark, tmp_path):
    spam = [
        f"{word}-{suffix}"
        for word in ("casino", "poker")
        for suffix in ("win", "max", "top", "24")
    ]
    benign = [
        generate_text(seed, 2).replace(" ", "-").strip(".,\n") for seed in range(40)
    ]
    tlds = list(enumerate(["com", "org"] * 3))
    urls = [
        f"https://{site}.example.{tld}/es/{n}"
        for site in spam + benign
        for n, tld in tlds
    ]
    pages = create_partitioned_df(spark, enumerate(urls), "page_id long, url string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    for row in queries.url_verdicts(spark, str(tmp_path)).collect():
        assert (row.verdict == "block") == bool(
            re.search("casino|poker", row.host)
        ), row

    expected = {
        "casinowin": "block",
        "megapokermax": "block",
        "kalomiren-tusa": "allow",
    }
    new_pages = create_partitioned_df(
        spark, [(0, f"https://{site}.example.org/es/1") for site in expected], PAGES
    )
    examples = label_by_keywords(pages, queries.SPAM_WORDS)
    classified = filter_urls(
        new_pages, create_rule_table(spark, []), examples
    ).collect()
    assert {row.host.partition(".")[0]: row.verdict for row in classified} == expected


def test_urls_without_evidence_are_allowed(spark):
    rules = create_rule_table(spark, queries.URL_RULES)
    pages = create_partitioned_df(
        spark, [(1, "http://a.com/"), (2, "http://a.net/")], PAGES
    )
    verdicts = collect_multiset(
        filter_urls(pages, rules), "n", "verdict", "block_probability"
    )
    assert verdicts == {(1, "allow", 0.5): 1, (2, "block", 0.5): 1}
    assert filter_urls(create_partitioned_df(spark, [], PAGES), rules).isEmpty()
