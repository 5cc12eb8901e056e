import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import (
    connect_duckdb,
    minute,
    create_raw_df,
    collect_sorted_rows,
    make_tick_rows,
    tick,
)
from tickflow import schemas
from tickflow.models import anomalies, bad_prints, clusters
from tickflow.queries import inputs, learning
from tickflow.queries.shared_sql import IS_VALID, rolling, ticks
from tickflow.sources.tables import create_small_dataframe


def held_out_auc(spark, data_dir, scores_df) -> float:
    """Return the ROC AUC on reviewed holdout ticks, with bad prints as the positive class."""
    holdout_df = inputs.reviews(spark, data_dir).filter(
        col("timestamp") >= learning.HOLDOUT_START
    )
    by_review = (
        holdout_df.dropna()
        .join(scores_df, ["symbol", "timestamp"])
        .groupBy("review_id", "is_bad")
    )
    rows = collect_sorted_rows(by_review.agg(F.max("score")).drop("review_id"))
    positive_scores = np.array([score for is_bad, score in rows if is_bad])
    negative_scores = np.array([score for is_bad, score in rows if not is_bad])
    assert min(len(positive_scores), len(negative_scores)) >= 20
    return (np.sign(positive_scores[:, None] - negative_scores[None, :]).mean() + 1) / 2


def test_bad_print_classifier_meets_holdout_auc_threshold(spark, sample_dir):
    scores_df = learning.bad_print_classifier(spark, sample_dir)
    assert held_out_auc(spark, sample_dir, scores_df) >= 0.9


def test_scores_are_independent_of_holdout_labels_and_slicing(
    spark, sample_dir, request
):
    expected = collect_sorted_rows(learning.bad_print_classifier(spark, sample_dir))
    is_holdout = col("timestamp") >= learning.HOLDOUT_START
    flipped_labels_df = inputs.reviews(spark, sample_dir).withColumn(
        "is_bad", col("is_bad") != is_holdout
    )
    request.getfixturevalue("sliced")
    raw_df = inputs.raw(spark, sample_dir)
    assert (
        collect_sorted_rows(
            bad_prints.score_bad_prints(
                raw_df, flipped_labels_df, learning.HOLDOUT_START
            )
        )
        == expected
    )


@pytest.mark.parametrize("data", ["hostile_dir", "empty_dir"])
def test_each_distinct_holdout_tick_gets_one_score(spark, sliced, request, data):
    data_dir = request.getfixturevalue(data)
    valid_df = inputs.raw(spark, data_dir).filter(IS_VALID)
    holdout_df = valid_df.filter(col("timestamp") >= learning.HOLDOUT_START)
    expected_df = holdout_df.select(
        "symbol", "timestamp", col("price").cast("double")
    ).distinct()
    result = collect_sorted_rows(learning.bad_print_classifier(spark, data_dir))
    assert [row[:3] for row in result] == collect_sorted_rows(expected_df)
    assert all(
        0 <= score <= 1 and flagged == (score >= 0.5) for *_, score, flagged in result
    )


def test_flags_transient_spike_but_not_level_shift_without_labels(spark):
    raw_df = create_raw_df(spark, make_tick_rows([10] * 5 + [11] + [10] * 5 + [11] * 5))
    empty_reviews_df = create_small_dataframe(spark, [], schemas.TICK_REVIEW)
    scores_df = bad_prints.score_bad_prints(raw_df, empty_reviews_df, minute(0))
    assert collect_sorted_rows(scores_df.filter("flagged"), "timestamp") == [
        (minute(5),)
    ]


def test_anomaly_scores_detect_bad_prints_without_labels(spark, sample_dir):
    scores_df = learning.anomaly_scores(spark, sample_dir)
    assert held_out_auc(spark, sample_dir, scores_df) >= 0.85
    assert scores_df.filter("is_anomaly").count() < 0.05 * scores_df.count()


def test_highest_score_component_matches_anomaly_type(spark, any_slicing):
    rng = random.Random(0)
    rows = []
    for symbol, noise_std in (("CALM", 0.01), ("WILD", 3)):
        elapsed_minutes = volume = 0
        for i in range(300):
            elapsed_minutes += 45 if i == 200 else 1
            volume += 10**9 if i == 100 else rng.randrange(900, 1100)
            price = round(100 + rng.gauss(0, noise_std) + 2 * (i == 50), 4)
            rows.append(tick(price, minute(elapsed_minutes), symbol, volume))
    anomalies_df = anomalies.compute_anomaly_scores(create_raw_df(spark, rows)).filter(
        "is_anomaly"
    )
    score_rows = collect_sorted_rows(
        anomalies_df,
        "symbol",
        "timestamp",
        "price_score",
        "volume_score",
        "timing_score",
    )
    # The same 2% move is an anomaly only for the low-volatility symbol.
    assert [
        (symbol, timestamp, int(np.argmax(scores)))
        for symbol, timestamp, *scores in score_rows
    ] == [
        ("CALM", minute(51), 0),
        ("CALM", minute(101), 1),
        ("CALM", minute(245), 2),
        ("WILD", minute(101), 1),
        ("WILD", minute(245), 2),
    ]


@pytest.mark.parametrize("data", ["hostile_dir", "empty_dir"])
def test_every_valid_tick_gets_finite_anomaly_score(spark, sliced, request, data):
    data_dir = request.getfixturevalue(data)
    scores = [
        score
        for (score,) in collect_sorted_rows(
            learning.anomaly_scores(spark, data_dir), "score"
        )
    ]
    assert len(scores) == inputs.raw(spark, data_dir).filter(IS_VALID).count()
    assert all(0 <= score < float("inf") for score in scores)


def cost(points: np.ndarray, labels: np.ndarray) -> float:
    groups = (points[labels == cluster] for cluster in set(labels))
    return sum(((group - group.mean(0)) ** 2).sum() for group in groups)


def standardise_features(rows) -> tuple[np.ndarray, np.ndarray]:
    points = np.array([row[1:4] for row in rows])
    std = points.std(0)
    labels = np.array([row[4] for row in rows])
    return (points - points.mean(0)) / np.where(std, std, 1), labels


def test_cluster_features_match_duckdb(spark, sliced, hostile_dir):
    sql = f"""WITH {ticks(IS_VALID)}, {rolling()}
        SELECT symbol, avg(least(abs(u - prev_u) * 100 / prev_u, 3)),
               avg((abs(u - prev_u) * 100 > prev_u)::INT), avg((u = prev_u)::INT)
        FROM rolling WHERE prev_u IS NOT NULL GROUP BY symbol HAVING count(*) >= 20
        ORDER BY symbol"""
    expected = connect_duckdb(hostile_dir).sql(sql).fetchall()
    result = collect_sorted_rows(
        learning.symbol_clusters(spark, hostile_dir).drop("cluster")
    )
    assert result == [pytest.approx(row) for row in expected]


def test_clustering_matches_brute_force_optimum_on_small_input(spark, sample_dir):
    raw_df = inputs.raw(spark, sample_dir)
    top_symbols = [
        symbol
        for _, symbol in collect_sorted_rows(
            raw_df.groupBy("symbol").count(), "count", "symbol"
        )[-8:]
    ]
    result_df = clusters.cluster_symbols(raw_df.filter(raw_df.symbol.isin(top_symbols)))
    points, labels = standardise_features(collect_sorted_rows(result_df))
    assignments = itertools.product(range(4), repeat=len(top_symbols) - 1)
    min_cost = min(
        cost(points, np.array((0, *assignment))) for assignment in assignments
    )
    assert cost(points, labels) == pytest.approx(min_cost)


def test_small_outlier_groups_form_separate_clusters(spark):
    rng = np.random.default_rng(0)
    cluster_sizes = [3000, 2994, 3, 3]
    true_labels = np.repeat(range(4), cluster_sizes)
    true_centroids = np.array([[0, 0, 0], [5, 0, 0], [0, 90, 0], [0, 0, 90]])
    points = true_centroids[true_labels] + rng.normal(size=(len(true_labels), 3))
    points_df = create_small_dataframe(
        spark, enumerate(points.tolist()), "symbol long, point array<double>"
    )
    centroids = np.array(clusters.fit_centroids(points_df.repartition(3), 4))
    assert centroids == pytest.approx(
        np.array(clusters.fit_centroids(points_df.repartition(5), 4))
    )
    labels = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert cost(points, labels) <= cost(points, true_labels)
    means = np.array([points[labels == cluster].mean(0) for cluster in range(4)])
    assert (((points[:, None] - means) ** 2).sum(2).argmin(1) == labels).mean() > 0.999


def test_every_symbol_is_assigned_to_nearest_centroid(spark, sample_dir):
    result = collect_sorted_rows(learning.symbol_clusters(spark, sample_dir))
    assert result == collect_sorted_rows(learning.symbol_clusters(spark, sample_dir))
    points, labels = standardise_features(result)
    means = np.array([points[labels == cluster].mean(0) for cluster in range(4)])
    assert (((points[:, None] - means) ** 2).sum(2).argmin(1) == labels).all()


def test_cluster_count_does_not_exceed_distinct_feature_vectors(spark, empty_dir):
    rows = (
        make_tick_rows([5] * 30, "A")
        + make_tick_rows([7] * 30, "B")
        + make_tick_rows([5, 6] * 15, "C")
    )
    result_df = clusters.cluster_symbols(create_raw_df(spark, rows))
    assert collect_sorted_rows(result_df, "symbol", "cluster") == [
        ("A", 0),
        ("B", 0),
        ("C", 1),
    ]
    assert learning.symbol_clusters(spark, empty_dir).isEmpty()
