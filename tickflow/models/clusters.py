"""Cluster symbols by price behaviour so that similar symbols can share spike thresholds."""

import json
import math
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    from_json,
    inline,
    lag,
    least,
    lit,
    log,
    min_by,
    pmod,
    stddev_pop,
    struct,
    transform,
    xxhash64,
)

from tickflow.functions.exact import int_div
from tickflow.operators.ticks import build_tick_series, filter_valid_ticks
from tickflow.plans.scratch import materialize

FEATURES = ("mean_move", "jump_rate", "flat_rate")
# Cap moves so that a bad print cannot dominate a symbol's mean.
MOVE_CAP_PCT = 3
# k-means often converges to a poor local optimum, so many runs share each scan of the points.
NUM_INITIALISATIONS = 48
SEARCH_TOLERANCE = 0.01
FINAL_TOLERANCE = 1e-6

Centroids = list[list[float]]


def behaviour(ticks: DataFrame, min_moves: int) -> DataFrame:
    """Compute each symbol's mean percent move and the fractions of moves above 1% and equal to 0."""
    series = build_tick_series(filter_valid_ticks(ticks), behind=1)
    prev_units = col("before")
    abs_change = F.abs(col("units") - prev_units)
    return (
        series.annotate(before=lag("units").over(series.window))
        .filter(prev_units.isNotNull())
        .groupBy("symbol")
        .agg(
            count("*").alias("moves"),
            avg(least(abs_change / prev_units * 100, lit(MOVE_CAP_PCT))).alias(
                "mean_move"
            ),
            avg((abs_change > int_div(prev_units, 100)).cast("int")).alias("jump_rate"),
            avg((abs_change == 0).cast("int")).alias("flat_rate"),
        )
        .filter(col("moves") >= min_moves)
        .drop("moves")
    )


def _standardise_features(features: DataFrame) -> Column:
    """Return the features as an array of z-scores, using 0 for constant features."""
    stats = features.agg(
        *(struct(avg(f), stddev_pop(f), F.min(f) < F.max(f)) for f in FEATURES)
    ).first()
    return array(
        *(
            (col(name) - mean) / stddev if has_variance else lit(0.0)
            for name, (mean, stddev, has_variance) in zip(FEATURES, stats, strict=True)
        )
    )


def _squared_distances() -> Column:
    """Return the squared distance from `point` to each centroid in `centres`."""

    def squared_distance(centroid: Column) -> Column:
        return sum(
            (col("point")[axis] - centroid[axis]) ** 2 for axis in range(len(FEATURES))
        )

    return transform("centres", squared_distance)


def _assign_clusters(
    points: DataFrame, centroids_by_run: dict[int, Centroids]
) -> DataFrame:
    """Return one row per point and run (`start`), with the nearest `cluster` and its `cost`."""
    runs_json = json.dumps(
        [{"start": run, "centres": c} for run, c in centroids_by_run.items()]
    )
    schema = "array<struct<start: int, centres: array<array<double>>>>"
    cost = array_min("distances")
    return (
        points.select("*", inline(from_json(lit(runs_json), schema)))
        .withColumn("distances", _squared_distances())
        .withColumn("cluster", (array_position("distances", cost) - 1).cast("int"))
        .withColumn("cost", cost)
    )


def _init_centroids(points: DataFrame, k: int) -> dict[int, Centroids]:
    """Initialise all runs with k-means++, using fewer than `k` centroids if distinct points run out.

    Each pass samples one point per run with probability proportional to its cost. Sampling uses
    hashes of the symbols, so it does not depend on how the rows are partitioned.
    """
    centroids_by_run: dict[int, Centroids] = {
        run: [] for run in range(NUM_INITIALISATIONS)
    }
    for step in range(k):
        uniform = (pmod(xxhash64("symbol", "start", lit(step)), 2**52) + 0.5) / 2**52
        weight = coalesce("cost", lit(1.0))
        sampled = (
            _assign_clusters(points, centroids_by_run)
            .filter(weight > 0)
            .groupBy("start")
            .agg(min_by("point", -log(uniform) / weight))
        )
        for run, point in sampled.collect():
            centroids_by_run[run].append(point)
    return centroids_by_run


def _run_lloyd_iterations(
    points: DataFrame, centroids_by_run: dict[int, Centroids], tolerance: float
) -> Centroids:
    """Apply Lloyd's algorithm to all runs together and return the lowest-cost centroids.

    A run stops when its relative cost improvement is at most `tolerance` or a cluster becomes empty.
    """
    mean = array(*(avg(col("point")[axis]) for axis in range(len(FEATURES))))
    results: dict[int, tuple[float, Centroids]] = {}
    while centroids_by_run:
        clusters = (
            _assign_clusters(points, centroids_by_run)
            .groupBy("start", "cluster")
            .agg(F.sum("cost"), mean)
        )
        updated_centroids = {}
        for run, rows in groupby(sorted(clusters.collect()), key=lambda row: row.start):
            *_, costs, means = zip(*rows)
            prev_cost = results[run][0] if run in results else math.inf
            if len(means) == len(centroids_by_run[run]):
                results[run] = sum(costs), centroids_by_run[run]
                if sum(costs) < prev_cost * (1 - tolerance):
                    updated_centroids[run] = list(means)
        centroids_by_run = updated_centroids
    return min(results.values(), key=lambda result: round(result[0], 6))[1]


def fit_centroids(points: DataFrame, k: int) -> Centroids:
    """Fit k-means on all (`symbol`, `point`) rows, collecting only centroids and their costs."""
    initial_centroids = _init_centroids(points, k)
    if not initial_centroids[0]:
        return []
    best_centroids = _run_lloyd_iterations(points, initial_centroids, SEARCH_TOLERANCE)
    return sorted(_run_lloyd_iterations(points, {0: best_centroids}, FINAL_TOLERANCE))


def cluster_symbols(ticks: DataFrame, k: int = 4, min_moves: int = 20) -> DataFrame:
    """Return each symbol's features and k-means `cluster`, numbered from least to most volatile."""
    features = materialize(behaviour(ticks, min_moves), "behaviour")
    points = features.withColumn("point", _standardise_features(features))
    centroids = fit_centroids(points.select("symbol", "point"), k)
    return _assign_clusters(points, {0: centroids}).select(
        "symbol", *FEATURES, "cluster"
    )
