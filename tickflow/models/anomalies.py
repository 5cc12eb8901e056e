"""Unsupervised per-symbol anomaly detection for ticks.

Three features are compared with the symbol's baselines: the price move, the trading rate and the
time since the last poll. Baselines are computed on a log scale so that they are robust to the
outliers being detected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    hypot,
    lag,
    least,
    lit,
    log,
    log1p,
    signum,
    sqrt,
    stddev_pop,
    when,
)

from tickflow.functions.exact import from_units
from tickflow.functions.utc import MICROS_PER_SECOND, micros_between, utc_date
from tickflow.operators.ticks import TICK_ORDER, to_price_units, filter_valid_ticks
from tickflow.plans.lookups import lookup_table
from tickflow.plans.scratch import materialize
from tickflow.plans.series import Series

ANOMALY_THRESHOLD = 6.0
# Minimum expected move, as a fraction of the price.
MOVE_FLOOR = 1e-4
# Fixed-interval polling has zero variance; a factor of about 1.3 should never be anomalous.
SPREAD_FLOOR = 0.25
# Price moves scale with the square root of time; cap long gaps (e.g. overnight) at this many polls.
MAX_POLLS_PER_GAP = 100
# Geometric mean of the absolute values of normally distributed moves, in standard deviations.
_TYPICAL_SIZE = 0.53


def observations(ticks: DataFrame) -> DataFrame:
    """Compute each tick's `move`, log interval (`pause`) and log trading rate (`pace`).

    Features are null where undefined.
    """
    series = Series.of(
        to_price_units(filter_valid_ticks(ticks), "volume"),
        ["symbol"],
        [*TICK_ORDER, "volume"],
        behind=2,
    )
    lagged = series.annotate(
        last_time=lag("timestamp").over(series.window),
        last_volume=lag("volume").over(series.window),
        last_units=lag("units").over(series.window),
        earlier_units=lag("units", 2).over(series.window),
    )
    seconds = micros_between("last_time", "timestamp") / MICROS_PER_SECOND
    in_session = (seconds > 0) & (utc_date("last_time") == utc_date("timestamp"))
    volume_rate = (col("volume").cast("double") - col("last_volume")) / seconds
    # Use the closer of the last two prices so that the reversion after a bad print is not flagged.
    moves = (
        F.abs(log(col("units") / col(name))) for name in ("last_units", "earlier_units")
    )
    return lagged.select(
        "symbol",
        "timestamp",
        "units",
        "volume",
        seconds.alias("seconds"),
        least(*moves).alias("move"),
        when(in_session, log(seconds)).alias("pause"),
        # A drop in cumulative volume gives a negative rate, far from any normal baseline.
        when(in_session, signum(volume_rate) * log1p(F.abs(volume_rate))).alias("pace"),
    )


def fit_baselines(features: DataFrame) -> DataFrame:
    """Compute each symbol's typical move and the mean and standard deviation of `pause` and `pace`."""
    resolution = greatest(1 / col("units"), lit(MOVE_FLOOR))
    baseline_move = exp(avg(log(col("move") + resolution))) / _TYPICAL_SIZE
    return features.groupBy("symbol").agg(
        baseline_move.alias("usual_move"),
        *(avg(name).alias(f"usual_{name}") for name in ("pause", "pace")),
        *(
            greatest(stddev_pop(name), lit(SPREAD_FLOOR)).alias(f"{name}_spread")
            for name in ("pause", "pace")
        ),
    )


def score_observations(features: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute absolute z-scores against the baselines (0 if unknown) and their Euclidean norm."""

    def abs_z_score(name: str) -> Column:
        return F.abs(col(name) - col(f"usual_{name}")) / col(f"{name}_spread")

    elapsed_polls = col("seconds") / exp("usual_pause")
    time_scale = sqrt(least(greatest(elapsed_polls, lit(1)), lit(MAX_POLLS_PER_GAP)))
    component_scores = {
        "price_score": col("move") / (col("usual_move") * time_scale),
        "volume_score": abs_z_score("pace"),
        "timing_score": abs_z_score("pause"),
    }
    return (
        features.join(lookup_table(baselines, "habits"), "symbol", "left")
        .select(
            "symbol",
            "timestamp",
            from_units("units").alias("price"),
            "volume",
            *(
                coalesce(score, lit(0.0)).alias(name)
                for name, score in component_scores.items()
            ),
        )
        .withColumn(
            "score", hypot(hypot("price_score", "volume_score"), "timing_score")
        )
        .withColumn("is_anomaly", col("score") >= ANOMALY_THRESHOLD)
    )


def compute_anomaly_scores(ticks: DataFrame) -> DataFrame:
    """Fit per-symbol baselines on all ticks and score each tick against them."""
    features = materialize(observations(ticks), "observations")
    return score_observations(features, fit_baselines(features))
