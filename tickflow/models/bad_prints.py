"""Classify ticks as bad prints or real price moves, using reviewed ticks as training data.

A real move persists in subsequent ticks, while a bad print deviates from both the preceding and the
following ticks. A tick can therefore only be scored reliably once a few more have arrived.
"""

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    log,
    log1p,
    posexplode,
    when,
)

from tickflow.functions.exact import from_units
from tickflow.operators.ticks import build_tick_series, filter_valid_ticks
from tickflow.plans.lookups import lookup_table
from tickflow.plans.scratch import materialize

NEIGHBOURS = 3
# Relative moves below this are ordinary noise; larger ones are scaled logarithmically.
NOISE = 0.002
FEATURES = ("isolation", "from_before", "from_after", "level_shift", "price_step")
FLAG_THRESHOLD = 0.5


@dataclass(frozen=True)
class BadPrintModel:
    """A logistic regression model over FEATURES."""

    intercept: float
    weights: tuple[float, ...]

    def score(self) -> Column:
        terms = (
            col(name) * weight
            for name, weight in zip(FEATURES, self.weights, strict=True)
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


# Fallback until both classes have labels: a tick 2% away from all its neighbours scores 0.5.
DEFAULT_MODEL = BadPrintModel(-3 * math.log1p(0.02 / NOISE), (3.0, 0.0, 0.0, 0.0, 0.0))


def _neighbour_median(window: WindowSpec, direction: int) -> Column:
    """Return the median of three neighbours, which is robust to one bad print or duplicate."""
    a, b, c = (
        lag("units", direction * offset).over(window)
        for offset in range(1, NEIGHBOURS + 1)
    )
    return when(c.isNull(), a).otherwise(
        greatest(least(a, b), least(greatest(a, b), c))
    )


def neighbourhoods(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks and add the price level `before` and `after` each one."""
    series = build_tick_series(
        filter_valid_ticks(ticks), behind=NEIGHBOURS, ahead=NEIGHBOURS
    )
    window = series.window
    matches_previous = [
        col(name).eqNullSafe(lag(name).over(window)) for name in ("timestamp", "units")
    ]
    annotated = series.annotate(
        is_copy=matches_previous[0] & matches_previous[1],
        before=_neighbour_median(window, 1),
        after=_neighbour_median(window, -1),
    )
    return annotated.filter(~col("is_copy")).select(
        "symbol",
        "timestamp",
        "units",
        coalesce("before", "after", "units").alias("before"),
        coalesce("after", "before", "units").alias("after"),
    )


def with_features(df: DataFrame) -> DataFrame:
    """Add the FEATURES columns to the output of `neighbourhoods`."""
    log_ratio_before, log_ratio_after = (
        log(col("units") / col(side)) for side in ("before", "after")
    )
    raw_features = {
        "isolation": when(
            log_ratio_before * log_ratio_after > 0,
            least(F.abs(log_ratio_before), F.abs(log_ratio_after)),
        ).otherwise(0),
        "from_before": F.abs(log_ratio_before),
        "from_after": F.abs(log_ratio_after),
        "level_shift": F.abs(log_ratio_before - log_ratio_after),
        # For a penny stock, the minimum price increment is already a large relative move.
        "price_step": 1 / col("units"),
    }
    return df.withColumns(
        {name: log1p(raw_features[name] / NOISE) for name in FEATURES}
    )


def fit(labelled: DataFrame) -> BadPrintModel:
    """Fit the model on `neighbourhoods` rows with `bad` and `good` label counts."""
    # Reviews are keyed by timestamp, not price. If a timestamp has several, use the most anomalous.
    most_anomalous = (
        with_features(labelled)
        .groupBy("symbol", "timestamp", "bad", "good")
        .agg(F.max(array(*FEATURES)).alias("features"))
    )
    weighted_examples = most_anomalous.select(
        "features", posexplode(array("good", "bad")).alias("label", "weight")
    ).filter(col("weight") > 0)
    # The solver scans the examples many times, so compact them into a few files.
    examples = materialize(weighted_examples.hint("rebalance"), "examples")
    if not examples.agg(F.min("label") < F.max("label")).first()[0]:
        return DEFAULT_MODEL
    model = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-5).fit(
        examples.withColumn("features", array_to_vector(col("features")))
    )
    # Round off floating-point noise from task completion order so that reruns flag the same ticks.
    return BadPrintModel(
        round(model.intercept, 5), tuple(model.coefficients.round(5).tolist())
    )


def score_bad_prints(
    ticks: DataFrame, reviews: DataFrame, score_from: dt.datetime
) -> DataFrame:
    """Train on reviewed ticks before `score_from` and score each distinct tick from then on."""
    in_scoring_period = col("timestamp") >= score_from
    label_counts = (
        reviews.filter(~in_scoring_period & isnotnull("is_bad"))
        .groupBy("symbol", "timestamp")
        .agg(count_if("is_bad").alias("bad"), count_if(~col("is_bad")).alias("good"))
    )
    model_input = materialize(
        neighbourhoods(ticks)
        .join(lookup_table(label_counts, "verdicts"), ["symbol", "timestamp"], "left")
        .filter(in_scoring_period | isnotnull("bad")),
        "neighbourhoods",
    )
    model = fit(model_input.filter(~in_scoring_period))
    return (
        with_features(model_input.filter(in_scoring_period))
        .withColumns({"price": from_units("units"), "score": model.score()})
        .select("symbol", "timestamp", "price", "score")
        .withColumn("flagged", col("score") >= FLAG_THRESHOLD)
    )
