"""Per-symbol linear regression of the next price move on the gap between the moving averages."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    isnotnull,
    lead,
    lit,
    row_number,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from tickflow.operators.averages import FAST_WINDOW, SLOW_WINDOW
from tickflow.operators.ticks import build_tick_series, filter_valid_ticks


def _build_examples(ticks: DataFrame, test_from: dt.datetime) -> DataFrame:
    """Compute the moving-average gap `x` and the next move `y`, both as percentages of the price."""
    series = build_tick_series(
        filter_valid_ticks(ticks), behind=SLOW_WINDOW - 1, ahead=1
    )
    window = series.window
    annotated = series.annotate(
        fast=F.sum("units").over(window.rowsBetween(1 - FAST_WINDOW, 0)).cast("double"),
        slow=F.sum("units").over(window.rowsBetween(1 - SLOW_WINDOW, 0)).cast("double"),
        place=row_number().over(window),
        next_units=lead("units").over(window),
        next_timestamp=lead("timestamp").over(window),
    )
    price = col("units").cast("double")
    # Use a single division of integer values so that equal gaps produce identical doubles.
    gap = (SLOW_WINDOW * col("fast") - FAST_WINDOW * col("slow")) / (
        FAST_WINDOW * SLOW_WINDOW * price
    )
    return annotated.filter(
        (col("place") >= SLOW_WINDOW) & isnotnull("next_units")
    ).select(
        "symbol",
        # Split on the label's timestamp to avoid leaking test prices into training.
        (col("next_timestamp") < test_from).alias("trains"),
        (gap * 100).alias("x"),
        ((col("next_units") - price) / price * 100).alias("y"),
    )


def fit_next_move_regression(
    ticks: DataFrame, test_from: dt.datetime, min_examples: int = 20
) -> DataFrame:
    """Fit a least-squares regression per symbol before `test_from` and evaluate it on the rest.

    `baseline_rmse` is the error of always predicting no move. Both RMSEs are derived from the
    moments of the test examples, so training and evaluation share a single pass.
    """
    moments = struct(
        count("*").alias("n"),
        avg("x").alias("x"),
        avg("y").alias("y"),
        var_pop("x").alias("xx"),
        var_pop("y").alias("yy"),
        covar_pop("x", "y").alias("xy"),
        (F.min("x") < F.max("x")).alias("varies"),
    )
    train = col("train")
    test = col("test")
    slope = col("slope")
    bias = test["y"] - col("intercept") - slope * test["x"]
    residual_variance = greatest(
        test["yy"] - 2 * slope * test["xy"] + slope**2 * test["xx"], lit(0.0)
    )
    return (
        _build_examples(ticks, test_from)
        .groupBy("symbol", "trains")
        .agg(moments.alias("moments"))
        .groupBy("symbol")
        .agg(
            F.max(when(col("trains"), col("moments"))).alias("train"),
            F.max(when(~col("trains"), col("moments"))).alias("test"),
        )
        .filter((train["n"] >= min_examples) & train["varies"])
        .withColumn("slope", try_divide(train["xy"], train["xx"]))
        .withColumn("intercept", train["y"] - slope * train["x"])
        .select(
            "symbol",
            train["n"].alias("train_count"),
            coalesce(test["n"], lit(0)).alias("test_count"),
            "slope",
            "intercept",
            sqrt(residual_variance + bias**2).alias("test_rmse"),
            sqrt(test["yy"] + test["y"] ** 2).alias("baseline_rmse"),
        )
    )
