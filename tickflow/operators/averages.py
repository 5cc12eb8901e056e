"""Tick-based, time-based and exponential moving averages of each symbol's price."""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, row_number, when
from pyspark.sql.types import DoubleType, StructField, StructType

from tickflow.functions.exact import (
    WIDE_DECIMAL,
    from_cents,
    from_units,
    mean_cents,
    ratio,
    round_units,
    to_cents,
)
from tickflow.functions.signals import trend_signal
from tickflow.functions.utc import MICROS_PER_MINUTE, add_micros
from tickflow.operators.ticks import (
    build_tick_series,
    expanding_window,
    filter_valid_ticks,
)
from tickflow.plans.cuts import OWNED_COLUMN
from tickflow.plans.series import FrameExtent, Series, total

# Window sizes of the fast and slow moving averages, in ticks.
FAST_WINDOW = 3
SLOW_WINDOW = 7

# Prices span 18 digits and a double holds 17, so a smaller weight cannot affect the result.
_NEGLIGIBLE_WEIGHT = 1e-35


def trailing_means(
    series: Series, window_sizes: Iterable[int], **extra_columns: Column
) -> DataFrame:
    """Add trailing mean prices to the rows of a tick series, including overlap rows.

    For each window size, `cents_N` is the mean price of a tick and up to `N - 1` preceding ticks.
    `prev_units` is the previous price. `extra_columns` are other window expressions to compute in
    the same pass.
    """
    window = series.window
    totals = {
        n: F.sum("units").over(window.rowsBetween(1 - n, 0)) for n in window_sizes
    }
    # Project window expressions to columns first, as Spark would recompute them for each use.
    with_totals = series.rows.withColumns(
        {f"total_{n}": value for n, value in totals.items()}
        | {
            "place": row_number().over(window),
            "prev_units": F.lag("units").over(window),
        }
        | extra_columns
    )
    means = {
        n: mean_cents(col(f"total_{n}"), expr(f"least(place, {n})")) for n in totals
    }
    return with_totals.withColumns({f"cents_{n}": mean for n, mean in means.items()})


def with_averages(
    means: DataFrame, fast: int = FAST_WINDOW, slow: int = SLOW_WINDOW
) -> DataFrame:
    """Add the price, previous price, price change and both averages to `trailing_means` output."""
    return means.withColumns(
        {
            "price": from_units("units"),
            "prev_price": from_units("prev_units"),
            "price_change": round_units(expr("units - prev_units")),
            f"ma_{fast}": from_cents(f"cents_{fast}"),
            f"ma_{slow}": from_cents(f"cents_{slow}"),
        }
    )


def moving_averages(
    ticks: DataFrame, fast: int = FAST_WINDOW, slow: int = SLOW_WINDOW
) -> DataFrame:
    """Return each tick with its fast and slow moving averages, previous price and price change.

    Windows are row-based, are partial at the start of a series and do not reset at midnight.
    """
    series = build_tick_series(ticks, behind=max(fast, slow, 2) - 1)
    rows = with_averages(trailing_means(series, (fast, slow)), fast, slow)
    return series.owned(rows).select(
        "symbol",
        "price",
        "prev_price",
        "price_change",
        f"ma_{fast}",
        f"ma_{slow}",
        "timestamp",
    )


def trend_summary(
    moving_avg: DataFrame, fast: int = FAST_WINDOW, slow: int = SLOW_WINDOW
) -> DataFrame:
    """Classify each symbol's trend from the means of its two moving averages over all its ticks."""

    def mean_moving_average(window_size: int) -> Column:
        total_cents = F.sum(to_cents(f"ma_{window_size}").cast(WIDE_DECIMAL))
        return ratio(total_cents, count("*") * 100, places=2).alias(
            f"mean_ma_{window_size}"
        )

    means = moving_avg.groupBy("symbol").agg(
        mean_moving_average(fast), mean_moving_average(slow)
    )
    return means.withColumn(
        "signal", trend_signal(f"mean_ma_{fast}", f"mean_ma_{slow}")
    )


def _rolling_totals_in_slices(series: Series, minutes: Sequence[int]) -> DataFrame:
    """Compute rolling totals as differences of running totals; each symbol must be in one slice."""
    aggregates = {"total": F.sum("price"), "ticks": count("*")}
    running_totals = {
        f"{name}_{lag}": aggregate.over(
            expanding_window(series, -lag * MICROS_PER_MINUTE)
        )
        for name, aggregate in aggregates.items()
        for lag in (0, *minutes)
    }
    return series.annotate(**running_totals).withColumns(
        {
            f"{name}_{span}m": expr(f"{name}_0 - coalesce({name}_{span}, 0)")
            for name in aggregates
            for span in minutes
        }
    )


def _rolling_totals_across_slices(
    ticks: DataFrame, minutes: Sequence[int]
) -> DataFrame:
    """Compute rolling totals by adding each tick at its timestamp and subtracting it on expiry."""
    events = ticks.withColumn("leaves", explode(lit([0, *minutes]))).withColumn(
        "timestamp",
        add_micros("timestamp", col("leaves").cast("long") * MICROS_PER_MINUTE),
    )
    is_entry = col("leaves") == 0
    aggregates = {
        f"{name}_{span}m": total(
            when(is_entry, value).when(col("leaves") == span, -value)
        )
        for name, value in {"total": col("price"), "ticks": lit(1)}.items()
        for span in minutes
    }
    return (
        Series.of(events, ["symbol"], ["timestamp"])
        .running(FrameExtent.TIES, **aggregates)
        .filter(is_entry)
    )


def time_moving_averages(
    ticks: DataFrame, minutes: Sequence[int] = (FAST_WINDOW, SLOW_WINDOW)
) -> DataFrame:
    """Return each tick with the mean price and tick count over each trailing window in `minutes`.

    The cost per tick is independent of the number of ticks in a window. When a hot symbol is split,
    a window may cover any number of slices, which requires one extra row per tick and window size.
    """
    ticks = filter_valid_ticks(ticks).select("symbol", "timestamp", "price")
    series = Series.of(ticks, ["symbol"], ["timestamp"])
    if series.splits_groups:
        totals = _rolling_totals_across_slices(ticks, minutes)
    else:
        totals = _rolling_totals_in_slices(series, minutes)
    metric_columns = []
    for span in minutes:
        mean = ratio(col(f"total_{span}m"), col(f"ticks_{span}m"), places=2)
        metric_columns += [mean.alias(f"ma_{span}m"), f"ticks_{span}m"]
    return totals.select(
        "symbol", "timestamp", col("price").cast("double"), *metric_columns
    )


def exponential_averages(
    ticks: DataFrame, spans: Sequence[int] = (FAST_WINDOW, SLOW_WINDOW)
) -> DataFrame:
    """Return each tick with exponential moving averages, using smoothing factor `2 / (span + 1)`.

    Spark's built-in functions cannot express the recurrence, so it runs over the sorted slices in
    Arrow batches. Each slice includes enough warm-up rows that the weight of earlier ticks falls
    below double precision.
    """
    alphas = {f"ema_{span}": 2 / (span + 1) for span in spans}
    warm_up_rows = math.ceil(math.log(_NEGLIGIBLE_WEIGHT, 1 - min(alphas.values())))
    series = build_tick_series(filter_valid_ticks(ticks), behind=warm_up_rows)
    price = from_units("units").alias("price")
    rows = series.in_order().select("symbol", "timestamp", price, OWNED_COLUMN)

    def compute_emas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_symbol, last_emas = None, {}
        for batch in filter(len, batches):
            symbols = batch["symbol"].dictionary_encode().indices.to_numpy()
            prices = batch["price"].to_numpy()
            same_symbol = np.append(
                batch["symbol"][0] == last_symbol, symbols[1:] == symbols[:-1]
            )
            for name, alpha in alphas.items():
                decay = same_symbol * (1 - alpha)
                ema = prices * (1 - decay)
                # Prefix scan: each pass doubles the number of ticks included in each value.
                for step in (2**power for power in range(len(batch).bit_length())):
                    ema[step:] += decay[step:] * ema[:-step]
                    decay[step:] *= decay[:-step]
                ema += decay * last_emas.get(name, 0.0)
                batch, last_emas[name] = (
                    batch.append_column(name, pa.array(ema)),
                    ema[-1],
                )
            last_symbol = batch["symbol"][-1]
            yield batch

    schema = StructType(
        rows.schema.fields + [StructField(name, DoubleType()) for name in alphas]
    )
    return series.owned(rows.mapInArrow(compute_emas, schema)).drop(OWNED_COLUMN)
