"""Price spike detection against a rolling average, and related reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lag,
    percentile_approx,
    posexplode,
    rint,
    struct,
    when,
)

from tickflow.functions.exact import UNITS_PER_CENT, from_cents, from_units, percent
from tickflow.functions.signals import (
    SEVERITIES,
    SPIKE_THRESHOLD,
    spike_flag,
    spike_severity,
)
from tickflow.functions.utc import MICROS_PER_MINUTE, period_start, add_micros
from tickflow.operators.as_of import as_of_join
from tickflow.operators.averages import trailing_means
from tickflow.operators.bars import BAR_LENGTH
from tickflow.operators.ticks import (
    TICK_ORDER,
    to_price_units,
    build_tick_series,
    expanding_window,
    filter_valid_ticks,
)
from tickflow.plans.fence import with_pushdown_barrier
from tickflow.plans.lookups import lookup_table
from tickflow.plans.medians import histogram, weighted_median
from tickflow.plans.scratch import materialize
from tickflow.plans.series import POSITION_COLUMN, FrameExtent, Series, total
from tickflow.schemas import PRICE_SPIKES

# Number of ticks in the rolling average used as the spike baseline.
ROLLING_TICKS = 5
# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def is_spike() -> Column:
    return col("deviation_pct") > SPIKE_THRESHOLD


def filter_spikes(labeled: DataFrame) -> DataFrame:
    return with_pushdown_barrier(labeled, "deviation_pct").filter(is_spike())


def with_spike_labels(means: DataFrame, length: int = ROLLING_TICKS) -> DataFrame:
    """Add the price, rolling average, deviation, spike flag and severity to `trailing_means` output.

    The deviation is measured from the rounded average, and is null where that rounds to 0.
    """
    avg_units = col(f"cents_{length}") * UNITS_PER_CENT
    return means.withColumns(
        {
            "price": from_units("units"),
            "rolling_avg": from_cents(f"cents_{length}"),
            "deviation_pct": percent(F.abs(col("units") - avg_units), avg_units, 4),
        }
    ).withColumns(
        {
            "is_spike": spike_flag("deviation_pct"),
            "spike_severity": spike_severity("deviation_pct"),
        }
    )


def detect_spikes(ticks: DataFrame, length: int = ROLLING_TICKS) -> DataFrame:
    """Label every tick, spike or not, by its deviation from the mean of the last `length` ticks."""
    series = build_tick_series(ticks, behind=length - 1)
    labeled = with_spike_labels(trailing_means(series, [length]), length)
    return series.owned(labeled).select(*PRICE_SPIKES.names)


def spike_summary(spikes: DataFrame) -> DataFrame:
    """Count each symbol's labeled ticks, with one column per severity."""
    return spikes.groupBy("symbol").agg(
        *(
            count_if(col("spike_severity") == level).alias(level.lower())
            for level in SEVERITIES
        )
    )


def most_volatile(spikes: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` symbols, ranked by high, then medium, then low spike counts."""
    levels = ("high", "medium", "low")
    sort_key = struct(*(-col(level) for level in levels), "symbol").alias("rank")
    top_symbols = (
        spike_summary(spikes)
        .select(sort_key, "symbol", *levels)
        .orderBy("rank")
        .limit(limit)
    )
    return (
        top_symbols.agg(array_sort(collect_list(struct("*"))).alias("top"))
        .select(posexplode("top"))
        .select((col("pos") + 1).alias("position"), "col.*")
        .drop("rank")
    )


def spike_breadth(spikes: DataFrame) -> DataFrame:
    """Compute the percentage of active symbols that spiked in each five-minute window.

    A high percentage indicates a market-wide move. `top_symbol` has the largest spike.
    """
    peak_deviation = F.max(when(is_spike(), col("deviation_pct")))
    sort_key = when(col("peak").isNotNull(), struct(-col("peak"), "symbol"))
    return (
        spikes.groupBy(
            period_start("timestamp", BAR_LENGTH).alias("window_start"), "symbol"
        )
        .agg(peak_deviation.alias("peak"))
        .groupBy("window_start")
        .agg(
            count("*").alias("active_symbols"),
            count("peak").alias("spiking_symbols"),
            percent(count("peak"), count("*"), 1).alias("spiking_pct"),
            F.min(sort_key)["symbol"].alias("top_symbol"),
        )
    )


def spike_thresholds(spikes: DataFrame) -> DataFrame:
    """Estimate each symbol's upper deviation percentiles, for calibrating severity thresholds."""
    percentiles = {"p90": 0.9, "p99": 0.99, "p999": 0.999}
    estimates = percentile_approx(
        "deviation_pct", list(percentiles.values()), PERCENTILE_ACCURACY
    )
    return (
        spikes.groupBy("symbol")
        .agg(count("deviation_pct").alias("tick_count"), estimates.alias("at"))
        .filter(col("tick_count") > 0)
        .select(
            "symbol",
            "tick_count",
            *(col("at")[i].alias(name) for i, name in enumerate(percentiles)),
        )
    )


def spike_episodes(ticks: DataFrame, length: int = ROLLING_TICKS) -> DataFrame:
    """Group consecutive spikes into episodes, since a single price jump flags several ticks."""
    # Look back one row more than the average needs, so the tick before a slice is labeled too.
    series = build_tick_series(filter_valid_ticks(ticks), behind=length)
    starts_episode = lag("is_spike", default="NO").over(series.window) == "NO"
    labeled = with_spike_labels(
        trailing_means(series, [length], position=series.position), length
    )
    spikes = series.owned(
        labeled.withColumn("starts", starts_episode.cast("long"))
    ).filter(is_spike())
    return (
        series.narrowed(spikes, "timestamp", "deviation_pct", "starts")
        .running(FrameExtent.CURRENT, episode_no=total("starts"))
        .groupBy("symbol", "episode_no")
        .agg(
            F.min("timestamp").alias("start_timestamp"),
            F.max("timestamp").alias("end_timestamp"),
            count("*").alias("tick_count"),
            F.max("deviation_pct").alias("peak_deviation_pct"),
        )
        .withColumn("severity", spike_severity("peak_deviation_pct"))
    )


def _lookahead_in_slices(series: Series, horizon_micros: int) -> DataFrame:
    """Find spikes with `followers` and `last_units` in one pass. Requires one slice per symbol."""
    current_window = expanding_window(series, 0)
    horizon_window = expanding_window(series, horizon_micros)
    means = trailing_means(series, [ROLLING_TICKS]).withColumns(
        {
            "followers": count("*").over(horizon_window)
            - count("*").over(current_window),
            "last_units": F.max(struct(*TICK_ORDER)).over(horizon_window)["units"],
        }
    )
    return filter_spikes(series.owned(with_spike_labels(means)))


def _lookahead_across_slices(
    series: Series, ticks: DataFrame, horizon_micros: int
) -> DataFrame:
    """Find spikes with `followers` and `last_units` via as-of lookups at both ends of the horizon."""
    labeled = with_spike_labels(
        trailing_means(series, [ROLLING_TICKS], position=series.position)
    )
    spike_columns = ["symbol", POSITION_COLUMN, "timestamp", "units", "deviation_pct"]
    spikes = materialize(
        filter_spikes(series.owned(labeled)).select(*spike_columns), "spikes"
    )
    probes = spikes.withColumn(
        "at", explode(array("timestamp", add_micros("timestamp", horizon_micros)))
    )
    is_horizon_end = col("at") > col("timestamp")
    return (
        as_of_join(probes, to_price_units(ticks), "at")
        .groupBy(*spike_columns)
        .agg(
            (F.max("ticks_so_far") - F.min("ticks_so_far")).alias("followers"),
            F.max(when(is_horizon_end, col("last_units"))).alias("last_units"),
        )
    )


def spike_follow_through(ticks: DataFrame, minutes: int = 5) -> DataFrame:
    """Measure the price change in the `minutes` after each spike, to show whether it persisted.

    Subsequent ticks are counted as the difference of two running counts, avoiding a range join.
    """
    ticks = filter_valid_ticks(ticks)
    horizon_micros = minutes * MICROS_PER_MINUTE
    series = build_tick_series(ticks, behind=ROLLING_TICKS - 1)
    if series.splits_groups:
        spikes = _lookahead_across_slices(series, ticks, horizon_micros)
    else:
        spikes = _lookahead_in_slices(series, horizon_micros)
    later_units = when(col("followers") > 0, col("last_units"))
    return spikes.select(
        "symbol",
        "timestamp",
        from_units("units").alias("price"),
        "deviation_pct",
        "followers",
        from_units(later_units).alias("later_price"),
        percent(later_units - col("units"), col("units"), 4).alias("later_change_pct"),
    )


def robust_spike_scores(ticks: DataFrame, cutoff: int = 10) -> DataFrame:
    """Find returns more than `cutoff` median absolute deviations (MAD) from the symbol's median.

    Unlike a fixed percentage, this threshold adapts to each symbol and is robust to outliers. A
    symbol whose returns are mostly identical has a MAD of zero and produces no rows.
    """
    series = build_tick_series(filter_valid_ticks(ticks), behind=1)
    prev_units = col("prev_units")
    # Scale to integer steps of 0.0001%, so their halves and quarters are exact as doubles.
    scale = 10_000
    scaled_return = rint(percent(col("units") - prev_units, prev_units, 4) * scale)
    returns = materialize(
        series.annotate(prev_units=lag("units").over(series.window))
        .filter(prev_units.isNotNull())
        .select("symbol", "timestamp", "units", scaled_return.alias("move")),
        "moves",
    )
    abs_deviation = F.abs(col("move") - col("median"))
    return_counts = histogram(returns, "symbol", "move")
    medians = lookup_table(
        weighted_median(return_counts, "symbol", "move", "median"), "medians"
    )
    deviations = return_counts.join(medians, "symbol").withColumn(
        "distance", abs_deviation
    )
    mad_by_symbol = weighted_median(deviations, "symbol", "distance", "mad").filter(
        col("mad") > 0
    )
    return (
        returns.join(
            lookup_table(mad_by_symbol.join(medians, "symbol"), "spreads"), "symbol"
        )
        .filter(abs_deviation > cutoff * col("mad"))
        .select(
            "symbol",
            "timestamp",
            from_units("units").alias("price"),
            *(
                (col(name) / scale).alias(f"{name}_pct")
                for name in ("move", "median", "mad")
            ),
            ((col("move") - col("median")) / col("mad")).alias("score"),
        )
    )
