"""Daily risk metrics per symbol."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, sqrt

from tickflow.operators.ticks import TICK_ORDER, to_dated_price_units
from tickflow.operators.vwap import DAY_KEYS
from tickflow.plans.series import FrameExtent, Series, max_aggregate


def daily_risk(ticks: DataFrame) -> DataFrame:
    """Compute each symbol's daily realized volatility and maximum drawdown, in percent."""
    series = Series.of(
        to_dated_price_units(ticks), ["symbol", "date"], TICK_ORDER, behind=1
    )
    units = col("units")
    prev_units = col("before")
    peak = col("peak")
    with_peaks = series.running(
        FrameExtent.CURRENT,
        {"before": lag(units).over(series.window)},
        peak=max_aggregate(units),
    )
    return_pct = (units - prev_units) / prev_units * 100
    return (
        series.owned(with_peaks)
        .groupBy(*DAY_KEYS)
        .agg(
            count("*").alias("tick_count"),
            sqrt(F.sum(return_pct * return_pct)).alias("volatility_pct"),
            F.max((peak - units) / peak * 100).alias("max_drawdown_pct"),
        )
    )
