"""Column functions that map metrics to signal labels."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, rtrim, when

from tickflow.functions.exact import column

# Percent deviations that a tick must exceed to be a LOW, MEDIUM or HIGH spike.
SPIKE_SEVERITY_THRESHOLDS = (1.0, 2.0, 3.0)
SPIKE_THRESHOLD = SPIKE_SEVERITY_THRESHOLDS[0]
SEVERITIES = ("HIGH", "MEDIUM", "LOW", "NORMAL")

_CHANGE_PERCENT_PATTERN = r"\A[+-]?\d+(\.\d+)?%\z"


def spike_flag(
    deviation_pct: Column | str, threshold: float = SPIKE_THRESHOLD
) -> Column:
    """Return YES if the deviation strictly exceeds the threshold, else NO (including for null)."""
    return when(column(deviation_pct) > threshold, "YES").otherwise("NO")


def spike_severity(
    deviation_pct: Column | str,
    thresholds: tuple[float, float, float] = SPIKE_SEVERITY_THRESHOLDS,
) -> Column:
    """Return the highest severity whose threshold is strictly exceeded, or NORMAL if none is."""
    deviation = column(deviation_pct)
    low, medium, high = thresholds
    return (
        when(deviation > high, "HIGH")
        .when(deviation > medium, "MEDIUM")
        .when(deviation > low, "LOW")
        .otherwise("NORMAL")
    )


def _compare(
    left: Column | str, right: Column | str, above: str, below: str, equal: str
) -> Column:
    left, right = column(left), column(right)
    return (
        when(left > right, above).when(left < right, below).when(left == right, equal)
    )


def vwap_signal(price: Column | str, vwap: Column | str) -> Column:
    """Return EXPENSIVE above the VWAP, CHEAP below it, FAIR if equal; null if either is null."""
    return _compare(price, vwap, "EXPENSIVE", "CHEAP", "FAIR")


def trend_signal(fast_avg: Column | str, slow_avg: Column | str) -> Column:
    """Return Bullish if the fast average exceeds the slow, Bearish if lower, Neutral if equal."""
    return _compare(fast_avg, slow_avg, "Bullish", "Bearish", "Neutral")


def is_valid_change_percent(change_percent: Column | str) -> Column:
    """Check whether a string is a well-formed percentage such as `-0.45%`; false for null."""
    return coalesce(column(change_percent).rlike(_CHANGE_PERCENT_PATTERN), lit(False))


def parse_change_percent(change_percent: Column | str) -> Column:
    """Parse a percentage string as a double; null if it is malformed."""
    number = rtrim(column(change_percent), lit("%")).try_cast("double")
    return when(is_valid_change_percent(change_percent), number)
