"""Date and timestamp functions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    pmod,
    regexp_extract,
    timestamp_micros,
    unix_micros,
    when,
)

from tickflow.functions.exact import column, int_div

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_ISO_WITHOUT_ZONE_PATTERN = rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}(\.\d+)?\z"
_ISO_WITH_ZONE_PATTERN = rf"\A({_DATE_PATTERN}T{_TIME_PATTERN}(?:\.\d+)?)(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))\z"
_EXPORT_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}[T ]{_TIME_PATTERN}(\.\d{{1,6}})?\z"


def _floor_micros(timestamp: Column | str, period_micros: int) -> Column:
    micros = unix_micros(timestamp)
    return micros - pmod(micros, lit(period_micros))


def period_start(timestamp: Column | str, period_micros: int) -> Column:
    """Truncate a timestamp to the start of its `period_micros` window, aligned to UTC midnight."""
    return timestamp_micros(_floor_micros(timestamp, period_micros))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        int_div(_floor_micros(timestamp, MICROS_PER_DAY), MICROS_PER_DAY).cast("int")
    )


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def _parse_as_utc(text: Column) -> Column:
    return concat(text, lit("Z")).try_cast("timestamp")


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; null if invalid."""
    text = column(text)
    # Apply the offset manually because Spark's cast does not support offsets beyond 18 hours.
    local_time, sign, hours, minutes = (
        regexp_extract(text, _ISO_WITH_ZONE_PATTERN, n) for n in range(1, 5)
    )
    hours, minutes = (
        concat(sign, lit("0"), part).cast("long") for part in (hours, minutes)
    )
    return when(text.rlike(_ISO_WITHOUT_ZONE_PATTERN), _parse_as_utc(text)).when(
        text.rlike(_ISO_WITH_ZONE_PATTERN),
        add_micros(
            _parse_as_utc(local_time),
            -hours * MICROS_PER_HOUR - minutes * MICROS_PER_MINUTE,
        ),
    )


def parse_export_timestamp(text: Column | str) -> Column:
    """Parse a spreadsheet-exported UTC timestamp with a `T` or space separator; null if invalid."""
    text = column(text)
    return when(text.rlike(_EXPORT_TIMESTAMP_PATTERN), _parse_as_utc(text))
