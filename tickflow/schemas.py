"""Schemas for the input and derived tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(**types) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


def _double_fields(*names: str) -> list[StructField]:
    return [StructField(name, DoubleType()) for name in names]


PRICE = DecimalType(18, 4)

# A single quote for a symbol. `volume` is cumulative for the session; `timestamp` is poll time.
TICK = StructType(
    _fields(
        symbol=StringType(),
        price=PRICE,
        volume=LongType(),
        change_percent=StringType(),
        timestamp=TimestampType(),
    )
)
TICK_COLUMNS = tuple(TICK.names)

# The raw table: tick fields plus load metadata.
RAW = StructType(
    TICK.fields
    + _fields(date=DateType(), batch_id=LongType(), loaded_at=TimestampType())
)

# A message's bus partition and offset. Ingestion retains them to trace a tick to its source.
BUS_POSITION = StructType(_fields(bus_partition=LongType(), bus_offset=LongType()))
MESSAGE = StructType(
    BUS_POSITION.fields + _fields(enqueued_at=TimestampType(), value=StringType())
)

QUOTE_RESPONSE = StructType(
    _fields(symbol=StringType(), fetched_at=TimestampType(), body=StringType())
)

VENUE_TICK = StructType(
    TICK.fields
    + _fields(venue=StringType(), book=StructType(_fields(bid=PRICE, ask=PRICE)))
)

TEXT_TICK = StructType([StructField(name, StringType()) for name in TICK_COLUMNS])

TICK_REVIEW = StructType(
    _fields(
        review_id=LongType(),
        symbol=StringType(),
        timestamp=TimestampType(),
        is_bad=BooleanType(),
    )
)

WATCHLIST = StructType(
    _fields(symbol=StringType(), added_on=DateType(), note=StringType())
)

_SYMBOL_FIELDS = _fields(symbol=StringType())
_TIMESTAMP_FIELDS = _fields(timestamp=TimestampType())
_VWAP_FIELDS = _fields(
    vwap=DoubleType(), total_volume=LongType(), trade_count=LongType()
)

VWAP = StructType(
    _fields(date=DateType())
    + _SYMBOL_FIELDS
    + _VWAP_FIELDS
    + _double_fields("day_low", "day_high")
)

MOVING_AVG = StructType(
    _SYMBOL_FIELDS
    + _double_fields("price", "prev_price", "price_change", "ma_3", "ma_7")
    + _TIMESTAMP_FIELDS
)

PRICE_SPIKES = StructType(
    _SYMBOL_FIELDS
    + _double_fields("price", "rolling_avg", "deviation_pct")
    + _fields(is_spike=StringType(), spike_severity=StringType())
    + _TIMESTAMP_FIELDS
)

BARS = StructType(
    _SYMBOL_FIELDS
    + _fields(window_start=TimestampType(), window_end=TimestampType())
    + _VWAP_FIELDS
    + _double_fields("low", "high")
)

DAILY_SKETCH = StructType(
    _fields(date=DateType(), row_count=LongType())
    + _fields(symbols=BinaryType(), windows=BinaryType(), ticks=BinaryType())
)

QUARANTINED = StructType(MESSAGE.fields + _fields(date=DateType(), reason=StringType()))
