"""Exact fixed-point arithmetic on prices.

Binary floats cannot represent values such as 1.005 exactly, so rounding can be off by a cent, which
is enough to flip a crossover or spike signal. Prices are therefore scaled to integer
ten-thousandths ("units") or hundredths ("cents"), rounded once (half away from zero), and converted
to doubles last. Window functions are also about twice as fast on 64-bit integers as on decimals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rint,
    when,
)
from pyspark.sql.types import DecimalType

from tickflow.schemas import PRICE

UNITS_PER_PRICE = 10_000
UNITS_PER_CENT = 100
WIDE_DECIMAL = DecimalType(38, 0)
LONG_MAX = 2**63 - 1

_SHORT_NUMBER_PATTERN = r"\A-?\d{1,13}+(?:\.\d{1,20}+)?\z"
# Capture groups: sign, integer digits, fractional digits and exponent.
_NUMBER_PATTERN = r"\A\s*+([+-]?)(?=\.?\d)(\d*+)\.?+(\d*+)(?:[eE]([+-]?\d++))?\s*+\z"


def column(value: Column | str) -> Column:
    """Accept a column or its name, as Spark's own functions do."""
    return col(value) if isinstance(value, str) else value


def parse_price(text: Column | str) -> Column:
    """Parse a numeric string of any length as a price, rounding once; null if invalid or too large.

    Digits beyond the price type's precision cannot affect rounding, so they are dropped first.
    """
    text = column(text)
    sign, int_digits, frac_digits, exponent_text = (
        regexp_extract(text, _NUMBER_PATTERN, n) for n in range(1, 5)
    )
    digits = regexp_replace(concat(int_digits, frac_digits), r"\A0++", "")
    exponent = when(exponent_text == "", 0).otherwise(exponent_text.cast("double"))
    point_position = length(digits) - length(frac_digits) + exponent
    point_position = greatest(
        least(point_position, lit(PRICE.precision)), lit(-PRICE.precision)
    ).cast("int")
    leading_digits = left(digits, lit(PRICE.precision + 1))
    normalized = concat(sign, lit("0."), leading_digits, lit("0e"), point_position)
    numeric_text = when(text.rlike(_SHORT_NUMBER_PATTERN), text).when(
        text.rlike(_NUMBER_PATTERN), normalized
    )
    return numeric_text.try_cast(PRICE)


def to_units(price: Column | str) -> Column:
    """Convert a decimal price to integer ten-thousandths."""
    return (column(price) * UNITS_PER_PRICE).cast("long")


def from_units(units: Column | str) -> Column:
    return column(units) / UNITS_PER_PRICE


def to_cents(amount: Column | str) -> Column:
    """Convert a double already rounded to 2 decimal places to integer cents."""
    return rint(column(amount) * 100).cast("long")


def from_cents(cents: Column | str) -> Column:
    return column(cents) / 100


def exact_sum(amount: Column | str) -> Column:
    """Sum doubles with 2 decimal places exactly, so the result is independent of row order."""
    return (F.sum(to_cents(amount).cast(WIDE_DECIMAL)) / 100).cast("double")


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return call_function("div", dividend, lit(divisor))


def _round_halves(halves: Column) -> Column:
    """Round a value half away from zero, given `halves = trunc(2 * value)`."""
    return halves - int_div(halves, 2)


def mean_cents(total_units: Column, count: Column | int) -> Column:
    """Return the mean, in integer cents, of `count` prices that sum to `total_units`."""
    return _round_halves(int_div(total_units, count * (UNITS_PER_CENT // 2)))


def round_units(units: Column) -> Column:
    """Convert units to a double rounded to 2 decimal places."""
    return from_cents(mean_cents(units, 1))


def ratio(dividend: Column, divisor: Column, places: int) -> Column:
    """Divide a decimal by an integer, rounding to `places` decimals; null if the divisor is 0."""
    halves = int_div(dividend * (2 * 10**places), when(divisor != 0, divisor))
    return _round_halves(halves) / 10**places


def percent(part: Column, total: Column, places: int) -> Column:
    """Return one integer as a percentage of another, to `places` decimals; null if `total` is 0."""
    scale = 200 * 10**places
    overflow_limit = LONG_MAX // scale
    long_result = _round_halves(int_div(part * scale, total))
    # Only differences in the hundreds of millions need decimals; their quotient may exceed 64 bits.
    scaled = part.cast(WIDE_DECIMAL) * scale
    decimal_result = F.round((scaled - scaled % total) / total / 2).cast("double")
    rounded = when(F.abs(part) <= overflow_limit, long_result).otherwise(decimal_result)
    return when(total != 0, rounded / 10**places)


def decimals_as_doubles(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, for consistency with computed metrics."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
