import math
import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.functions import col

from tests.support import at, collect_sorted_rows
from tickflow.functions import exact, utc
from tickflow.sources.tables import create_small_dataframe

MAX_PRICE_UNITS = 10**18 - 1


def round_half_away_from_zero(value: Fraction) -> int:
    return int(math.copysign(1, value)) * math.floor(abs(value) + Fraction(1, 2))


def random_price_units(rng: random.Random) -> int:
    """Return a random signed integer of up to 18 digits, the range of a fixed-point price."""
    return rng.choice([-1, 1]) * rng.randrange(10 ** rng.randrange(1, 19))


def test_percent_is_exact_for_all_magnitudes_and_signs(spark):
    rng = random.Random(0)
    pairs = [(random_price_units(rng), random_price_units(rng)) for _ in range(3000)]
    ties = [(sign * k, k * 2_000_000) for k in (1, 3, 10**11) for sign in (-1, 1)]
    ties += [(10**13 + 5 * 10**6 + offset, 10**13) for offset in (-1, 0, 1)]
    pairs += [*ties, (MAX_PRICE_UNITS, 1), (5, 0), (0, 5)]
    df = create_small_dataframe(spark, pairs, "part long, whole long")
    result = df.withColumn("pct", exact.percent(col("part"), col("whole"), 4))
    for numerator, denominator, pct in collect_sorted_rows(result):
        assert pct == (
            float(round_half_away_from_zero(Fraction(numerator * 10**6, denominator)))
            / 10**4
            if denominator
            else None
        )


def test_mean_cents_rounds_half_away_from_zero(spark):
    rng = random.Random(1)
    pairs = [(random_price_units(rng), rng.randrange(1, 8)) for _ in range(2000)]
    pairs += [
        (10_050, 1),
        (-10_050, 1),
        (10_049, 1),
        (149, 3),
        (150, 3),
        (7 * MAX_PRICE_UNITS, 7),
    ]
    df = create_small_dataframe(spark, pairs, "total long, n long")
    result = df.withColumn("cents", exact.mean_cents(col("total"), col("n")))
    for total, count, cents in collect_sorted_rows(result):
        assert cents == round_half_away_from_zero(Fraction(total, count * 100))


def test_ratio_avoids_double_rounding(spark):
    # The first ratio is 1.00499999..., which decimal division would first round to 1.005000.
    rows = [
        (Decimal("1004999999.9999"), 10**9),
        (Decimal("-1.005"), 1),
        (Decimal(1), 0),
    ]
    df = create_small_dataframe(spark, rows, "notional decimal(38,4), volume long")
    result = df.select(exact.ratio(col("notional"), col("volume"), 2))
    assert collect_sorted_rows(result) == [(None,), (-1.01,), (1.0,)]


def test_dates_and_periods_use_utc_including_pre_epoch(spark):
    times = [
        "1969-12-31T23:59:59.999999",
        "2025-03-03T23:59:59.999999",
        "2025-03-04T00:00",
    ]
    df = create_small_dataframe(spark, [(at(time),) for time in times], "t timestamp")
    result = collect_sorted_rows(
        df.select(utc.utc_date("t"), utc.period_start("t", 5 * utc.MICROS_PER_MINUTE))
    )
    expected_starts = ["1969-12-31T23:55", "2025-03-03T23:55", "2025-03-04T00:00"]
    assert result == [(at(start).date(), at(start)) for start in expected_starts]
