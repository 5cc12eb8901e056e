"""Random sampling as column expressions. Results are deterministic per `seed`, so retry-safe."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    element_at,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    pmod,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

# For variance v, the hat (envelope) function has width HAT_SLOPE * sqrt(v + 1/2) + HAT_BASE.
HAT_SLOPE = 2 * math.sqrt(2 / math.e)
HAT_BASE = 3 - 2 * math.sqrt(3 / math.e)
# The acceptance rate exceeds 20%, so the probability of rejecting every proposal is below 1e-19.
_MAX_PROPOSALS = 200
# Error of Stirling's approximation to lgamma(x) for x from 1 to 32. Larger x use a series expansion.
_STIRLING_ERRORS = [
    math.lgamma(x) - (x - 0.5) * math.log(x) + x - math.log(math.tau) / 2
    for x in range(1, 33)
]
_SWAP_ROUNDS = 48


def _uniform(*seeds: Column) -> Column:
    return (shiftrightunsigned(xxhash64(*seeds), 12) + 0.5) / 2**52


def log_factorial_ratio(n: Column, delta: Column) -> Column:
    """Compute log((`n` + `delta`)! / `n`!), avoiding cancellation between two large logarithms."""
    error_table = expr(
        f"array({', '.join(f'{error!r}D' for error in _STIRLING_ERRORS)})"
    )

    def stirling_error(x: Column) -> Column:
        series = (1 / 12 - (1 / 360 - 1 / 1260 / x / x) / x / x) / x
        return when(x > len(_STIRLING_ERRORS), series).otherwise(
            error_table[x.cast("int") - 1]
        )

    x0, x1 = n + 1, n + delta + 1
    return (
        (x0 - 0.5) * log1p(delta / x0)
        + delta * (log(x1) - 1)
        + stirling_error(x1)
        - stirling_error(x0)
    )


def hypergeometric(
    successes: Column, failures: Column, draws: Column, seed: Column
) -> Column:
    """Sample the success count in `draws` draws without replacement from `successes` + `failures`.

    See Stadlober, "The ratio of uniforms approach for generating discrete random variates" (1990).
    Uses rejection sampling under a hat function, which takes a few attempts for any population.
    """
    lower = greatest(draws - failures, lit(0))
    upper = least(successes, draws)
    population = successes + failures
    mean = successes / population * draws
    variance = (
        mean * (failures / population) * ((population - draws) / (population - 1))
    )
    width = HAT_SLOPE * sqrt(variance + 0.5) + HAT_BASE
    mode = least(
        upper, greatest(lower, floor((successes + 1) / (population + 2) * (draws + 1)))
    )
    # Contingency table at the mode: successes drawn and remaining, then the same for failures.
    # `signs` gives the direction in which each cell changes as the sampled count increases.
    cells = array(mode, successes - mode, draws - mode, failures - draws + mode)
    signs = lit([1, -1, -1, 1])

    def try_proposal(accepted: Column, attempt: Column) -> Column:
        u = _uniform(seed, attempt)
        v = _uniform(seed, -attempt) - 0.5

        def is_accepted(count: Column) -> Column:
            log_ratios = zip_with(
                cells, signs, lambda n, s: log_factorial_ratio(n, s * (count - mode))
            )
            margin = aggregate(log_ratios, 2 * log(u), lambda acc, x: acc + x)
            return when(count.between(lower, upper), margin <= 0)

        proposal = greatest(lower - 1, least(upper + 1, mean + 0.5 + width * v / u))
        return coalesce(accepted, get(F.filter(array(floor(proposal)), is_accepted), 0))

    attempts = sequence(lit(1), lit(_MAX_PROPOSALS))
    initial = lit(None).cast("long")
    sample = coalesce(aggregate(attempts, initial, try_proposal), mode)
    return when(lower < upper, sample).otherwise(lower)


def multivariate_hypergeometric(counts: Column, draws: Column, seed: Column) -> Column:
    """Sample per-category counts for `draws` draws without replacement from the `counts` array."""

    def make_state(
        remaining_draws: Column, population: Column, drawn: Column
    ) -> Column:
        return struct(
            remaining_draws.alias("to_draw"),
            population.alias("in_urn"),
            drawn.alias("drawn"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        remaining_draws = acc["to_draw"] - element_at(acc["drawn"], -1)
        remaining_items = acc["in_urn"] - count
        drawn = hypergeometric(
            count,
            remaining_items,
            remaining_draws,
            xxhash64(seed, F.size(acc["drawn"])),
        )
        return make_state(
            remaining_draws, remaining_items, array_append(acc["drawn"], drawn)
        )

    zero = lit(0).cast("long")
    initial = make_state(
        draws.cast("long"), aggregate(counts, zero, lambda acc, x: acc + x), array(zero)
    )
    return F.slice(
        aggregate(counts, initial, sample_category)["drawn"], 2, F.size(counts)
    )


def permute_index(index: Column, size: Column, seed: Column) -> Column:
    """Map `index` through a random permutation of 0 to `size` - 1 without materializing it.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012).
    """

    def swap_or_not(current: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(seed, round_number), size) - current, size)
        should_swap = xxhash64(seed, round_number, greatest(current, partner)) < 0
        return when(should_swap, partner).otherwise(current)

    return aggregate(
        sequence(lit(1), lit(_SWAP_ROUNDS)), index.cast("long"), swap_or_not
    )
