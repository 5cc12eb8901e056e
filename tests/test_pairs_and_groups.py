import itertools
import random

import pytest

from tests.support import collect_sorted_rows
from tickflow.plans.components import connected_components
from tickflow.plans.pairs import compute_pairwise_sums
from tickflow.sources.tables import create_small_dataframe


@pytest.mark.parametrize("block_size, chunk_size", [(256, 2048), (3, 7)])
def test_pairwise_sums_match_brute_force(spark, block_size, chunk_size):
    rng = random.Random(0)
    series = {
        f"s{i}": {
            slot: rng.uniform(-1, 1) for slot in range(-5, 40) if rng.random() < i / 12
        }
        for i in range(12)
    }
    # Cover series that are constant everywhere, only within each chunk, or only on shared slots.
    series["flat"] = dict.fromkeys(range(40), 0.1)
    series["steps"] = {slot: slot // 7 / 10 for slot in range(40)}
    series["early"] = {0: 0.3, 1: 0.7, 2: 0.3}
    rows = [
        (symbol, *point)
        for symbol, points in series.items()
        for point in points.items()
    ]
    values_df = create_small_dataframe(
        spark, rows, "symbol string, slot long, value double"
    )

    result = compute_pairwise_sums(values_df, block_size, chunk_size).collect()
    overlapping_pairs = {
        frozenset(pair)
        for pair in itertools.combinations(series, 2)
        if series[pair[0]].keys() & series[pair[1]].keys()
    }
    assert sorted(sorted((row.a, row.b)) for row in result) == sorted(
        map(sorted, overlapping_pairs)
    )
    for row in result:
        shared_slots = series[row.a].keys() & series[row.b].keys()
        a, b = (
            [series[symbol][slot] for slot in shared_slots] for symbol in (row.a, row.b)
        )
        assert row.shared == len(shared_slots)
        assert (row.varies_a, row.varies_b) == (len(set(a)) > 1, len(set(b)) > 1)
        expected = [
            sum(a),
            sum(b),
            *(sum(x * y for x, y in zip(*p)) for p in ((a, a), (b, b), (a, b))),
        ]
        actual = [row.sum_a, row.sum_b, row.squares_a, row.squares_b, row.products]
        assert actual == pytest.approx(expected)


def test_connected_components_of_long_chain_star_and_clique(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(10_000), 400)
    chain = nodes[:300]
    star = nodes[300:380]
    clique = nodes[380:]
    edges = [*itertools.pairwise(chain), *itertools.combinations(clique, 2)]
    edges += [(max(star), node) for node in star] + edges[:5]
    expected = [
        (node, min(component))
        for component in (chain, star, clique)
        for node in sorted(component)[1:]
    ]
    roots_df = connected_components(
        create_small_dataframe(spark, edges, "a long, b long"), "a", "b"
    )
    assert collect_sorted_rows(roots_df) == sorted(expected)
