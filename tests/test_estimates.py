"""Test approximations against exact results, and operators with multiple execution strategies."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    create_raw_df,
    collect_sorted_rows,
    make_tick_rows,
)
from tickflow.operators import averages, clipping
from tickflow.queries import (
    inputs,
    operations,
    prices_sql,
    spikes,
    spikes_sql,
    trends,
    trends_sql,
)
from tickflow.queries.shared_sql import IS_VALID, rolling, ticks


@pytest.fixture(params=["sample_dir", "hostile_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_percentiles(estimates, values, quantiles, tolerance):
    values, n = sorted(values), len(values)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        min_rank = max(1, math.floor((quantile - tolerance) * n))
        max_rank = min(n, math.ceil((quantile + tolerance) * n))
        assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_latency_percentiles(spark, data_dir):
    latencies = defaultdict(list)
    for loaded_at, time in collect_sorted_rows(
        inputs.raw(spark, data_dir), "loaded_at", "timestamp"
    ):
        for scope in ("all", str(loaded_at.date())) if time else ():
            latencies[scope].append((loaded_at - time).total_seconds())
    result = collect_sorted_rows(operations.approx_ingest_latency(spark, data_dir))
    assert [row[0] for row in result] == sorted(latencies)
    for scope, count, within_slo, *estimates in result:
        assert count == len(latencies[scope])
        assert within_slo == sum(latency <= 30 for latency in latencies[scope])
        assert_percentiles(estimates, latencies[scope], (0.5, 0.95, 0.99), 0.001)


def test_spike_thresholds(spark, data_dir):
    sql = f"""WITH {ticks(IS_VALID)}, {rolling()} SELECT symbol, list(deviation_pct) FROM rolling
              WHERE deviation_pct IS NOT NULL GROUP BY symbol"""
    deviations = dict(connect_duckdb(data_dir).sql(sql).fetchall())
    result = collect_sorted_rows(spikes.approx_spike_thresholds(spark, data_dir))
    assert [row[:2] for row in result] == sorted(
        (s, len(d)) for s, d in deviations.items()
    )
    for symbol, _, *estimates in result:
        assert_percentiles(estimates, deviations[symbol], (0.9, 0.99, 0.999), 0.0005)


def test_activity_counts(spark, data_dir):
    tick_rows = collect_sorted_rows(
        inputs.raw(spark, data_dir).dropna(subset="timestamp"), "timestamp", "symbol"
    )
    periods = defaultdict(list)
    for time, symbol in tick_rows:
        day = time.date()
        week_start = day - dt.timedelta(day.weekday())
        for period in (
            ("day", day),
            ("week", week_start),
            ("all", tick_rows[0][0].date()),
        ):
            periods[period].append(
                (symbol, (symbol, time.timestamp() // 300), (symbol, time))
            )
    result = collect_sorted_rows(operations.approx_activity_counts(spark, data_dir))
    assert [row[:2] for row in result] == sorted(periods)
    for period, start, count, *estimates in result:
        rows = periods[period, start]
        assert count == len(rows)
        exact_counts = [len(set(column)) for column in zip(*rows, strict=True)]
        assert estimates == pytest.approx(exact_counts, rel=0.03, abs=2)


def assert_ema_matches(result):
    """Check the EMAs and return the row count. Compare sorted lists, as tie order is arbitrary."""
    actual = collect_sorted_rows(result)
    expected, ema_by_symbol = [], {}
    for symbol, time, price, *_ in actual:
        fast, slow = ema_by_symbol.get(symbol, (price, price))
        ema_by_symbol[symbol] = 0.5 * price + 0.5 * fast, 0.25 * price + 0.75 * slow
        expected.append((symbol, time, price, *ema_by_symbol[symbol]))
    for column in (3, 4):
        actual_emas, expected_emas = (
            sorted((*r[:3], r[column]) for r in rows) for rows in (actual, expected)
        )
        assert [r[3] for r in actual_emas] == pytest.approx(
            [r[3] for r in expected_emas], rel=1e-13, abs=0
        )
    return len(actual)


def test_exponential_averages(spark, any_slicing, data_dir):
    expected_count = inputs.raw(spark, data_dir).filter(IS_VALID).count()
    assert (
        assert_ema_matches(trends.exponential_averages(spark, data_dir))
        == expected_count
    )


def test_exponential_averages_handle_extreme_prices_across_slices_and_batches(
    spark, sliced
):
    rng = random.Random(0)
    prices = rng.choices(["0.0001", "90000000000000"], [400, 1], k=25_000)
    result = averages.exponential_averages(create_raw_df(spark, make_tick_rows(prices)))
    assert assert_ema_matches(result) == len(prices)


@pytest.mark.parametrize("max_prices_in_task", [0, 20])
def test_distributed_clipping_matches_sql(spark, hostile_dir, max_prices_in_task):
    result = clipping.clipped_daily_price(
        inputs.raw(spark, hostile_dir), 3, max_prices_in_task
    )
    assert_matches_sql(
        result, prices_sql.CLIPPED_DAILY_PRICE, hostile_dir, {"clean_mean"}
    )


def test_clipping_keeps_price_at_exactly_three_sigma_and_has_no_iteration_limit(spark):
    boundary_rows = make_tick_rows([1] * 9 + [11], "A")
    geometric_rows = make_tick_rows(
        [1] * 100 + [5**power for power in range(1, 20)], "B"
    )
    result = clipping.clipped_daily_price(
        create_raw_df(spark, boundary_rows + geometric_rows)
    )
    assert collect_sorted_rows(result, "symbol", "kept_count", "rounds") == [
        ("A", 10, 0),
        ("B", 100, 19),
    ]


@pytest.mark.parametrize(
    "query, sql",
    [
        (trends.time_moving_averages, trends_sql.TIME_MOVING_AVERAGES),
        (spikes.spike_follow_through, spikes_sql.SPIKE_FOLLOW_THROUGH),
    ],
    ids=["time averages", "follow-through"],
)
def test_time_windows_match_sql_on_unsliced_edge_case_data(
    spark, hostile_dir, query, sql
):
    assert_matches_sql(query(spark, hostile_dir), sql, hostile_dir)
