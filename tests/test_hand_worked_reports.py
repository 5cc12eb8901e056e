"""Test reports on small synthetic inputs against manually calculated results."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.support import (
    START,
    at,
    minute,
    create_raw_df,
    collect_sorted_rows,
    make_tick_rows,
    tick,
)
from tickflow import schemas
from tickflow.cli import discover_queries
from tickflow.sources.tables import create_small_dataframe

DAY, NEXT_DAY = START.date(), minute(24 * 60)
PRICE_JUMP_ROWS = make_tick_rows([100] * 5 + [102, 110, 103, 103])


@pytest.fixture
def report(spark, tmp_path):
    """Run a named query on raw ticks and any extra tables, each passed as (schema, rows)."""

    def run_query(name: str, ticks=(), **tables) -> list[tuple]:
        create_raw_df(spark, ticks).write.mode("ignore").parquet(
            f"{tmp_path}/stock_prices.parquet"
        )
        for table, (schema, rows) in tables.items():
            create_small_dataframe(spark, rows, schema).write.parquet(
                f"{tmp_path}/{table}.parquet"
            )
        return collect_sorted_rows(discover_queries()[name](spark, str(tmp_path)))

    return run_query


def test_feed_gaps_reports_intervals_over_two_minutes(report):
    assert report("feed_gaps", [tick(1, minute(n)) for n in (0, 2, 2, 4.5, 1440)]) == [
        ("A", minute(2), minute(4.5), 150, 1, True),
        ("A", minute(4.5), NEXT_DAY, 86130, 1434, False),
    ]


def test_stale_run_requires_five_distinct_polls(report):
    ticks = make_tick_rows([1] * 4 + [2] * 5, volume=None)
    runs = report("stale_quote_runs", ticks + ticks[:1])
    assert runs == [("A", minute(4), minute(8), 5, 2, None)]


def test_watchlist_coverage_counts_missed_days_from_first_listing(report):
    watchlist_rows = [
        ("A", None, None),
        ("A", NEXT_DAY.date(), None),
        ("C", None, None),
    ]
    ticks = [tick(1), tick(1, symbol="B"), tick(1, NEXT_DAY, "B")]
    assert report(
        "watchlist_coverage", ticks, watchlist=(schemas.WATCHLIST, watchlist_rows)
    ) == [
        ("A", True, 1, 1, 1, START),
        ("B", False, 2, 2, None, NEXT_DAY),
        ("C", True, 0, 0, 2, None),
    ]


def test_backfill_check_joins_venue_ticks_to_as_of_price(report):
    venue_rows = [("A", Decimal(15), 1, None, minute(n), "X", None) for n in (-1, 4)]
    ticks = [tick(10), tick(12), tick(20, minute(5))]
    venue = (schemas.VENUE_TICK, venue_rows)
    assert report("backfill_price_check", ticks, venue_ticks=venue) == [
        ("A", minute(-1), "X", 15, None, None, None),
        ("A", minute(4), "X", 15, START, 12, 25),
    ]


def test_ticks_with_same_timestamp_share_running_vwap(report):
    trades = [(10, 0, 1), (20, 1, 3), (30, 1, 0), (17.5, 2, None)]
    ticks = [tick(price, minute(n), volume=volume) for price, n, volume in trades]
    assert [row[2:] for row in report("running_vwap", ticks)] == [
        (10, 10, "FAIR"),
        (20, 17.5, "EXPENSIVE"),
        (30, 17.5, "EXPENSIVE"),
        (17.5, 17.5, "FAIR"),
    ]


def test_traded_volume_counts_only_cumulative_volume_increases(report):
    cumulative_volumes = enumerate([100, 100, 50, 400], start=1)
    ticks = [tick(10 * n, minute(n), volume=volume) for n, volume in cumulative_volumes]
    assert report("traded_volume_vwap", ticks) == [(DAY, "A", 32.5, 400, 2)]


def test_ohlc_candles(report):
    assert report(
        "ohlc_candles", [tick(5), tick(3), tick(9, minute(4)), tick(4, minute(5))]
    ) == [
        (5, "A", START, 3, 9, 3, 9, 3),
        (5, "A", minute(5), 4, 4, 4, 4, 1),
        (60, "A", START, 3, 9, 3, 4, 4),
        (1440, "A", at("2025-03-03"), 3, 9, 3, 4, 4),
    ]


def test_time_moving_averages_exclude_window_start(report):
    ticks = [tick(10), tick(20, minute(3)), tick(40, minute(3)), tick(11, minute(7))]
    assert [row[3:] for row in report("time_moving_averages", ticks)] == [
        (10, 1, 10, 1),
        (30, 2, 23.33, 3),
        (30, 2, 23.33, 3),
        (11, 1, 23.67, 3),
    ]


def test_price_grid_forward_fills_empty_minutes(report):
    ticks = [tick(1, minute(0.5)), tick(2, minute(0.75)), tick(3, minute(2))]
    assert report("minute_price_grid", ticks) == [
        ("A", START, 2, minute(0.75), 2),
        ("A", minute(1), 2, minute(0.75), 0),
        ("A", minute(2), 3, minute(2), 1),
    ]


def test_crossover_returns_pair_each_buy_with_next_sell(report):
    assert report(
        "crossover_returns", make_tick_rows([10, 10, 10, 4, 20, 20, 2, 2, 40])
    ) == [
        ("A", 1, minute(4), 20, minute(7), 2, -90),
        ("A", 2, minute(8), 40, None, None, None),
    ]


def test_top_movers_are_ranked_by_latest_parseable_change(report):
    changes = zip("AAABCD", ["9%", "+1.5%", "n/a", "1.5%", "-2%", "0%"])
    ticks = [
        tick(n, minute(n), s, change=c) for n, (s, c) in enumerate(changes, start=1)
    ]
    assert report("daily_top_movers", ticks) == [
        (DAY, "gainer", 1, "A", 2, 1.5),
        (DAY, "gainer", 2, "B", 4, 1.5),
        (DAY, "loser", 1, "C", 5, -2),
    ]


def test_daily_risk_for_three_percent_gain_then_four_percent_loss(report):
    assert report(
        "daily_risk", [*make_tick_rows([100, 103, 98.88]), tick(1, NEXT_DAY)]
    ) == [
        (DAY, "A", 3, pytest.approx(5), pytest.approx(4)),
        (NEXT_DAY.date(), "A", 1, None, 0),
    ]


def test_spike_reports_for_single_price_jump(report):
    ticks = (
        PRICE_JUMP_ROWS + make_tick_rows([5] * 9, "B") + make_tick_rows([5] * 9, "C")
    )
    assert report("spike_episodes", ticks) == [
        ("A", 1, minute(5), minute(6), 2, 7.4219, "HIGH")
    ]
    assert report("spike_follow_through") == [
        ("A", minute(5), 102, 1.5936, 3, 103, 0.9804),
        ("A", minute(6), 110, 7.4219, 2, 103, -6.3636),
    ]
    assert report("spike_breadth") == [
        (START, 3, 0, 0, None),
        (minute(5), 3, 1, 33.3, "A"),
    ]


def test_robust_spike_scores_flag_large_deviation_from_median(report):
    assert report(
        "robust_spike_scores", make_tick_rows([100, 101, 100, 101, 100, 150])
    ) == [
        ("A", minute(5), 150, 50, 1, pytest.approx(1.9901), pytest.approx(49 / 1.9901))
    ]


def test_tick_loaded_after_cutoff_restates_daily_vwap(report):
    cutoff = at("2025-03-04T06:00")
    ticks = [
        tick(10, loaded_at=cutoff),
        tick(20, loaded_at=cutoff + dt.timedelta(seconds=1)),
    ]
    assert report("vwap_restatements", ticks) == [(DAY, "A", 1, 1, 10, 15, True)]


def test_dedup_keeps_earliest_load_and_orders_nulls_last(report):
    ticks = [tick(5, load=2), tick(7, volume=None, load=1), tick(7, volume=3, load=1)]
    assert report("dedup_ticks", ticks) == [("A", 7, 3, "0%", START, 1, 3, True)]


def test_quality_report_counts_multiple_violations_per_row(report):
    ticks = [
        tick(1),
        tick(1),
        tick(0, None),
        tick(1, volume=-1, change="1", loaded_at=minute(11)),
    ]
    assert report("raw_quality_report", ticks) == [(DAY, 4, 1, 1, 1, 1, 0, 1, 1)]


def test_poll_health_classifies_responses_as_quote_empty_or_error(report):
    bodies = ['{"Global Quote": {"05. price": "2"}}', '{"Note": "slow down"}', "<html>"]
    polls = schemas.QUOTE_RESPONSE, [
        ("A", minute(n), body) for n, body in enumerate(bodies)
    ]
    assert report("poll_health", quote_responses=polls) == [
        ("A", START, 3, 1, 1, 1, START)
    ]


def test_correlation_requires_ten_overlapping_returns(report):
    closes = {
        "A": [100, 101] * 6,
        "B": [202, 200] * 6,
        "C": [7] * 11,
        "D": [100, 101] * 5,
    }
    ticks = [tick(p, minute(5 * n), s) for s in closes for n, p in enumerate(closes[s])]
    assert report("return_correlations", ticks) == [
        ("A", "B", 11, -1),
        ("A", "C", 10, None),
        ("B", "C", 10, None),
    ]


def test_comoving_symbols_are_grouped_transitively(report):
    moves = {
        "A": [1] * 20,
        "B": [1] * 15 + [-1] * 5,
        "C": [1] * 10 + [-1] * 10,
        "D": [1] * 19,
    }
    ticks = [
        tick(5 + move * step, minute(5 * n + step), symbol)
        for symbol, directions in moves.items()
        for n, move in enumerate(directions)
        for step in (0, 1)
    ]
    assert report("comoving_groups", ticks) == [
        ("A", "A", 3, 1),
        ("B", "A", 3, 2),
        ("C", "A", 3, 1),
        ("D", "D", 1, 0),
    ]


def test_delivery_faults_reports_missing_and_duplicate_offset_ranges(report):
    deliveries = [(0, offset, START, None) for offset in (1, 2, 2, 3, 3, 7, 9, 9)]
    assert report(
        "delivery_faults", resumed_messages=(schemas.MESSAGE, deliveries)
    ) == [
        (0, "missing", 4, 6, 3),
        (0, "missing", 8, 8, 1),
        (0, "repeated", 2, 3, 2),
        (0, "repeated", 9, 9, 1),
    ]
