import datetime as dt

import pytest

from tests.support import at, create_raw_df, collect_sorted_rows, tick
from tickflow.jobs import incremental
from tickflow.operators.averages import moving_averages
from tickflow.operators.ticks import filter_timestamped, filter_valid_ticks
from tickflow.operators.vwap import DAY_KEYS, daily_vwap
from tickflow.queries import inputs
from tickflow.sources.upserts import UpsertTable

JOBS = {
    "vwap": (
        incremental.refresh_vwap,
        incremental.read_vwap,
        lambda raw_df: daily_vwap(filter_timestamped(raw_df)),
    ),
    "averages": (
        incremental.refresh_moving_averages,
        incremental.read_moving_averages,
        lambda raw_df: moving_averages(filter_valid_ticks(raw_df)).drop("price_change"),
    ),
}


@pytest.mark.parametrize("job", JOBS)
def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, any_slicing, hostile_dir, tmp_path, job
):
    refresh, read, rebuild = JOBS[job]
    raw_path = inputs.raw_path(hostile_dir)
    table_path = str(tmp_path)
    raw_df = inputs.raw(spark, hostile_dir)
    cutoffs = [
        at(f"2025-{day}") for day in ("03-01T00:00", "03-17T13:45", "03-19T08:10")
    ]
    for cutoff in [*cutoffs, None]:
        version = refresh(spark, raw_path, table_path, cutoff)
        expected_df = rebuild(
            raw_df.filter(raw_df.loaded_at <= cutoff) if cutoff else raw_df
        )
        assert collect_sorted_rows(
            read(spark, table_path), *expected_df.columns
        ) == collect_sorted_rows(expected_df)

    segments_before = UpsertTable(spark, table_path, DAY_KEYS).segments()
    for cutoff in (None, cutoffs[1]):
        assert refresh(spark, raw_path, table_path, cutoff) == version
    assert UpsertTable(spark, table_path, DAY_KEYS).segments() == segments_before


@pytest.mark.parametrize("job, days", [("vwap", [10]), ("averages", [10, 11, 12, 13])])
def test_late_tick_rewrites_only_affected_days(spark, tmp_path, job, days):
    refresh, read, rebuild = JOBS[job]
    start = at("2025-03-01T10:00")
    loaded_at = at("2025-04-01T00:00")
    rows = [
        tick(1 + day * i, start + dt.timedelta(day, i), symbol, loaded_at=loaded_at)
        for symbol in "AB"
        for day in range(20)
        for i in range(2)
    ]
    rows.append(tick(500, at("2025-03-10T12:00"), loaded_at=at("2025-04-02T00:00")))
    raw_path = str(tmp_path / "raw")
    table_path = str(tmp_path / "table")
    create_raw_df(spark, rows).write.parquet(raw_path)

    initial_version = refresh(spark, raw_path, table_path, loaded_at)
    refresh(spark, raw_path, table_path)
    rewritten_df = UpsertTable(spark, table_path, DAY_KEYS).read_since(
        initial_version + 1
    )
    assert set(collect_sorted_rows(rewritten_df, *DAY_KEYS)) == {
        (dt.date(2025, 3, day), "A") for day in days
    }
    expected_df = rebuild(create_raw_df(spark, rows))
    assert collect_sorted_rows(
        read(spark, table_path), *expected_df.columns
    ) == collect_sorted_rows(expected_df)
