"""Derived tables restated after appends and retractions must match a full rebuild."""

import datetime as dt
import shutil
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import (
    START,
    count_spark_jobs,
    create_raw_df,
    collect_sorted_rows,
    tick,
)
from tickflow import schemas
from tickflow.jobs import corrections, daily, incremental, rebuild, restate
from tickflow.operators.averages import moving_averages
from tickflow.operators.corrections import TICK_KEY
from tickflow.operators.restating import distinct_symbol_days
from tickflow.operators.spikes import detect_spikes
from tickflow.operators.ticks import filter_timestamped
from tickflow.operators.vwap import daily_vwap
from tickflow.sources import partitioned
from tickflow.sources.editions import Editions
from tickflow.sources.loads import LoadTable
from tickflow.sources.raw import append_ticks
from tickflow.sources.tables import read_table, create_small_dataframe
from tickflow.sources.versions import RawVersions, retract


def on(day: int, second: int = 0) -> dt.datetime:
    return START + dt.timedelta(day, second)


@pytest.fixture
def raw(spark, tmp_path) -> LoadTable:
    """Create a raw table: two symbols, two ticks a day each for 20 days, and one null timestamp."""
    table = LoadTable(spark, str(tmp_path / "raw"))
    rows = [
        tick(10 + day * n, on(day, n), s)
        for s in "AB"
        for day in range(20)
        for n in (0, 1)
    ]
    append_ticks(table, create_raw_df(spark, [*rows, tick(7, None)]))
    return table


def reviews(spark, *timestamps):
    return create_small_dataframe(
        spark, [(1, "A", ts, True) for ts in timestamps], schemas.TICK_REVIEW
    )


def assert_matches_full_rebuild(raw: LoadTable, output_dir: str, table_count: int = 3):
    transforms = daily_vwap, moving_averages, detect_spikes
    for path, transform in zip(
        daily.derived_paths(output_dir), transforms[:table_count]
    ):
        assert collect_sorted_rows(read_table(raw.spark, path)) == collect_sorted_rows(
            transform(raw.read())
        )


def test_sequential_jobs_keep_shared_tables_consistent(spark, raw, tmp_path):
    raw_path = raw.folder.path
    output_dir = f"{tmp_path}/out"
    audit_path = f"{tmp_path}/audit"
    keyed_vwap_path = f"{tmp_path}/keyed-vwap"
    keyed_averages_path = f"{tmp_path}/keyed-averages"
    snapshots = {}

    def verify_and_snapshot(table_count: int):
        assert_matches_full_rebuild(raw, output_dir, table_count)
        snapshots[RawVersions(spark, raw_path).newest] = collect_sorted_rows(
            raw.read(schemas.RAW)
        )

    def refresh_and_verify_keyed_tables():
        incremental.refresh_vwap(spark, raw_path, keyed_vwap_path)
        incremental.refresh_moving_averages(spark, raw_path, keyed_averages_path)
        ticks_df = filter_timestamped(raw.read())
        for actual_df, expected_df in [
            (incremental.read_vwap(spark, keyed_vwap_path), daily_vwap(ticks_df)),
            (
                incremental.read_moving_averages(spark, keyed_averages_path),
                moving_averages(ticks_df),
            ),
        ]:
            columns = actual_df.columns[:-1]
            assert collect_sorted_rows(actual_df, *columns) == collect_sorted_rows(
                expected_df, *columns
            )

    daily.daily_refresh(
        spark, raw_path, output_dir, on(20).date(), on(20), always_compact=True
    )
    verify_and_snapshot(3)
    refresh_and_verify_keyed_tables()

    backfill_rows = [
        ("A", Decimal(50), 1, "0%", on(day, 3600), "X", None) for day in (2, 5)
    ]
    venue_df = create_small_dataframe(spark, backfill_rows, schemas.VENUE_TICK)
    export_df = create_small_dataframe(spark, [], schemas.TEXT_TICK)
    assert (
        corrections.repair_outages(
            raw, venue_df, export_df, f"{output_dir}/vwap", on(20)
        )
        == 2
    )
    verify_and_snapshot(1)

    # The retractions include a backfilled tick and all of symbol A's ticks on day 9.
    reviews_df = reviews(spark, on(5, 3600), on(9), on(9, 1), on(15))
    assert (
        corrections.retract_bad_prints(raw, reviews_df, audit_path, output_dir, on(20))
        == 4
    )
    verify_and_snapshot(3)
    refresh_and_verify_keyed_tables()

    append_ticks(
        raw, create_raw_df(spark, [tick(3, on(9)), tick(4, None), tick(5, on(21), "C")])
    )
    daily.restate_derived_tables(spark, raw_path, output_dir, on(21))
    verify_and_snapshot(3)
    refresh_and_verify_keyed_tables()

    result = daily.daily_refresh(spark, raw_path, output_dir, on(30).date(), on(30))
    verify_and_snapshot(3)
    assert len(result.maintenance.first().removed_folders) == 3
    versions = RawVersions(spark, raw_path)
    assert {
        version: collect_sorted_rows(versions.read(version)) for version in snapshots
    } == snapshots


def test_restatement_sorts_only_days_within_window_range(
    spark, raw, tmp_path, monkeypatch
):
    output_dir = f"{tmp_path}/out"
    sorted_days = []
    original_rolling_metrics = restate.rolling_metrics

    def spy_rolling_metrics(ticks_df):
        sorted_days.extend(collect_sorted_rows(distinct_symbol_days(ticks_df)))
        return original_rolling_metrics(ticks_df)

    monkeypatch.setattr(restate, "rolling_metrics", spy_rolling_metrics)
    daily.rebuild_derived_tables(spark, raw.folder.path, output_dir)
    for _ in range(2):
        corrections.retract_bad_prints(
            raw, reviews(spark, on(10, 1)), f"{tmp_path}/audit", output_dir
        )
        assert sorted_days == [(on(day).date(), "A") for day in range(7, 14)]
        assert {
            Editions(spark, path).current().number
            for path in daily.derived_paths(output_dir)
        } == {1}
    assert_matches_full_rebuild(raw, output_dir)
    assert (
        count_spark_jobs(
            spark,
            lambda: daily.restate_derived_tables(spark, raw.folder.path, output_dir),
        )
        == 0
    )


def test_jobs_reject_incompatible_output_tables_before_writing(spark, raw, tmp_path):
    keyed_path = f"{tmp_path}/keyed"
    rebuilt_path = f"{tmp_path}/rebuilt"
    incremental.refresh_vwap(spark, raw.folder.path, keyed_path)
    rebuild.rebuild_vwap(spark, raw.folder.path, rebuilt_path)
    venue_df = create_small_dataframe(
        spark, [("Z", Decimal(1), 1, "0%", START, "X", None)], schemas.VENUE_TICK
    )
    with pytest.raises(FileExistsError):
        corrections.repair_outages(
            raw,
            venue_df,
            create_small_dataframe(spark, [], schemas.TEXT_TICK),
            keyed_path,
        )
    with pytest.raises(FileExistsError):
        incremental.refresh_vwap(spark, raw.folder.path, rebuilt_path)
    assert raw.last_load() == 0 and not LoadTable(spark, rebuilt_path).segments()


def test_late_load_overwrites_only_affected_partitions(spark, raw, tmp_path):
    path = f"{tmp_path}/by-day"

    def refresh() -> set[str]:
        """Refresh and verify the table, then return the partitions whose files changed."""
        files_before = set(Path(path).rglob("*.parquet"))
        restate.refresh_partitioned(spark, raw.folder.path, path)
        assert collect_sorted_rows(
            partitioned.lookup_ticks(spark, path)
        ) == collect_sorted_rows(raw.read())
        changed_files = files_before ^ set(Path(path).rglob("*.parquet"))
        return {str(file.parent.relative_to(path)) for file in changed_files}

    assert len(refresh()) == 41
    append_ticks(
        raw,
        create_raw_df(spark, [tick(1, on(1)), tick(1, on(1), "0/7"), tick(1, None)]),
    )
    # Simulate a crash mid-commit: the old partition is deleted but not yet replaced.
    shutil.rmtree(f"{path}/date=2025-03-04/symbol=A")
    assert refresh() == {
        "date=2025-03-04/symbol=A",
        "date=2025-03-04/symbol=0%2F7",
        "date=__HIVE_DEFAULT_PARTITION__/symbol=A",
    }
    assert refresh() == set()
    retract(raw, reviews(spark, on(2)).select(*TICK_KEY), TICK_KEY)
    assert refresh() == {"date=2025-03-05/symbol=A"}
    retract(raw, reviews(spark, on(2, 1)).select(*TICK_KEY), TICK_KEY)
    assert refresh() == {"date=2025-03-05/symbol=A"}
    assert partitioned.lookup_ticks(spark, path, on(2).date(), "A").isEmpty()
    assert (
        spark.read.parquet(path).filter("emptied IS NULL").count() == raw.read().count()
    )

    # Repopulate the empty partition with a load that expires before the refresh.
    append_ticks(raw, create_raw_df(spark, [tick(2, on(2, 5))]))
    raw.pack(raw.live(), START, always=True)
    assert raw.remove_expired() and len(raw.segments()) == 1
    assert refresh() == {"date=2025-03-05/symbol=A"}


def test_overwrite_empties_partitions_with_edge_case_symbols_and_dates(spark, tmp_path):
    path = f"{tmp_path}/by-day"
    symbols = ["", "0/7", "é" * 300]
    deleted_rows = [
        tick(1, ts, symbol) for symbol in symbols for ts in (None, on(-30_000), on(0))
    ]
    retained_rows = [tick(2, on(0), "B")]
    partitioned.write_partitioned(
        create_raw_df(spark, deleted_rows + retained_rows), path
    )
    symbol_days_df = distinct_symbol_days(create_raw_df(spark, deleted_rows))
    partitioned.overwrite_partitions(
        create_raw_df(spark, []), path, emptied=symbol_days_df
    )
    assert collect_sorted_rows(partitioned.lookup_ticks(spark, path)) == retained_rows
