"""Tests for retention, repairs and retractions, with hand-computed expected results."""

import datetime as dt
import os
import shutil
from decimal import Decimal

import pytest

from tests.support import (
    START,
    at,
    count_spark_jobs,
    minute,
    create_raw_df,
    collect_sorted_rows,
    make_tick_rows,
    tick,
)
from tickflow import schemas
from tickflow.jobs import corrections, daily, maintenance, rebuild
from tickflow.sources import folders
from tickflow.sources.editions import Editions
from tickflow.sources.folders import RETENTION, Folder, StagingFolder
from tickflow.sources.loads import LoadTable
from tickflow.sources.tables import read_table, create_small_dataframe


@pytest.fixture
def table(spark, tmp_path) -> LoadTable:
    return LoadTable(spark, str(tmp_path / "raw"))


def stop(*args, **options):
    raise InterruptedError


def test_retention_keeps_live_and_unexpired_files(spark, table):
    timestamps = [at(f"2025-03-{day:02}T23:59") for day in (1, 2, 2, 9, 10)]
    raw_df = create_raw_df(spark, [tick(1, ts, volume=ts.day) for ts in timestamps])
    now = at("2025-03-10T06:00")
    maintenance.replay_maintenance(raw_df, table, now)
    assert [
        row[1:] for row in collect_sorted_rows(maintenance.retention_report(table))
    ] == [
        (at("2025-03-02T06:00"), "removed", 0, 1, 1),
        (at("2025-03-03T06:00"), "retained", 2, 2, 4),
        (now, "retained", 1, 1, 9),
        (None, "live", 1, 1, 10),
    ]
    assert collect_sorted_rows(
        table.history().dropna(subset="removed_at"), "removed_at"
    ) == [(now,)]
    assert not os.path.exists(f"{table.folder.path}/load-{timestamps[0].toordinal()}")
    assert table.remove_expired(now=now) == []


def test_replay_maintenance_job_count_is_independent_of_date_count(spark, tmp_path):
    def count_replay_jobs(num_days: int) -> int:
        raw_df = create_raw_df(
            spark, [tick(1, START + dt.timedelta(day)) for day in range(num_days)]
        )
        table = LoadTable(spark, str(tmp_path / str(num_days)))
        return count_spark_jobs(
            spark,
            lambda: maintenance.replay_maintenance(raw_df, table, at("2025-04-01")),
        )

    assert count_replay_jobs(12) == count_replay_jobs(2)


def test_maintenance_removes_only_folders_written_by_current_run(
    spark, table, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(folders, "_RUN_SECRET", "that of an earlier run")
        table.append(create_raw_df(spark, make_tick_rows([1])))
    LoadTable(spark, table.folder.path).append(
        create_raw_df(spark, make_tick_rows([2]))
    )
    maintenance.compact_tables(spark, {"raw": table}, now=START)
    after_retention = START + RETENTION + dt.timedelta(seconds=1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StagingFolder, "remove", stop)
        maintenance.compact_tables(spark, {"raw": table}, now=after_retention)
    (report,) = maintenance.compact_tables(
        spark, {"raw": table}, now=after_retention
    ).collect()
    assert (report.rows_before, report.rows_after) == (2, 2)
    assert report.removed_folders == [f"{table.folder.path}/load-1"]
    assert report.expired_folders == [f"{table.folder.path}/load-0"]
    assert [segment.name for segment in table.segments()] == ["load-0", "merged-0-1"]


def test_remove_expired_skips_copied_table(spark, table, tmp_path):
    table.append(create_raw_df(spark, make_tick_rows([1])))
    table.compact(START, always=True)
    copied_table = LoadTable(
        spark, shutil.copytree(table.folder.path, tmp_path / "copy")
    )
    assert (len(copied_table.expired()), copied_table.remove_expired()) == (1, [])
    assert len(table.remove_expired()) == 1


def test_append_rejects_filesystem_without_atomic_rename(spark, table, monkeypatch):
    monkeypatch.setattr(Folder, "qualified", lambda folder: "s3a://bucket/raw")
    with pytest.raises(OSError, match="cannot rename"):
        table.append(create_raw_df(spark, make_tick_rows([1])))


def test_repair_outages_backfills_idempotently_by_source_priority(
    spark, table, tmp_path
):
    table.append(
        create_raw_df(
            spark, [tick(10, minute(4)), tick(10, minute(4)), tick(3, START, "B")]
        )
    )
    vwap_store = Editions(spark, str(tmp_path / "vwap"))
    rebuild.rebuild_vwap(spark, table.folder.path, vwap_store.folder.path)
    venue_prices = [(0, 99), (5, 20), (5, 20), (9, 30), (10, 0)]
    venue_ticks = [
        ("A", Decimal(price), 1, "0%", minute(offset), "X", None)
        for offset, price in venue_prices
    ]
    export_ticks = [
        (" A", "80", "1", None, f"2025-03-03 10:{offset}:00")
        for offset in ("01", "06", "14")
    ]
    venue_ticks = create_small_dataframe(spark, venue_ticks, schemas.VENUE_TICK)
    export_ticks = create_small_dataframe(spark, export_ticks, schemas.TEXT_TICK)
    for expected_inserts in (3, 0):
        assert (
            corrections.repair_outages(
                table, venue_ticks, export_ticks, vwap_store.folder.path
            )
            == expected_inserts
        )
        assert collect_sorted_rows(
            table.read().dropna(subset="source"), "price", "source"
        ) == [
            (20, "venue"),
            (30, "venue"),
            (80, "text"),
        ]
        restated_df = read_table(spark, vwap_store.folder.path)
        assert collect_sorted_rows(restated_df, "symbol", "vwap") == [
            ("A", 30),
            ("B", 3),
        ]
        assert vwap_store.current().number == 1


def test_retraction_recovers_from_interruption_and_restates_later_ticks(
    spark, table, tmp_path, monkeypatch
):
    tick_rows = [
        *make_tick_rows([10, 100, 10, 10]),
        tick(100, minute(1)),
        tick(10, None),
    ]
    table.append(create_raw_df(spark, tick_rows))
    verdicts = [
        (1, True),
        (1, True),
        (1, False),
        (1, None),
        (2, True),
        (2, False),
        (None, True),
    ]
    reviews = [
        (i, "A", offset and minute(offset), is_bad)
        for i, (offset, is_bad) in enumerate(verdicts)
    ]
    reviews = create_small_dataframe(spark, reviews, schemas.TICK_REVIEW)
    audit_path = str(tmp_path / "audit")
    out_path = str(tmp_path / "out")
    for failing_method, expected_count in (("rewrite", 6), ("append", 4)):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(LoadTable, failing_method, stop)
            corrections.retract_bad_prints(table, reviews, audit_path, out_path)
        assert table.read().count() == expected_count
        assert not os.path.exists(audit_path)
    for _ in range(2):
        assert corrections.retract_bad_prints(table, reviews, audit_path, out_path) == 0
        audit_df = LoadTable(spark, audit_path).read()
        assert (
            collect_sorted_rows(audit_df, "price", "bad_verdicts", "good_verdicts")
            == [(100, 2, 1)] * 2
        )
        spikes_df = read_table(spark, f"{out_path}/{daily.SPIKES_TABLE}")
        assert (
            collect_sorted_rows(spikes_df, "rolling_avg", "is_spike")
            == [(10, "NO")] * 4
        )


def test_retraction_rewrites_only_affected_segments(spark, table, tmp_path):
    for offset, price in enumerate([10, 11, 120, 13]):
        table.append(create_raw_df(spark, [tick(price, minute(offset))]))
    audit_path = str(tmp_path / "audit")
    out_path = str(tmp_path / "out")
    for offset, unaffected_segments, expected_prices in [
        (2, ["load-0", "load-1", "load-3"], [10, 11, 13]),
        (1, ["load-0", "load-3"], [10, 13]),
    ]:
        reviews = create_small_dataframe(
            spark, [(1, "A", minute(offset), True)], schemas.TICK_REVIEW
        )
        assert corrections.retract_bad_prints(table, reviews, audit_path, out_path) == 1
        assert [segment.name for segment in table.pending()] == unaffected_segments
        assert collect_sorted_rows(table.read(), "price") == [
            (price,) for price in expected_prices
        ]
    assert table.compact(always=True) and not table.pending()
    assert collect_sorted_rows(table.read(), "price") == [(10,), (13,)]
