import datetime as dt
import logging

import pytest

from tests.support import create_raw_df, collect_sorted_rows, make_tick_rows
from tickflow.jobs import daily, quality
from tickflow.jobs.rebuild import rebuild_vwap
from tickflow.operators.bars import window_bars
from tickflow.sources.loads import LoadTable
from tickflow.sources.tables import read_table

RUN_DATE = dt.date(2025, 3, 4)
TABLES = (daily.VWAP_TABLE, daily.AVERAGES_TABLE, daily.SPIKES_TABLE)


@pytest.fixture
def raw(spark, tmp_path) -> LoadTable:
    table = LoadTable(spark, str(tmp_path / "raw"))
    for load_id, symbol in enumerate("AB"):
        table.append(
            create_raw_df(spark, make_tick_rows([10, 10, 10, 20], symbol, load=load_id))
        )
    return table


def collect_derived_tables(spark, output_dir) -> list:
    return [
        collect_sorted_rows(read_table(spark, f"{output_dir}/{table}"))
        for table in TABLES
    ]


def test_daily_run_rebuilds_compacts_checks_and_summarises_in_order(
    spark, raw, tmp_path, caplog
):
    output_dir = str(tmp_path / "out")
    bars = LoadTable(spark, f"{output_dir}/{daily.BARS_TABLE}")
    for _ in range(2):
        bars.append(window_bars(raw.read()))
    with caplog.at_level(logging.INFO, "tickflow"):
        run = daily.daily_refresh(spark, raw.folder.path, output_dir, RUN_DATE)

    assert run.rows_written == dict(zip(TABLES, (2, 8, 8), strict=True))
    assert collect_sorted_rows(run.maintenance, "rows_after", "files_after") == [
        (4, 1),
        (8, 1),
    ]
    assert collect_sorted_rows(run.summary) == [(8, 1, 2, 2, 2, 25.0, 2)]
    steps = [
        record.module for record in caplog.records if record.name.startswith("tickflow")
    ]
    assert steps == ["rebuild"] * 3 + ["maintenance"] * 2 + ["quality"] * 3 + ["daily"]
    assert "2025-03-04" in caplog.records[-1].getMessage()


def test_rerun_after_interruption_is_idempotent(spark, raw, tmp_path):
    output_dir = str(tmp_path / "out")
    daily.daily_refresh(spark, raw.folder.path, output_dir, RUN_DATE)
    expected = collect_derived_tables(spark, output_dir)
    # Simulate a partially written snapshot left by an interrupted run.
    averages_path = f"{output_dir}/{daily.AVERAGES_TABLE}"
    read_table(spark, averages_path).limit(3).write.parquet(
        f"{averages_path}/edition-0123"
    )
    assert collect_derived_tables(spark, output_dir) == expected
    daily.daily_refresh(spark, raw.folder.path, output_dir, RUN_DATE)
    assert collect_derived_tables(spark, output_dir) == expected


def test_failed_rebuild_aborts_run_before_maintenance(
    spark, raw, tmp_path, monkeypatch
):
    def fail(*args, **kwargs):
        raise OSError("made-up failure")

    monkeypatch.setattr(daily, "rebuild_vwap", fail)
    with pytest.raises(OSError):
        daily.daily_refresh(spark, raw.folder.path, str(tmp_path / "out"), RUN_DATE)
    assert len(raw.live()) == 2


def test_empty_raw_table_fails_the_run(spark, empty_dir, tmp_path):
    with pytest.raises(
        quality.QualityCheckFailed, match="raw_row_count, vwap_row_count, spike"
    ):
        daily.daily_refresh(
            spark, f"{empty_dir}/stock_prices.parquet", str(tmp_path), RUN_DATE
        )


def test_missing_table_fails_only_its_own_check(spark, raw, tmp_path):
    paths = raw.folder.path, str(tmp_path / "vwap"), str(tmp_path / "never-written")
    rebuild_vwap(spark, *paths[:2])
    assert collect_sorted_rows(quality.run_checks(spark, *paths)) == [
        ("raw_row_count", 8, True),
        ("spike_row_count", 0, False),
        ("vwap_row_count", 2, True),
    ]
    with pytest.raises(quality.QualityCheckFailed, match="failed: spike_row_count$"):
        quality.require_quality(spark, *paths)
