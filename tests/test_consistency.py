"""Test consistency across the derived and raw tables, using simulated failures and corruption."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    START,
    minute,
    create_raw_df,
    collect_sorted_rows,
    make_tick_rows,
    tick,
)
from tickflow import cli
from tickflow.jobs import daily, rebuild, restate
from tickflow.jobs.quality import QualityCheckFailed
from tickflow.operators.averages import moving_averages
from tickflow.operators.controls import find_drifted_days
from tickflow.operators.vwap import daily_vwap
from tickflow.sources.editions import SnapshotNotFoundError
from tickflow.sources.loads import LoadTable
from tickflow.sources.raw import append_ticks, import_rows


@pytest.fixture
def raw(spark, tmp_path) -> LoadTable:
    return import_rows(
        create_raw_df(spark, make_tick_rows([10, 11])), f"{tmp_path}/raw"
    )


@pytest.fixture
def out(spark, raw, tmp_path) -> str:
    daily.rebuild_derived_tables(spark, raw.folder.path, f"{tmp_path}/out")
    return f"{tmp_path}/out"


def load(raw: LoadTable, price: int) -> None:
    append_ticks(raw, create_raw_df(raw.spark, [tick(price, minute(price))]))


def count_output_ticks(spark, output_dir: str) -> list[int]:
    vwap_df, averages_df, spikes_df = daily.read_derived_tables(spark, output_dir)
    return [
        vwap_df.agg(F.sum("trade_count")).first()[0],
        averages_df.count(),
        spikes_df.count(),
    ]


@pytest.mark.parametrize("derive", [daily_vwap, moving_averages])
def test_detects_each_drift_type(spark, derive):
    shared_rows = [
        tick(1, None),
        tick(1, None),
        tick("99999999999999.9999", volume=None),
    ]
    current_rows = [tick(1, symbol=name) for name in ("new", "more", "more", "other")]
    stale_rows = [
        tick(1, symbol="gone"),
        tick(1, symbol="more"),
        tick(2, symbol="other"),
    ]
    drift_df = find_drifted_days(
        create_raw_df(spark, shared_rows + current_rows),
        derive(create_raw_df(spark, shared_rows + stale_rows)),
    )
    assert collect_sorted_rows(drift_df.drop("date")) == [
        ("gone", 0, 1, "surplus"),
        ("more", 2, 1, "miscounted"),
        ("new", 1, 0, "missing"),
        ("other", 1, 1, "altered"),
    ]


def test_load_appended_mid_run_is_excluded_from_all_outputs(
    spark, raw, tmp_path, monkeypatch
):
    def append_then_rebuild(*args, **kwargs):
        load(raw, 12)
        return rebuild.rebuild_rolling_tables(*args, **kwargs)

    monkeypatch.setattr(daily, "rebuild_rolling_tables", append_then_rebuild)
    run = daily.daily_refresh(
        spark, raw.folder.path, f"{tmp_path}/out", START.date(), audit=True
    )
    assert (
        count_output_ticks(spark, f"{tmp_path}/out")
        == [run.summary.first()[0]] * 3
        == [2, 2, 2]
    )


def test_derived_table_reads_are_consistent_across_refresh_jobs(spark, raw, out):
    load(raw, 12)
    restate.restate_vwap(spark, raw.folder.path, f"{out}/vwap")
    assert count_output_ticks(spark, out) == [2, 2, 2]
    raw.compact(always=True)
    daily.restate_derived_tables(spark, raw.folder.path, out)
    assert count_output_ticks(spark, out) == [3, 3, 3]


def test_consistent_read_fails_when_source_versions_are_unknown(spark, tmp_path):
    create_raw_df(spark, make_tick_rows([1])).write.parquet(f"{tmp_path}/plain")
    daily.rebuild_derived_tables(spark, f"{tmp_path}/plain", f"{tmp_path}/out")
    with pytest.raises(SnapshotNotFoundError):
        daily.read_derived_tables(spark, f"{tmp_path}/out")


def test_failed_audit_blocks_publishing(spark, raw, out, monkeypatch):
    verify_command = ["verify", "--raw", raw.folder.path, "--tables", out]
    monkeypatch.setattr(
        rebuild, "daily_vwap", lambda ticks: daily_vwap(ticks.filter("price > 10"))
    )
    with pytest.raises(QualityCheckFailed, match="'A' on 2025-03-03 is miscounted"):
        daily.rebuild_derived_tables(spark, raw.folder.path, out, audit=True)
    assert cli.main(verify_command, spark) == 0
    load(raw, 12)
    assert cli.main(verify_command, spark) == 1
