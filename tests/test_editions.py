"""Test atomic table overwrites. All failures are simulated."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import expr, lit

from tests.support import START, collect_sorted_rows
from tickflow import cli
from tickflow.jobs.maintenance import expire_editions
from tickflow.sources import folders
from tickflow.sources.editions import Editions, SnapshotNotFoundError
from tickflow.sources.folders import RETENTION, StagingFolder
from tickflow.sources.tables import get_snapshot_history, overwrite_table, read_table


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "it's a table")


def filled(spark, value: int):
    return spark.range(8, numPartitions=8).select(lit(value).cast("long").alias("n"))


def stop(*args, **options):
    raise InterruptedError


def test_overwrite_failure_at_any_step_preserves_existing_rows(
    spark, path, monkeypatch
):
    assert overwrite_table(filled(spark, 1), path) == 8
    failing_df = spark.range(8, numPartitions=8).select(
        expr("10 div (7 - id)").alias("n")
    )
    with pytest.raises(ArithmeticException):
        overwrite_table(failing_df, path)
    with pytest.raises(InterruptedError):
        overwrite_table(
            filled(spark, 2), path, audit=lambda staged_df: staged_df.count() and stop()
        )
    assert len(Editions(spark, path).folder.names("edition-*")) == 1
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Editions, "publish", stop)
        overwrite_table(filled(spark, 3), path)
    assert collect_sorted_rows(read_table(spark, path)) == [(1,)] * 8
    overwrite_table(filled(spark, 4), path)
    assert collect_sorted_rows(read_table(spark, path)) == [(4,)] * 8


def test_concurrent_readers_always_see_one_complete_snapshot(spark, path, monkeypatch):
    monkeypatch.setattr(StagingFolder, "rename", stop)
    overwrite_table(filled(spark, 0), path)
    initial_df, reads = read_table(spark, path), []
    with ThreadPoolExecutor(1) as pool:
        writer = pool.submit(
            lambda: [overwrite_table(filled(spark, n), path) for n in (1, 2, 3)]
        )
        while not writer.done():
            reads.append(collect_sorted_rows(read_table(spark, path)))
    assert writer.result() == [8, 8, 8]
    assert (
        reads
        and reads == sorted(reads)
        and all(rows == rows[:1] * 8 != [] for rows in reads)
    )
    assert collect_sorted_rows(initial_df) == [(0,)] * 8


def test_catalog_entry_tracks_current_snapshot(spark, path, tmp_path):
    table_name = f"served_{uuid4().hex}"
    other_path = str(tmp_path / "other")
    for table_path in (path, other_path):
        overwrite_table(filled(spark, 1), table_path)
    Editions(spark, path).serve_as(table_name)
    with pytest.raises(InterruptedError):
        overwrite_table(filled(spark, 2), path, audit=stop)
    assert collect_sorted_rows(spark.sql(f"SELECT sum(n) FROM {table_name}")) == [(8,)]
    overwrite_table(filled(spark, 3), path)
    with pytest.raises(FileExistsError, match="another table"):
        Editions(spark, other_path).serve_as(table_name)
    assert collect_sorted_rows(spark.sql(f"SELECT sum(n) FROM {table_name}")) == [(24,)]


def test_expiry_deletes_only_current_run_snapshots_past_retention(
    spark, path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(folders, "_RUN_SECRET", "that of an earlier run")
        overwrite_table(filled(spark, 0), path, now=START)
    for day in (1, 2, 3):
        overwrite_table(filled(spark, day), path, now=START + dt.timedelta(day))
    store = Editions(spark, path)
    previous_run_dir, _, *retained_dirs = (
        snapshot.folder for snapshot in store.published()
    )
    now = START + dt.timedelta(3) + RETENTION
    assert expire_editions(spark, [path], now=now) == [f"{path}/{previous_run_dir}"]
    assert set(store.folder.names("edition-*")) == {previous_run_dir, *retained_dirs}
    assert collect_sorted_rows(read_table(spark, path)) == [(3,)] * 8


def test_restored_snapshot_stays_current_after_rolled_back_snapshot_expires(
    spark, path
):
    table_name = f"served_{uuid4().hex}"
    store = Editions(spark, path)
    days = [START + dt.timedelta(day) for day in range(3)]
    for value in (0, 1):
        overwrite_table(filled(spark, value), path, f"raw-{value}", days[value])
    store.serve_as(table_name)
    store.restore(0, now=days[2])
    assert (
        collect_sorted_rows(spark.table(table_name))
        == collect_sorted_rows(read_table(spark, path))
        == [(0,)] * 8
    )
    assert store.source() == "raw-0" and len(store.folder.names("edition-*")) == 2
    assert [read_table(spark, path, at=day).first().n for day in days] == [0, 1, 0]

    after_retention = days[2] + 2 * RETENTION
    with pytest.raises(SnapshotNotFoundError, match="has expired"):
        store.restore(1, now=after_retention)
    assert len(store.remove_expired(now=after_retention)) == 1
    history = collect_sorted_rows(get_snapshot_history(spark, path), "number", "stored")
    assert history == [(0, True), (1, False), (2, True)]
    assert collect_sorted_rows(read_table(spark, path)) == [(0,)] * 8
    for as_of in (START - dt.timedelta(seconds=1), days[1]):
        with pytest.raises(SnapshotNotFoundError):
            read_table(spark, path, at=as_of)
    for version in (1, 3):
        with pytest.raises(SnapshotNotFoundError, match="holds no edition"):
            store.restore(version)


def test_cli_reads_and_restores_earlier_snapshots(spark, path, tmp_path):
    overwrite_table(filled(spark, 0), path, now=START)
    overwrite_table(filled(spark, 1), path)
    cli.main(
        ["editions", "--table", path, "--at", "2025-03-04", "--out", f"{tmp_path}/was"],
        spark,
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/was")) == [(0,)] * 8
    cli.main(["restore", "--table", path, "0"], spark)
    assert collect_sorted_rows(read_table(spark, path)) == [(0,)] * 8
