"""Test streamed table versioning, corrections and compaction with simulated messages and crashes."""

import datetime as dt
import json
from pathlib import Path

import pytest

from tests.support import START, minute, collect_sorted_rows, tick
from tests.test_bounded_streams import truncate_log
from tests.test_streaming import StreamHarness
from tickflow import cli, schemas
from tickflow.jobs import corrections, daily, incremental, maintenance, restate
from tickflow.operators.corrections import TICK_KEY
from tickflow.operators.vwap import daily_vwap
from tickflow.sources import partitioned, streamed
from tickflow.sources.folders import StagingFolder
from tickflow.sources.loads import LoadTable, CommitConflictError
from tickflow.sources.raw import read_raw
from tickflow.sources.streamed_versions import StreamedVersions, resolve_raw_versions
from tickflow.sources.tables import read_table, create_small_dataframe
from tickflow.sources.versions import VersionNotFoundError
from tickflow.streaming import ingest
from tickflow.streaming.compaction import compact_streaming_table

NEXT_DAY = START + dt.timedelta(1)


class StreamedTableHarness(StreamHarness):
    def load(self, *prices, time=START):
        self.send(*prices, time=f"{time:%Y-%m-%dT%H:%M:%S}")
        self.drain(ingest.ingest_partitioned)

    def versions(self) -> StreamedVersions:
        return resolve_raw_versions(self.spark, self.table)

    def keys(self, time, symbol="A"):
        return create_small_dataframe(
            self.spark, [(symbol, time)], "symbol string, timestamp timestamp"
        )

    def ticks(self, *rows):
        return create_small_dataframe(
            self.spark, [row[:5] for row in rows], schemas.TICK
        )

    def files(self) -> set[Path]:
        return set(Path(self.table).glob("date=*/*/*.parquet"))


@pytest.fixture
def feed(spark, tmp_path, monkeypatch) -> StreamedTableHarness:
    # Simulate object storage, where directory renames are unavailable.
    monkeypatch.delattr(StagingFolder, "rename")
    return StreamedTableHarness(spark, tmp_path)


def prices(df) -> list[int]:
    return [price for (price,) in collect_sorted_rows(df, "price")]


def corrupt_files(files) -> None:
    for file in files:
        file.write_text("damaged on purpose for the test")


def test_versions_remain_readable_after_corrections_and_compaction(
    spark, feed, monkeypatch
):
    feed.load(1, 1)
    feed.load(2, time=minute(1))
    assert feed.versions().retract(feed.keys(START), TICK_KEY) == 2
    feed.load(3)
    assert feed.versions().retract(feed.keys(minute(9)), TICK_KEY) == 0
    assert feed.versions().retract(feed.keys(START), TICK_KEY) == 1
    assert compact_streaming_table(spark, feed.table)
    # Reinsert the row that was just retracted, with the same symbol, timestamp and load.
    assert feed.versions().insert(feed.ticks(tick(3))) == 1

    table = feed.versions()
    expected_prices = [[1, 1], [1, 1, 2], [2], [2, 3], [2], [2, 3]]
    history = collect_sorted_rows(table.history())
    assert [
        entry[1] for entry in history
    ] == "write append retract append retract append".split()
    assert [prices(table.read(version)) for version in range(6)] == expected_prices
    assert collect_sorted_rows(
        table.changes(after=0), "version", "change", "price"
    ) == [
        (1, "insert", 2),
        *[(2, "retract", 1)] * 2,
        (3, "insert", 3),
        (4, "retract", 3),
        (5, "insert", 3),
    ]
    assert prices(table.changes(through=0)) == [1, 1]
    assert table.version_at(history[0][2]) == 0
    assert prices(table.after_load(history[1][3])) == [1, 1, 2]
    for invalid_lookup in (lambda: table.read(6), lambda: table.version_at(START)):
        with pytest.raises(VersionNotFoundError):
            invalid_lookup()
    monkeypatch.setattr(streamed, "MAX_BROADCAST_ROWS", 0)
    assert prices(read_raw(spark, feed.table)) == [2, 3]


def test_correction_preserves_concurrent_load_but_conflicts_with_concurrent_correction(
    spark, feed
):
    feed.load(1)
    first_writer = feed.versions()
    second_writer = feed.versions()
    feed.load(2)
    assert first_writer.retract(feed.keys(START), TICK_KEY) == 1
    with pytest.raises(CommitConflictError):
        second_writer.insert(feed.ticks(tick(9)))
    assert [prices(feed.versions().read(version)) for version in range(3)] == [
        [1],
        [1, 2],
        [2],
    ]
    assert len(list(Path(feed.table, streamed.CORRECTIONS).glob("edition-*"))) == 1


def test_edge_case_symbols_support_corrections_compaction_and_partition_pruning(
    spark, feed
):
    symbols = ["", "0700", "a/b=c%41 ", "é" * 300]
    events = (
        {"symbol": symbol, "price": price, "timestamp": f"{time:%Y-%m-%dT%H:%M:%S}"}
        for symbol in symbols
        for price, time in ((1, START), (2, minute(1)), (3, NEXT_DAY))
    )
    (feed.inbox / "all.json").write_text("\n".join(map(json.dumps, events)))
    feed.drain(ingest.ingest_partitioned)
    backfill_df = feed.ticks(
        *(tick(4, time, symbol) for symbol in symbols for time in (START, None))
    )
    feed.versions().retract(backfill_df.select(*TICK_KEY), TICK_KEY)
    feed.versions().insert(backfill_df)
    compact_streaming_table(spark, feed.table)
    expected = sorted((symbol, price) for symbol in symbols for price in (2, 3, 4, 4))
    assert (
        collect_sorted_rows(read_raw(spark, feed.table), "symbol", "price") == expected
    )
    corrupt_files(Path(feed.table).rglob(f"date={NEXT_DAY.date()}/*/*.parquet"))
    for symbol in symbols[1:]:
        assert prices(
            partitioned.lookup_ticks(spark, feed.table, START.date(), symbol)
        ) == [2, 4]


def test_interrupted_compaction_preserves_rows(spark, feed, monkeypatch):
    monkeypatch.setattr(streamed, "CLOCK_SLACK", 0)
    feed.load(1, 1)
    first_load_files = feed.files()
    feed.load(2)
    expected = collect_sorted_rows(read_raw(spark, feed.table))
    version_marker = feed.versions().mark()
    with monkeypatch.context() as patch:
        patch.setattr(streamed, "mark_compacted", lambda *args: None)
        compact_streaming_table(spark, feed.table, step_bytes=1)
    truncate_log(f"{feed.table}/{streamed.COMPACTION}/commits", 1)
    truncate_log(f"{feed.table}/{streamed.COMPACTED}/_spark_metadata", 1)
    assert collect_sorted_rows(read_raw(spark, feed.table)) == expected

    assert compact_streaming_table(spark, feed.table) and not compact_streaming_table(
        spark, feed.table
    )
    corrupt_files(first_load_files)
    assert collect_sorted_rows(
        read_raw(spark, feed.table)
    ) == expected and feed.versions().is_at(version_marker)
    for price in (3, 4):
        feed.load(price)
    assert prices(read_raw(spark, feed.table)) == [1, 1, 2, 3, 4]
    report_df = maintenance.compact_tables(spark, {"raw": feed.table})
    assert collect_sorted_rows(report_df)[0][1:5] == (5, 5, 4, 3)
    assert prices(feed.versions().changes_since(version_marker)) == [3, 4]


def test_restatement_reads_only_new_files_and_affected_date_partitions(
    spark, feed, monkeypatch
):
    monkeypatch.setattr(streamed, "CLOCK_SLACK", 0)
    feed.load(1)
    first_day_files = feed.files()
    vwap_path = f"{feed.table}-vwap"
    feed.load(2, time=NEXT_DAY)
    restate.restate_vwap(spark, feed.table, vwap_path)
    feed.load(4, time=NEXT_DAY)
    table = feed.versions()
    corrupt_files(first_day_files)
    assert restate.restate_vwap(spark, table, vwap_path) == 0.5
    assert collect_sorted_rows(read_table(spark, vwap_path), "vwap") == [(1,), (3,)]


def test_changes_since_returns_none_for_unrecognized_version_marker(spark, feed):
    feed.load(1)
    table = feed.versions()
    load_id, suffix = table.mark().split("-", 1)
    for version_marker in (
        None,
        "",
        "3-0123456789abcdef",
        f"{int(load_id) - 1}-{suffix}",
        f"{table.mark()}0",
    ):
        assert table.changes_since(version_marker) is None


def test_cli_compacts_streamed_table_but_skips_quarantine(
    spark, feed, tmp_path, monkeypatch
):
    quarantine_path, output_dir, alerts_path = (
        f"{tmp_path}/{name}" for name in ("rejected", "out", "alerts")
    )
    feed.send(0, 10, 20)
    sink_args = f"--table {feed.table} --checkpoint {feed.checkpoint} --quarantine {quarantine_path}"
    for command in (
        f"ingest --partitioned --source {feed.inbox} {sink_args} --trigger drain",
        f"compact {feed.table} {quarantine_path}",
        f"daily --raw {feed.table} --out {output_dir} --audit",
        f"verify --raw {feed.table} --tables {output_dir}",
    ):
        assert cli.main(command.split(), spark) == 0
    assert Path(feed.table, streamed.COMPACTED).exists()
    assert not Path(quarantine_path, streamed.COMPACTED).exists()

    # Alerts are written to a LoadTable, which requires directory renames.
    monkeypatch.undo()
    sink_args = f"--table {alerts_path} --checkpoint {alerts_path}-cp"
    cli.main(
        f"alerts spikes --raw {feed.table} {sink_args} --trigger drain".split(), spark
    )
    assert prices(LoadTable(spark, alerts_path).read()) == [20]


def test_all_jobs_support_a_shared_streamed_table(spark, feed, tmp_path, monkeypatch):
    output_dir, rebuilt_dir, audit_path, keyed_path = (
        f"{tmp_path}/{name}" for name in ("out", "fresh", "audit", "keyed")
    )
    raw = LoadTable(spark, feed.table)
    feed.load(10, 10)
    feed.load(99, time=minute(1))
    daily.daily_refresh(spark, feed.table, output_dir, START.date())
    venue_df = feed.ticks(tick(7, minute(2)), tick(11, minute(20)))
    export_df = create_small_dataframe(spark, [], schemas.TEXT_TICK)
    reviews_df = create_small_dataframe(
        spark, [(1, "A", minute(1), True)], schemas.TICK_REVIEW
    )
    monkeypatch.undo()
    incremental.refresh_vwap(spark, feed.table, keyed_path)
    with monkeypatch.context() as patch:
        patch.delattr(StagingFolder, "rename")
        for expected_count in (1, 0):
            assert (
                corrections.repair_outages(
                    raw, venue_df, export_df, f"{output_dir}/vwap"
                )
                == expected_count
            )
            assert (
                corrections.retract_bad_prints(raw, reviews_df, audit_path, output_dir)
                == expected_count
            )
    assert collect_sorted_rows(
        read_table(spark, audit_path), "price", "bad_verdicts"
    ) == [(99, 1)]

    daily.rebuild_derived_tables(spark, feed.table, rebuilt_dir)
    for paths in zip(
        daily.derived_paths(output_dir), daily.derived_paths(rebuilt_dir), strict=True
    ):
        restated_rows, rebuilt_rows = (
            collect_sorted_rows(read_table(spark, path)) for path in paths
        )
        assert restated_rows == rebuilt_rows
    feed.load(12, time=NEXT_DAY)
    incremental.refresh_vwap(spark, feed.table, keyed_path)
    expected = collect_sorted_rows(daily_vwap(read_raw(spark, feed.table)))
    assert (
        collect_sorted_rows(incremental.read_vwap(spark, keyed_path).drop("action"))
        == expected
    )
    cli.main(
        ["versions", "--raw", feed.table, "--version", "2", "--out", f"{tmp_path}/was"],
        spark,
    )
    assert prices(spark.read.parquet(f"{tmp_path}/was")) == [10, 10, 11, 99]
