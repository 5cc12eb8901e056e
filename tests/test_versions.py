"""Tests for raw table versioning and concurrent jobs. All races are simulated deterministically."""

import datetime as dt
import shutil
from itertools import combinations_with_replacement

import pytest

from tests.support import START, minute, create_raw_df, collect_sorted_rows, tick
from tickflow.jobs.maintenance import compact_tables
from tickflow.operators.corrections import TICK_KEY
from tickflow.queries import inputs, storage
from tickflow.sources import folders, loads
from tickflow.sources.loads import LoadTable, CommitConflictError
from tickflow.sources.raw import append_ticks, import_rows
from tickflow.sources.versions import RawVersions, VersionNotFoundError, retract


@pytest.fixture
def raw(spark, tmp_path) -> LoadTable:
    return LoadTable(spark, inputs.raw_path(str(tmp_path)))


def ticks(spark, prices):
    """Create one tick per price, using the price as its minute offset."""
    return create_raw_df(spark, [tick(price, minute(price)) for price in prices])


def load(raw: LoadTable, *prices) -> int:
    return append_ticks(LoadTable(raw.spark, raw.folder.path), ticks(raw.spark, prices))


def retract_prices(raw: LoadTable, *prices, **kwargs) -> int:
    return retract(raw, ticks(raw.spark, prices).select(*TICK_KEY), TICK_KEY, **kwargs)


def collect_prices(df) -> list[int]:
    return [price for (price,) in collect_sorted_rows(df, "price")]


def inject_concurrent_job(monkeypatch, concurrent_job) -> None:
    """Run `concurrent_job` once, between the next write and its commit."""
    original_write = loads.write_counted

    def write_then_run_job(*args):
        monkeypatch.setattr(loads, "write_counted", original_write)
        row_count = original_write(*args)
        concurrent_job()
        return row_count

    monkeypatch.setattr(loads, "write_counted", write_then_run_job)


def test_versions_are_unchanged_after_expired_files_are_removed(spark, raw, tmp_path):
    load(raw, 1, 2, 2)
    load(raw, 3, 4)
    assert retract_prices(raw, 2) == 2
    assert retract_prices(raw, 2) == 0
    assert retract_prices(raw, 1, 4) == 2
    load(raw, 2, 5)
    raw.pack(raw.live(), always=True)
    expected_prices = [[1, 2, 2], [1, 2, 2, 3, 4], [1, 3, 4], [3], [2, 3, 5], [2, 3, 5]]
    history = collect_sorted_rows(RawVersions(spark, raw.folder.path).history())
    assert [
        row[1] for row in history
    ] == "write append retract retract append compact".split()

    for segment_count in (6, 1):
        table = RawVersions(spark, raw.folder.path)
        assert len(raw.segments()) == segment_count
        assert [
            collect_prices(table.read(version)) for version in range(6)
        ] == expected_prices
        assert collect_prices(table.read()) == expected_prices[-1]
        assert collect_sorted_rows(table.history()) == history
        assert (
            collect_prices(storage.ticks_as_of(spark, str(tmp_path), version=1))
            == expected_prices[1]
        )
        raw.remove_expired(now=dt.datetime.now(dt.UTC) + dt.timedelta(days=8))
    assert [table.version_at(row[2]) for row in history] == list(range(6))


def test_change_feed_is_unchanged_after_expired_files_are_removed(spark, raw):
    imported_rows = [
        tick(price, minute(price), load=batch_id)
        for batch_id, price in [(-3, 1), (4, 2), (9, 2)]
    ]
    import_rows(create_raw_df(spark, imported_rows), raw.folder.path)
    load(raw, 3, 4)
    retract_prices(raw, 2, 4)
    load(raw, 2)
    raw.pack(raw.live(), START, always=True)
    commits = [
        ("insert", [1, 2, 2]),
        ("insert", [3, 4]),
        ("retract", [2, 2, 4]),
        ("insert", [2]),
    ]
    change_feed = [
        (version, change, price)
        for version, (change, prices) in enumerate(commits)
        for price in prices
    ]

    for segment_count in (5, 1):
        table = RawVersions(spark, raw.folder.path)
        columns = ("version", "change", "price")
        assert len(raw.segments()) == segment_count
        assert collect_sorted_rows(table.changes(), *columns) == change_feed
        for after, through in combinations_with_replacement(range(5), 2):
            expected = [row for row in change_feed if after < row[0] <= through]
            assert (
                collect_sorted_rows(table.changes(after, through), *columns) == expected
            )
        raw.remove_expired()
    with pytest.raises(ValueError, match="comes before"):
        table.changes(2, 1)
    with pytest.raises(VersionNotFoundError):
        table.changes(0, 5)
    raw.replace(ticks(spark, [7]))
    with pytest.raises(VersionNotFoundError, match="replaced whole"):
        RawVersions(spark, raw.folder.path).changes()


def test_versions_remain_readable_after_external_cleanup(spark, raw, monkeypatch):
    load(raw, 1, 2)
    load(raw, 3)
    retract_prices(raw, 1, 3, now=START)
    table_before = RawVersions(spark, raw.folder.path)
    history = collect_sorted_rows(table_before.history())
    marker = table_before.mark(1)
    monkeypatch.setattr(folders, "_RUN_SECRET", "that of a later run")
    (report,) = compact_tables(spark, {"raw": raw.folder.path}).collect()
    assert (len(report.expired_folders), report.removed_folders) == (2, [])
    for folder in report.expired_folders:
        shutil.rmtree(folder)
    table = RawVersions(spark, raw.folder.path)
    assert [collect_prices(table.read(version)) for version in range(3)] == [
        [1, 2],
        [1, 2, 3],
        [2],
    ]
    assert (collect_sorted_rows(table.history()), table.mark(1)) == (history, marker)


def test_missing_version_raises_version_not_found(spark, raw):
    for version_count in (0, 1):
        table = RawVersions(spark, raw.folder.path)
        for version in (-1, version_count):
            with pytest.raises(VersionNotFoundError):
                table.read(version)
        with pytest.raises(VersionNotFoundError):
            table.version_at(START)
        load(raw, 1)


def test_changes_since_requires_marker_from_same_table(spark, raw, tmp_path):
    other_table = LoadTable(spark, str(tmp_path / "other"))
    for table in (raw, other_table):
        load(table, 1, 2)
    marker, other_marker = (
        RawVersions(spark, table.folder.path).mark() for table in (raw, other_table)
    )
    load(raw, 3)
    retract_prices(raw, 1)
    raw.pack(raw.live(), START, always=True)
    table = RawVersions(spark, raw.folder.path)
    assert collect_prices(table.changes_since(marker)) == [1, 3]
    assert table.changes_since(table.mark()).isEmpty()
    assert table.changes_since(other_marker) is table.changes_since(None) is None
    raw.remove_expired()
    assert collect_prices(
        RawVersions(spark, raw.folder.path).changes_since(marker)
    ) == [1, 3]
    raw.replace(ticks(spark, [9]))
    assert RawVersions(spark, raw.folder.path).changes_since(table.mark()) is None


@pytest.mark.parametrize(
    "rewrite, left", [("retract", [1, 3, 4]), ("compact", [1, 2, 3, 4])]
)
def test_rewrite_preserves_concurrent_append(spark, raw, monkeypatch, rewrite, left):
    load(raw, 1, 2)
    load(raw, 3)
    inject_concurrent_job(monkeypatch, lambda: load(raw, 4))
    assert retract_prices(raw, 2) if rewrite == "retract" else raw.compact()
    table = RawVersions(spark, raw.folder.path)
    assert collect_prices(raw.read()) == collect_prices(table.read()) == left
    assert collect_sorted_rows(table.history(), "version", "operation")[2:] == [
        (2, "append"),
        (3, rewrite),
    ]
    assert collect_prices(table.read(2)) == [1, 2, 3, 4]


def test_conflicting_rewrite_fails_without_side_effects(raw, monkeypatch):
    load(raw, 1, 2)
    load(raw, 3)
    inject_concurrent_job(monkeypatch, lambda: retract_prices(raw, 2))
    with pytest.raises(CommitConflictError):
        raw.compact()
    inject_concurrent_job(monkeypatch, lambda: raw.pack(raw.live(), always=True))
    with pytest.raises(CommitConflictError):
        retract_prices(raw, 3)
    assert collect_prices(raw.read()) == [1, 3]
    assert len(raw.folder.names("_retractions/*")) == 1 and not raw.folder.names(
        "_writing*"
    )


def test_append_uses_next_batch_id_after_concurrent_commit(raw, monkeypatch):
    load(raw, 1)
    inject_concurrent_job(monkeypatch, lambda: (load(raw, 2), raw.compact()))
    load(raw, 3)
    assert collect_sorted_rows(raw.read(), "price", "batch_id") == [
        (1, 0),
        (2, 1),
        (3, 2),
    ]
