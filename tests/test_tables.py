import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import expr

from tests.support import (
    START,
    at,
    create_raw_df,
    collect_sorted_rows,
    make_tick_rows,
    tick,
)
from tickflow import schemas
from tickflow.jobs.maintenance import compact_tables
from tickflow.jobs.rebuild import rebuild_partitioned, rebuild_vwap
from tickflow.sources import partitioned, upserts
from tickflow.sources.folders import RETENTION
from tickflow.sources.loads import LoadTable, SchemaMismatchError
from tickflow.sources.raw import append_ticks, import_raw, read_raw
from tickflow.sources.tables import create_small_dataframe
from tickflow.sources.upserts import UpsertTable


@pytest.fixture
def table(spark, tmp_path) -> LoadTable:
    return LoadTable(spark, str(tmp_path / "table"))


def numbers(spark, *values):
    return create_small_dataframe(spark, [(value,) for value in values], "n long")


def fill(table: LoadTable, load_count: int) -> list[tuple]:
    for i in range(load_count):
        table.append(numbers(table.spark, i, i, None))
    return collect_sorted_rows(table.read())


def test_failed_append_leaves_table_unchanged(spark, table):
    rows_before = fill(table, 1)
    failing_df = spark.range(8, numPartitions=8).select(
        expr("10 div (7 - id)").alias("n")
    )
    with pytest.raises(ArithmeticException, match="DIVIDE_BY_ZERO"):
        table.append(failing_df)
    assert collect_sorted_rows(table.read()) == rows_before
    assert [segment.name for segment in table.segments()] == ["load-0"]


def test_tagged_append_is_idempotent_after_compaction(spark, table):
    fill(table, 2)
    assert table.append(numbers(spark, 9), tag="a.1") == 1
    assert table.compact()
    assert table.append(numbers(spark, 9), tag="a.1") == 0
    assert table.append(numbers(spark, 9), tag="a.11") == 1
    assert table.read().filter("n = 9").count() == 2


@pytest.mark.parametrize(
    "schema, problem",
    [
        ("n string", "n is string"),
        ("n int", "n is int"),
        ("n long, m long", "m is not in the table"),
        ("N long", "n is missing"),
    ],
)
def test_schema_mismatch_rejects_entire_batch(spark, table, schema, problem):
    rows_before = fill(table, 1)
    with pytest.raises(SchemaMismatchError, match=problem):
        table.append(create_small_dataframe(spark, [], schema))
    assert collect_sorted_rows(table.read()) == rows_before


def test_column_order_does_not_matter(spark, table):
    table.append(create_small_dataframe(spark, [(1, "a")], "n long, s string"))
    table.append(create_small_dataframe(spark, [("b", 2)], "s string, n long"))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]


def test_schema_evolution_adds_columns_without_rewrite_and_rejects_type_changes(
    spark, table
):
    table.append(numbers(spark, 1))
    old_files = set(table.read().inputFiles())
    table.append(
        create_small_dataframe(spark, [(2, "x")], "n long, venue string"), evolve=True
    )
    table.append(numbers(spark, 3), evolve=True)
    assert old_files < set(table.read().inputFiles())
    with pytest.raises(SchemaMismatchError):
        table.append(
            create_small_dataframe(spark, [], "n long, venue long"), evolve=True
        )
    assert table.compact()
    assert collect_sorted_rows(table.read()) == [(1, None), (2, "x"), (3, None)]


def test_compaction_preserves_rows_and_is_idempotent(spark, table):
    rows_before = fill(table, 4)
    paths = {"numbers": table.folder.path}
    first_run, second_run = (compact_tables(spark, paths).first() for _ in range(2))
    assert first_run.rows_before == first_run.rows_after == 12
    assert (
        first_run.files_before
        > first_run.files_after
        == second_run.files_before
        == second_run.files_after
        == 1
    )
    assert collect_sorted_rows(table.read()) == rows_before


def test_compaction_merges_only_new_loads(table):
    fill(table, 2)
    table.compact()
    rows_before = fill(table, 2)
    table.compact()
    assert [segment.name for segment in table.live()] == ["merged-0-1", "merged-2-3"]
    assert collect_sorted_rows(table.read()) == rows_before
    assert collect_sorted_rows(table.history(), "last_load", "merged", "live")[:3] == [
        (0, False, False),
        (1, False, False),
        (1, True, True),
    ]


def test_interrupted_compaction_preserves_rows(spark, table):
    rows_before = fill(table, 3)
    # Simulate a killed job: staged files were fully written but never renamed.
    table.read().write.parquet(f"{table.folder.path}/_writing-killed")
    assert collect_sorted_rows(table.read()) == rows_before
    assert table.compact()
    assert collect_sorted_rows(table.read()) == rows_before


def test_dataframe_created_before_compaction_remains_readable(table):
    rows_before = fill(table, 3)
    snapshot_df = table.read()
    table.compact()
    assert collect_sorted_rows(snapshot_df) == rows_before


def test_segments_expire_only_when_superseded_and_past_retention(spark, table):
    fill(table, 2)
    table.append(numbers(spark, 5), tag="stream.0")
    table.compact()
    table.append(numbers(spark, 6))
    now = dt.datetime.now(dt.UTC)
    assert table.expired(now=now + RETENTION - dt.timedelta(minutes=1)) == []
    expired_paths = table.expired(now=now + RETENTION + dt.timedelta(minutes=1))
    assert [os.path.basename(path) for path in expired_paths] == ["load-0", "load-1"]
    assert all(os.path.isdir(path) for path in expired_paths)


def test_replace_supersedes_all_earlier_loads(spark, table):
    fill(table, 2)
    table.compact()
    table.replace(numbers(spark, 7))
    table.append(numbers(spark, 8))
    assert collect_sorted_rows(table.read()) == [(7,), (8,)]


def test_replace_deletes_only_segments_written_by_same_instance(spark, table):
    LoadTable(spark, table.folder.path).replace(numbers(spark, 0))
    for value in (1, 2, 3):
        table.replace(numbers(spark, value), discard_own=True)
    assert [segment.name for segment in table.segments()] == [
        "merged-0-0",
        "merged-0-3",
    ]
    assert collect_sorted_rows(table.read()) == [(3,)]


def test_append_rejects_path_traversal_in_tag(spark, table):
    with pytest.raises(ValueError, match="tag"):
        table.append(numbers(spark, 1), tag="../elsewhere")


def test_imported_raw_table_continues_batch_id_sequence(spark, tmp_path):
    create_raw_df(spark, make_tick_rows([1, 2], load=41)).write.parquet(
        str(tmp_path / "plain")
    )
    table = import_raw(spark, str(tmp_path / "plain"), str(tmp_path / "raw"))
    append_ticks(table, create_small_dataframe(spark, [tick(3)[:5]], schemas.TICK))
    actual_df = read_raw(spark, table.folder.path)
    assert collect_sorted_rows(actual_df, "batch_id", "price", "date")[-1] == (
        42,
        3,
        START.date(),
    )


def test_upsert_replaces_all_rows_for_matching_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "MAX_LIVE_LOADS", 3)
    table = UpsertTable(spark, str(tmp_path), ["key"])
    values_by_key: dict = {}
    initial_batch = {"a": [1, 1], "b": [2], None: [3]}
    for batch in [initial_batch, {"a": [4]}, {None: [5, 6]}, {"c": [7]}, {"a": [8]}]:
        rows = [(key, value) for key, values in batch.items() for value in values]
        table.upsert(create_small_dataframe(spark, rows, "key string, value long"))
        values_by_key |= batch
        expected = [
            (value, key) for key, values in values_by_key.items() for value in values
        ]
        assert collect_sorted_rows(table.read(), "value", "key") == sorted(expected)
    assert len(table.live()) == 2


def test_generic_compaction_of_upsert_table_does_not_restore_superseded_rows(
    spark, tmp_path
):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    for value in (1, 2):
        table.upsert(
            create_small_dataframe(spark, [("a", value)], "key string, value long")
        )
    compact_tables(spark, {"keyed": str(tmp_path)})
    assert len(table.live()) == 1
    assert collect_sorted_rows(table.read(), "key", "value") == [("a", 2)]


@pytest.fixture
def laid_out(spark, tmp_path) -> str:
    symbols = ["0700", "700", "A/B", "A-B", "Ö=1 ", "{a,b}", "A*"]
    rows = [
        tick(1, time, symbol)
        for symbol in symbols
        for time in (at("2025-03-03T23:59:59"), at("2025-03-04T00:00"), None)
    ]
    for _ in range(2):
        partitioned.write_partitioned(create_raw_df(spark, rows), str(tmp_path))
    return str(tmp_path)


def test_lookup_reads_only_matching_partition(spark, laid_out):
    matched_df = partitioned.lookup_ticks(spark, laid_out, dt.date(2025, 3, 4), "0700")
    assert collect_sorted_rows(matched_df, "symbol", "price") == [("0700", Decimal(1))]
    (input_file,) = matched_df.inputFiles()
    assert "/date=2025-03-04/symbol=0700/" in input_file


@pytest.mark.parametrize(
    "symbol, count", [("A/B", 3), ("Ö=1 ", 3), ("{a,b}", 3), ("A*", 3), ("A", 0)]
)
def test_lookup_matches_symbols_literally(spark, laid_out, symbol, count):
    matched_df = partitioned.lookup_ticks(spark, laid_out, symbol=symbol)
    assert collect_sorted_rows(matched_df, "symbol") == [(symbol,)] * count


def test_rebuild_rejects_output_path_overlapping_input(spark, tmp_path):
    raw_path = tmp_path / "raw"
    create_raw_df(spark, make_tick_rows([1])).write.parquet(str(raw_path))
    for output_path in (raw_path, tmp_path, raw_path / "vwap"):
        with pytest.raises(ValueError, match="overlaps"):
            rebuild_vwap(spark, str(raw_path), str(output_path))
    assert rebuild_vwap(spark, str(raw_path), str(tmp_path / "raw-vwap")) == 1


@pytest.mark.parametrize("job", [rebuild_vwap, rebuild_partitioned])
def test_rebuild_does_not_overwrite_non_table_paths(spark, tmp_path, job):
    raw_path = tmp_path / "raw"
    notes_path = tmp_path / "home" / "notes.txt"
    create_raw_df(spark, make_tick_rows([1])).write.parquet(str(raw_path))
    notes_path.parent.mkdir()
    notes_path.write_text("keep me")
    for output_path in (notes_path, notes_path.parent):
        with pytest.raises(FileExistsError):
            job(spark, str(raw_path), str(output_path))
    assert notes_path.read_text() == "keep me"
