"""Test streaming jobs across micro-batches, restarts and crashes, using synthetic messages."""

import json
import time
from functools import partial
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests.support import (
    START,
    assert_matches_sql,
    at,
    create_raw_df,
    collect_sorted_rows,
    tick,
)
from tickflow import schemas
from tickflow.functions.exact import decimals_as_doubles
from tickflow.jobs.backfill import insert_missing_ticks, merge_replayed_messages
from tickflow.jobs.chain import quotes_to_vwap
from tickflow.jobs.publish import publish_quotes
from tickflow.operators.audit import reconcile
from tickflow.operators.messages import parse_valid_ticks
from tickflow.queries import inputs, streams_sql
from tickflow.sources import bus, totals
from tickflow.sources.loads import LoadTable
from tickflow.sources.raw import DateIndex, read_raw, stream_raw
from tickflow.sources.tables import read_table, create_small_dataframe
from tickflow.sources.upserts import VERSION_COLUMN, UpsertTable
from tickflow.streaming import alerts, bars, ingest, live
from tickflow.streaming.replay import replay
from tickflow.streaming.runner import AVAILABLE_NOW_TRIGGER


class StreamHarness:
    """Run streaming jobs against a source directory, a sink table and a checkpoint."""

    def __init__(self, spark, base_dir):
        self.spark, self.inbox = spark, base_dir / "inbox"
        self.table = str(base_dir / "table")
        self.checkpoint = str(base_dir / "checkpoint")
        self.inbox.mkdir()

    def send(self, *prices, time="2025-03-03T10:00:00"):
        events = (
            {"symbol": "A", "price": p, "volume": 1, "timestamp": time} for p in prices
        )
        filename = f"{len(list(self.inbox.iterdir()))}.json"
        (self.inbox / filename).write_text("\n".join(map(json.dumps, events)))

    def messages(self):
        return bus.stream_folder(self.spark, str(self.inbox))

    def drain(self, job, **options):
        query = job(
            self.messages(),
            self.table,
            self.checkpoint,
            AVAILABLE_NOW_TRIGGER,
            **options,
        )
        query.awaitTermination()

    def stored(self, *columns):
        return collect_sorted_rows(LoadTable(self.spark, self.table).read(), *columns)


@pytest.fixture
def feed(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


def adapt_tick_job(job):
    return lambda messages_df, *args: job(parse_valid_ticks(messages_df), *args)


def crash_after_write(monkeypatch, commit_count: int = 1):
    """Fail once, just after `commit_count` table commits and before Spark records the batch."""
    original_commit, results = LoadTable._commit, []

    def failing_commit(*args, **kwargs):
        results.append(original_commit(*args, **kwargs))
        if len(results) == commit_count:
            raise OSError("made-up crash")
        return results[-1]

    monkeypatch.setattr(LoadTable, "_commit", failing_commit)
    return pytest.raises(StreamingQueryException, match="made-up crash")


def test_ingest_resumes_from_checkpoint_with_sequential_batch_ids(feed):
    feed.send(1, 1, 0)
    feed.drain(ingest.ingest)
    feed.send(2)
    feed.drain(ingest.ingest)
    feed.drain(ingest.ingest)
    assert feed.stored("batch_id", "price") == [(0, 1), (0, 1), (1, 2)]


@pytest.mark.parametrize("commits", [1, 2])
def test_batch_replay_is_idempotent(spark, feed, tmp_path, monkeypatch, commits):
    quarantine_path = str(tmp_path / "quarantine")
    feed.send(1, 2, "3")
    with crash_after_write(monkeypatch, commits):
        feed.drain(ingest.ingest, quarantine_path=quarantine_path)
    feed.send(4)
    feed.drain(ingest.ingest, quarantine_path=quarantine_path)
    assert feed.stored("price") == [(1,), (2,), (4,)]
    assert collect_sorted_rows(LoadTable(spark, quarantine_path).read(), "reason") == [
        ("wrong_type",)
    ]


def test_reconciliation_counts_missing_and_duplicate_messages(spark):
    def create_offsets_df(*offsets):
        return create_small_dataframe(
            spark, [(0, offset) for offset in offsets], schemas.BUS_POSITION
        )

    report_df = reconcile(
        create_offsets_df(1, 2, 3, 4, 5),
        create_offsets_df(1, 2, 2, 3),
        create_offsets_df(3, 4),
    )
    assert collect_sorted_rows(report_df) == [(0, 5, 4, 2, 1, 2)]


def test_new_checkpoint_is_not_treated_as_replay(feed):
    feed.send(1)
    feed.drain(ingest.ingest)
    feed.checkpoint += "-new"
    feed.drain(ingest.ingest)
    assert feed.stored("batch_id", "price") == [(0, 1), (1, 1)]


def test_ingest_with_processing_time_trigger(feed):
    query = ingest.ingest(
        feed.messages(), feed.table, feed.checkpoint, "100 milliseconds"
    )
    try:
        feed.send(1)
        time.sleep(0.5)
        query.processAllAvailable()
    finally:
        query.stop()
    assert feed.stored("price") == [(1,)]


def test_distinct_ingest_deduplicates_across_restarts_and_compaction(spark, feed):
    for prices in ([1, 1, 2], [2, 3], [1, 3], [1.0, 4]):
        feed.send(*prices)
        feed.drain(ingest.ingest_distinct)
        LoadTable(spark, feed.table).compact()
    assert feed.stored("price") == [(1,), (2,), (3,), (4,)]


def test_bars_are_emitted_once_and_drop_ticks_behind_watermark(feed):
    batches = [
        ["10:00", "10:04", "10:05"],
        ["10:02", "10:30"],
        ["10:01", "10:22"],
        ["11:00"],
    ]
    finalized_bars = [{}, {"10:00": 3, "10:05": 1}, {}, {"10:20": 1, "10:30": 1}]
    expected = []
    for event_times, new_bars in zip(batches, finalized_bars, strict=True):
        for event_time in event_times:
            feed.send(1, time=f"2025-03-03T{event_time}:00")
        feed.drain(adapt_tick_job(bars.stream_bars))
        expected += [
            (at(f"2025-03-03T{start}"), count) for start, count in new_bars.items()
        ]
        assert feed.stored("window_start", "trade_count") == expected


@pytest.mark.parametrize("wanted, expected", [(None, 11), (3, 3)])
def test_state_partitions_default_to_the_session_setting(
    spark, tmp_path, wanted, expected
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "11")
    feed = StreamHarness(session, tmp_path)
    feed.send(1)
    feed.drain(
        adapt_tick_job(partial(live.stream_latest_prices, state_partitions=wanted))
    )
    assert (
        len(list((tmp_path / "checkpoint" / "state" / "0").glob("[0-9]*"))) == expected
    )
    assert session.conf.get("spark.sql.shuffle.partitions") == "11"


def test_live_vwap_does_not_double_count_replayed_batch(spark, feed, monkeypatch):
    job = adapt_tick_job(live.stream_daily_vwap)
    feed.send(1, 2)
    with crash_after_write(monkeypatch):
        feed.drain(job)
    feed.send(6)
    feed.drain(job)
    assert collect_sorted_rows(
        live.read_live_vwap(spark, feed.table), "vwap", "trade_count"
    ) == [(3, 3)]


def test_live_vwap_is_stateless_and_does_not_rewrite_past_days(
    spark, feed, monkeypatch, tmp_path
):
    monkeypatch.setattr(totals, "LOADS_PER_FOLD", 2)
    monkeypatch.setattr(totals, "SEALED_BYTES", 0)
    for price, day in ((1, 3), (2, 3), (5, 4), (7, 4), (6, 3)):
        feed.send(price, time=f"2025-03-0{day}T10:00:00")
        feed.drain(adapt_tick_job(live.stream_daily_vwap))
    table = LoadTable(spark, feed.table)
    segment_dates = [
        collect_sorted_rows(table.read_segments([segment]), "date")
        for segment in table.live()
    ]
    assert [[date.day for (date,) in dates] for dates in segment_dates] == [
        [3],
        [4],
        [3],
    ]
    vwap_df = live.read_live_vwap(spark, feed.table)
    assert collect_sorted_rows(vwap_df, "vwap", "trade_count") == [(3, 3), (6, 2)]
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_insert_missing_ticks_reads_only_segments_with_matching_dates(spark, tmp_path):
    raw = LoadTable(spark, str(tmp_path))
    index = DateIndex(raw)
    daily_ticks = [tick(1, at(f"2025-03-0{day}T10:00")) for day in (3, 4, 5)]
    assert [
        insert_missing_ticks(raw, create_raw_df(spark, [row]), index=index)
        for row in daily_ticks
    ] == [1, 1, 1]
    for file in (tmp_path / "load-0").glob("*.parquet"):
        file.write_text("damaged on purpose for the test")
    assert (
        insert_missing_ticks(raw, create_raw_df(spark, daily_ticks[1:]), index=index)
        == 0
    )


def test_ingest_supports_periodic_compaction(spark, feed):
    for price in (1, 2, 3):
        feed.send(price)
        feed.drain(partial(ingest.ingest, compact_every=2))
    assert [segment.merged for segment in LoadTable(spark, feed.table).live()] == [
        True,
        False,
    ]
    assert feed.stored("price") == [(1,), (2,), (3,)]


def read_latest_prices(spark, path: str):
    return UpsertTable(spark, path, live.LATEST_KEYS).read().drop(VERSION_COLUMN)


@pytest.mark.parametrize(
    "job, read, sql",
    [
        (
            live.stream_latest_prices,
            read_latest_prices,
            streams_sql.STREAM_LATEST_PRICES,
        ),
        (live.stream_daily_vwap, live.read_live_vwap, streams_sql.STREAM_DAILY_VWAP),
    ],
    ids=["latest prices", "daily vwap"],
)
def test_live_tables_do_not_depend_on_batching(
    spark, hostile_dir, tmp_path, job, read, sql
):
    messages_df = inputs.messages(spark, hostile_dir)
    batches = [
        messages_df.filter(col("bus_offset").between(i, i + 299)) for i in (600, 0, 300)
    ]
    replay(adapt_tick_job(job), batches, str(tmp_path))
    actual_df = read(spark, str(tmp_path / "table"))
    assert_matches_sql(decimals_as_doubles(actual_df), sql, hostile_dir)


ALERT_JOBS = pytest.mark.parametrize(
    "job, sql",
    [
        (alerts.stream_spike_alerts, streams_sql.STREAM_SPIKE_ALERTS),
        (alerts.stream_crossovers, streams_sql.STREAM_CROSSOVERS),
    ],
    ids=["spikes", "crossovers"],
)


def split_by_load(raw_df, num_splits: int) -> list:
    load_ids = [
        load_id
        for (load_id,) in collect_sorted_rows(raw_df.select("batch_id").distinct())
    ]
    # The second batch is a single load, so state for most symbols must carry over across it.
    start_ids = sorted(
        {
            *load_ids[:: len(load_ids) // num_splits],
            load_ids[len(load_ids) // num_splits + 1],
        }
    )
    bounds = pairwise([*start_ids, load_ids[-1] + 1])
    return [
        raw_df.filter(col("batch_id").between(start, end - 1)) for start, end in bounds
    ]


@ALERT_JOBS
def test_alerts_do_not_depend_on_batching(
    spark, any_slicing, hostile_dir, tmp_path, job, sql
):
    batches = split_by_load(inputs.raw(spark, hostile_dir), 3)
    assert_matches_sql(
        replay(job, batches, str(tmp_path)).drop("delivery"), sql, hostile_dir
    )


@ALERT_JOBS
def test_alerts_recover_from_crash_before_history_is_persisted(
    spark, hostile_dir, tmp_path, monkeypatch, job, sql
):
    raw = LoadTable(spark, str(tmp_path / "raw"))
    alerts_path = str(tmp_path / "alerts")

    def run_available_now():
        stream_df = stream_raw(spark, raw.folder.path)
        job(
            stream_df, alerts_path, str(tmp_path / "checkpoint"), AVAILABLE_NOW_TRIGGER
        ).awaitTermination()

    first_df, second_df, *remaining_batches = split_by_load(
        inputs.raw(spark, hostile_dir), 2
    )
    raw.append(first_df)
    raw.append(second_df)
    run_available_now()
    for batch_df in remaining_batches:
        raw.append(batch_df)
    raw.compact()
    with crash_after_write(monkeypatch):
        run_available_now()
    run_available_now()
    assert_matches_sql(LoadTable(spark, alerts_path).read(), sql, hostile_dir)


def test_merge_replayed_messages_is_idempotent(spark, tmp_path):
    table = LoadTable(spark, str(tmp_path / "raw"))
    table.append(create_raw_df(spark, [tick(1, change=None)] * 2))
    event_template = (
        '{"symbol": "A", "price": %d, "volume": 1, "timestamp": "2025-03-03T10:00:00"}'
    )
    rows = [(0, i, START, event_template % price) for i, price in enumerate([1, 2, 2])]
    archive_path = str(tmp_path / "bus")
    raw_path = table.folder.path
    create_small_dataframe(spark, rows, schemas.MESSAGE).write.parquet(archive_path)
    assert [
        merge_replayed_messages(spark, archive_path, raw_path) for _ in range(2)
    ] == [1, 0]
    assert collect_sorted_rows(read_raw(spark, raw_path), "batch_id", "price") == [
        (0, 1),
        (0, 1),
        (1, 2),
    ]


def append_quote_responses(spark, responses_dir, *bodies):
    rows = [("A", START, body) for body in bodies]
    create_small_dataframe(spark, rows, schemas.QUOTE_RESPONSE).write.mode(
        "append"
    ).parquet(str(responses_dir))


def quote(price: int) -> str:
    return json.dumps({"Global Quote": {"05. price": price, "06. volume": 1}})


def test_publishing_sends_nothing_without_events_or_on_a_retry(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("responses", "messages", "errors")]
    append_quote_responses(spark, paths[0], "<html>")
    assert publish_quotes(spark, *paths) == (0, 1)
    assert not LoadTable(spark, paths[1]).segments()
    append_quote_responses(spark, paths[0], quote(5))
    assert [publish_quotes(spark, *paths, tag="monday") for _ in range(2)] == [
        (1, 1),
        (0, 0),
    ]
    assert bus.read_folder(spark, paths[1]).count() == 1


def test_quotes_to_vwap_processes_each_response_exactly_once(spark, tmp_path):
    responses_dir = tmp_path / "responses"
    work_dir = str(tmp_path / "work")
    for bodies in (["<html>"], [quote(1), "{}"], [quote(3)], []):
        append_quote_responses(spark, responses_dir, *bodies)
        quotes_to_vwap(spark, str(responses_dir), work_dir)
    assert collect_sorted_rows(
        read_table(spark, f"{work_dir}/vwap"), "vwap", "trade_count"
    ) == [(2, 2)]
    assert collect_sorted_rows(
        LoadTable(spark, f"{work_dir}/quote_errors").read(), "reason"
    ) == [("bad_response",)]
