"""Test partitioned ingest, micro-batch limits and late ticks with simulated messages and crashes."""

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    at,
    minute,
    create_raw_df,
    collect_sorted_rows,
    make_tick_rows,
    tick,
)
from tests.test_streaming import StreamHarness, crash_after_write
from tickflow import cli, schemas
from tickflow.jobs.chain import quotes_to_vwap
from tickflow.jobs.rebuild import rebuild_partitioned
from tickflow.jobs.restate import refresh_partitioned
from tickflow.operators.messages import parse_valid_ticks
from tickflow.sources import bus, partitioned
from tickflow.sources.folders import Folder
from tickflow.sources.loads import LoadTable
from tickflow.sources.raw import read_raw, stream_raw
from tickflow.sources.tables import read_table, create_small_dataframe
from tickflow.streaming import alerts, bars, ingest
from tickflow.streaming.late_ticks import LateTickLog
from tickflow.streaming.runner import AVAILABLE_NOW_TRIGGER, run_streams


@pytest.fixture
def feed(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


def prices(feed: StreamHarness) -> list[int]:
    """Return the stored prices, asserting that a plain Parquet read gives the same result."""
    rows = collect_sorted_rows(read_raw(feed.spark, feed.table), "price")
    assert rows == collect_sorted_rows(feed.spark.read.parquet(feed.table), "price")
    return [price for (price,) in rows]


def truncate_log(log_dir: str, batch_id: int) -> None:
    """Delete a micro-batch's log entry to simulate a crash just before it was written."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        Path(log_dir, name).unlink(missing_ok=True)


@pytest.mark.parametrize("reached_the_table", [False, True])
def test_partitioned_ingest_is_exactly_once_across_a_crash(
    feed, monkeypatch, reached_the_table
):
    monkeypatch.setattr(Folder, "qualified", lambda folder: "s3a://bucket/raw")
    feed.send(1, 1, 0)
    feed.drain(ingest.ingest_partitioned)
    feed.send(2)
    feed.send(3, time="2025-03-04T10:00:00")
    feed.drain(ingest.ingest_partitioned)
    truncate_log(f"{feed.checkpoint}/commits", 1)
    if not reached_the_table:
        truncate_log(f"{feed.table}/_spark_metadata", 1)
    assert prices(feed) == ([1, 1, 2, 3] if reached_the_table else [1, 1])

    feed.send(4)
    for _ in range(2):
        feed.drain(ingest.ingest_partitioned)
        assert prices(feed) == [1, 1, 2, 3, 4]
    batch_ids = [
        batch_id
        for _, batch_id in collect_sorted_rows(
            read_raw(feed.spark, feed.table), "price", "batch_id"
        )
    ]
    assert batch_ids[0] == batch_ids[1] < batch_ids[2] == batch_ids[3] < batch_ids[4]


@pytest.mark.parametrize("reached_the_table", [False, True])
def test_each_message_is_stored_or_quarantined_once_across_a_crash(
    feed, reached_the_table
):
    quarantine_path = f"{feed.table}-rejected"
    path_args = [
        "--source",
        str(feed.inbox),
        "--table",
        feed.table,
        "--checkpoint",
        feed.checkpoint,
    ]
    command = [
        "ingest",
        "--partitioned",
        *path_args,
        "--quarantine",
        quarantine_path,
        "--trigger",
        "drain",
    ]
    feed.send(1, 0, 0)
    cli.main(command, feed.spark)
    feed.send(2)
    feed.send(3, time="never")
    cli.main(command, feed.spark)
    truncate_log(f"{feed.checkpoint}/quarantine/commits", 1)
    if not reached_the_table:
        truncate_log(f"{quarantine_path}/_spark_metadata", 1)

    feed.send(4, "5")
    cli.main(command, feed.spark)
    assert prices(feed) == [1, 2, 4]
    quarantined = collect_sorted_rows(
        read_table(feed.spark, quarantine_path, schemas.QUARANTINED), "reason", "value"
    )
    assert [(reason, json.loads(value)["price"]) for reason, value in quarantined] == [
        ("bad_price", 0),
        ("bad_price", 0),
        ("bad_timestamp", 3),
        ("wrong_type", "5"),
    ]


def test_stream_failure_stops_concurrent_stream(spark, feed, tmp_path):
    feed.send(1)
    failing_df = feed.messages().filter("assert_true(value IS NULL) IS NULL")
    with pytest.raises(StreamingQueryException):
        run_streams(
            lambda: ingest.ingest_partitioned(
                feed.messages(), feed.table, feed.checkpoint
            ),
            lambda: ingest.quarantine_partitioned(
                failing_df, f"{tmp_path}/q", f"{tmp_path}/q-cp"
            ),
        )
    assert not spark.streams.active


def test_edge_case_symbols_are_stored_and_lookup_prunes_partitions(
    spark, feed, tmp_path
):
    symbols = [
        "0700",
        "700",
        "a/b=c%41 ",
        "Ö",
        "é" * 300,
        "nul\0",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    events = (
        {"symbol": symbol, "price": 1, "timestamp": f"{date}T23:59:59"}
        for symbol in symbols
        for date in ("1969-12-31", "2025-03-03")
    )
    (feed.inbox / "all.json").write_text("\n".join(map(json.dumps, events)))
    feed.drain(ingest.ingest_partitioned)
    copy_path = f"{tmp_path}/copy"
    day = dt.date(2025, 3, 3)
    rebuild_partitioned(spark, feed.table, copy_path)
    for table in (feed.table, copy_path):
        assert collect_sorted_rows(read_raw(spark, table), "symbol") == sorted(
            (s,) for s in symbols * 2
        )
        for file in Path(table, "date=1969-12-31").rglob("*.parquet"):
            file.write_text("damaged on purpose for the test")
        assert partitioned.lookup_ticks(spark, table, day).count() == len(symbols)
        for symbol in symbols:
            result = partitioned.lookup_ticks(spark, table, day, symbol)
            assert collect_sorted_rows(result, "symbol") == [(symbol,)]


def test_micro_batch_writes_one_file_per_partition(feed):
    for price in range(1, 9):
        feed.send(price)
    feed.drain(ingest.ingest_partitioned)
    assert len(read_raw(feed.spark, feed.table).inputFiles()) == 1


def test_alerts_and_compacted_copy_update_incrementally_from_streamed_table(
    spark, feed, tmp_path
):
    copy_path = tmp_path / "copy"
    alerts_path = f"{tmp_path}/alerts"
    files_per_refresh = []
    for batch_prices, day in (([0], 3), ([10, 10], 3), ([10], 4), ([20], 4)):
        feed.send(*batch_prices, time=f"2025-03-0{day}T10:00:00")
        feed.drain(ingest.ingest_partitioned)
        raw_stream = stream_raw(spark, feed.table)
        alerts.stream_spike_alerts(
            raw_stream, alerts_path, f"{alerts_path}-cp", AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
        refresh_partitioned(spark, feed.table, str(copy_path))
        files_per_refresh.append(set(copy_path.glob("date=2025-03-03/*/*.parquet")))
    assert collect_sorted_rows(
        LoadTable(spark, alerts_path).read(), "symbol", "price"
    ) == [("A", 20)]
    assert collect_sorted_rows(read_raw(spark, str(copy_path))) == collect_sorted_rows(
        read_raw(spark, feed.table)
    )
    assert (
        files_per_refresh[1] == files_per_refresh[3]
        and len(list(copy_path.rglob("*.parquet"))) == 2
    )


def test_rejects_target_table_if_sink_would_lose_rows(spark, feed, tmp_path):
    feed.send(1)
    feed.drain(ingest.ingest_partitioned)
    with pytest.raises(FileExistsError):
        partitioned.write_partitioned(
            create_raw_df(spark, make_tick_rows([2])), feed.table
        )
    feed.checkpoint += "-new"
    with pytest.raises(ValueError, match="not written from the checkpoint"):
        feed.drain(ingest.ingest_partitioned)
    assert prices(feed) == [1]
    feed.table = f"{tmp_path}/batch-copy"
    partitioned.write_partitioned(create_raw_df(spark, make_tick_rows([2])), feed.table)
    with pytest.raises(FileExistsError):
        feed.drain(ingest.ingest_partitioned)


@pytest.mark.parametrize("job", [ingest.ingest, ingest.ingest_partitioned])
def test_backlog_is_fully_ingested_in_bounded_micro_batches(spark, feed, job):
    for price in range(1, 6):
        feed.send(price, price)
    max_bytes = 2 * (feed.inbox / "0.json").stat().st_size
    messages = bus.stream_folder(spark, str(feed.inbox), bytes_per_batch=max_bytes)
    job(messages, feed.table, feed.checkpoint, AVAILABLE_NOW_TRIGGER).awaitTermination()
    raw_df = read_raw(spark, feed.table)
    assert collect_sorted_rows(raw_df, "price") == sorted(
        [(price,) for price in range(1, 6)] * 2
    )
    assert [
        count for _, count in collect_sorted_rows(raw_df.groupBy("batch_id").count())
    ] == [4, 4, 2]


def test_response_backlog_is_published_in_bounded_micro_batches(spark, tmp_path):
    landing_dir = f"{tmp_path}/landed"
    work_dir = f"{tmp_path}/work"
    for price in (1, 2, 6):
        body = json.dumps(
            {"Global Quote": {"05. price": str(price), "06. volume": "1"}}
        )
        response_df = create_small_dataframe(
            spark, [("A", at("2025-03-03T10:00"), body)], schemas.QUOTE_RESPONSE
        )
        response_df.coalesce(1).write.mode("append").parquet(landing_dir)
    quotes_to_vwap(spark, landing_dir, work_dir, bytes_per_batch=1)
    assert len(LoadTable(spark, f"{work_dir}/messages").segments()) == 3
    assert collect_sorted_rows(
        read_table(spark, f"{work_dir}/vwap"), "vwap", "trade_count"
    ) == [(3, 3)]


@pytest.mark.parametrize(
    ("job", "commits", "new_limit", "steps"),
    [
        (alerts.stream_spike_alerts, 2, 1, 4),
        (alerts.stream_spike_alerts, 5, 1, 3),
        (alerts.stream_crossovers, 3, None, 3),
    ],
)
def test_alerts_process_backlog_without_splitting_loads_across_a_crash(
    spark, tmp_path, monkeypatch, job, commits, new_limit, steps
):
    load_ids = [
        load_id
        for load_id, size in enumerate((3, 3, 9, 2, 4), start=-2)
        for _ in range(size)
    ]
    rows = [
        tick(10 + n % 8, minute(n), load=load_id) for n, load_id in enumerate(load_ids)
    ]
    create_raw_df(spark, rows).write.parquet(f"{tmp_path}/raw")

    def run_alerts(name: str, limit: int | None) -> LoadTable:
        stream = stream_raw(spark, f"{tmp_path}/raw")
        path = f"{tmp_path}/{name}"
        job(stream, path, f"{path}-cp", AVAILABLE_NOW_TRIGGER, limit).awaitTermination()
        return LoadTable(spark, path)

    expected = collect_sorted_rows(run_alerts("whole", None).read())
    crash_after_write(monkeypatch, commits)
    with pytest.raises(StreamingQueryException):
        run_alerts("stepped", 6)
    recovered_table = run_alerts("stepped", new_limit)
    assert (
        collect_sorted_rows(recovered_table.read()) == expected != []
        and len(recovered_table.segments()) == steps
    )


def test_stream_bars_rejects_checkpoint_from_other_interval_or_job(feed, tmp_path):
    feed.send(1)
    feed.drain(ingest.ingest)
    ticks = parse_valid_ticks(feed.messages())
    table = f"{tmp_path}/bars"
    bars_checkpoint = f"{tmp_path}/own"
    bars.stream_bars(
        ticks, table, bars_checkpoint, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    for checkpoint, minutes in ((bars_checkpoint, 15), (feed.checkpoint, 5)):
        with pytest.raises(ValueError, match="not a checkpoint of such"):
            bars.stream_bars(
                ticks, table, checkpoint, AVAILABLE_NOW_TRIGGER, minutes=minutes
            )


def test_kafka_message_limit_sets_max_offsets_per_trigger(spark):
    assert (
        bus.build_kafka_options(spark, "broker:1", "ticks", 500)["maxOffsetsPerTrigger"]
        == "500"
    )
    assert "maxOffsetsPerTrigger" not in bus.build_kafka_options(
        spark, "broker:1", "ticks"
    )


@pytest.mark.parametrize("minutes", [5, 11])
def test_stream_bars_aggregates_pre_epoch_ticks(spark, feed, minutes):
    for time in (
        "1901-01-01T00:03",
        "1969-12-31T23:59",
        "1970-01-01T00:00",
        "9999-12-31T23:00",
    ):
        feed.send(1, time=f"{time}:00")
    ticks = parse_valid_ticks(feed.messages())
    query = bars.stream_bars(
        ticks, feed.table, feed.checkpoint, AVAILABLE_NOW_TRIGGER, minutes=minutes
    )
    query.awaitTermination()
    batch_bars_df = bars.window_bars(
        parse_valid_ticks(bus.read_folder(spark, str(feed.inbox))), minutes
    )
    assert feed.stored() == collect_sorted_rows(batch_bars_df)[:3]


def test_dropped_ticks_are_reported_per_micro_batch_across_restarts(
    spark, feed, tmp_path
):
    batches = [
        ["10:00", "10:30"],
        ["10:01", "10:01", "10:04", "10:19", "10:20"],
        ["10:21"],
    ]
    for event_times in batches:
        for event_time in event_times:
            feed.send(1, time=f"2025-03-03T{event_time}:00")
        with LateTickLog(spark, f"{tmp_path}/late") as late_log:
            feed.drain(
                lambda messages, *args: late_log.stream_bars(
                    parse_valid_ticks(messages), *args
                )
            )
    watermark = at("2025-03-03T10:20")
    assert collect_sorted_rows(late_log.read()) == [
        (0, 2, 0, 0, None),
        (1, 0, 0, 0, watermark),
        (2, 5, 4, 2, watermark),
        (3, 1, 0, 0, watermark),
    ]
