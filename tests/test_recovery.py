"""Test merging archived or quarantined messages into the raw table. All messages are synthetic."""

import pytest
from pyspark.sql.functions import col, when

from tests.support import create_raw_df, collect_sorted_rows, make_tick_rows
from tests.test_streaming import StreamHarness
from tickflow.jobs.backfill import merge_replayed_messages
from tickflow.sources import bus, partitioned
from tickflow.sources.raw import read_raw
from tickflow.streaming import ingest
from tickflow.streaming.runner import AVAILABLE_NOW_TRIGGER


@pytest.mark.parametrize("layout", ["plain", "copied", "streamed"])
def test_merge_rejects_table_with_incompatible_layout(spark, tmp_path, layout):
    harness = StreamHarness(spark, tmp_path)
    archive_path = f"{tmp_path}/archive"
    harness.send(1)
    if layout == "plain":
        create_raw_df(spark, make_tick_rows([1])).write.parquet(harness.table)
    elif layout == "copied":
        partitioned.write_partitioned(
            create_raw_df(spark, make_tick_rows([1])), harness.table
        )
    else:
        harness.drain(ingest.ingest_partitioned)
    harness.send(2)
    bus.read_folder(spark, f"{harness.inbox}/1.json").write.parquet(archive_path)
    with pytest.raises(FileExistsError, match="another layout"):
        merge_replayed_messages(spark, archive_path, harness.table)
    assert collect_sorted_rows(read_raw(spark, harness.table), "price") == [(1,)]


@pytest.mark.parametrize("by_date", [False, True])
def test_replay_recovers_incorrectly_quarantined_messages(
    spark, tmp_path, monkeypatch, by_date
):
    harness = StreamHarness(spark, tmp_path)
    quarantine_path = f"{tmp_path}/rejected"
    original_parse = ingest.parse_messages
    overly_strict_reason = when(col("price") > 1, "malformed").otherwise(col("reason"))
    harness.send(0, 1, 2, 2, 3)
    with monkeypatch.context() as patch:
        patch.setattr(
            ingest,
            "parse_messages",
            lambda df: original_parse(df).withColumn("reason", overly_strict_reason),
        )
        harness.drain(
            ingest.ingest, quarantine_path=None if by_date else quarantine_path
        )
        if by_date:
            sink_args = (
                quarantine_path,
                f"{quarantine_path}-checkpoint",
                AVAILABLE_NOW_TRIGGER,
            )
            ingest.quarantine_partitioned(
                harness.messages(), *sink_args
            ).awaitTermination()
    assert [
        merge_replayed_messages(spark, quarantine_path, harness.table) for _ in range(2)
    ] == [2, 0]
    assert collect_sorted_rows(read_raw(spark, harness.table), "price") == [
        (1,),
        (2,),
        (3,),
    ]
