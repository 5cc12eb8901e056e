"""Test producing to and consuming from a topic, using a fake of Spark's Kafka connector.

The fake stores each topic as a line-delimited file and uses the connector's options and columns.
"""

from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.support import START, create_raw_df, collect_sorted_rows, make_tick_rows
from tickflow.operators.messages import encode_events
from tickflow.sources import bus
from tickflow.sources.loads import LoadTable
from tickflow.streaming import ingest


def make_fake_topic_source() -> type[DataSource]:
    class Consumer(SimpleDataSourceStreamReader):
        def __init__(self, log_path: Path, max_offsets_per_trigger: int):
            self.log = log_path
            self.limit = max_offsets_per_trigger

        def initialOffset(self) -> dict:
            return {"next": 0}

        def read(self, start: dict):
            end = {
                "next": min(
                    start["next"] + self.limit, self.log.read_bytes().count(b"\n")
                )
            }
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start: dict, end: dict):
            values = self.log.read_bytes().splitlines()
            return iter(
                [
                    (values[offset], 0, offset, START)
                    for offset in range(start["next"], end["next"])
                ]
            )

    class Producer(DataSourceWriter):
        def __init__(self, log_path: Path):
            self.log = log_path

        def write(self, rows) -> WriterCommitMessage:
            with self.log.open("a") as log_file:
                log_file.writelines(f"{row.value}\n" for row in rows)
            return WriterCommitMessage()

    class Topic(DataSource):
        def schema(self) -> str:
            return "value binary, partition int, offset long, timestamp timestamp"

        def log(self, option: str) -> Path:
            return Path(self.options["kafka.bootstrap.servers"], self.options[option])

        def simpleStreamReader(self, schema) -> Consumer:
            return Consumer(
                self.log("subscribe"), int(self.options["maxOffsetsPerTrigger"])
            )

        def writer(self, schema, overwrite: bool) -> Producer:
            return Producer(self.log("topic"))

    return Topic


def test_published_events_are_ingested_once_in_bounded_micro_batches(
    spark, tmp_path, monkeypatch
):
    spark.dataSource.register(connector := make_fake_topic_source())
    monkeypatch.setattr(bus, "CONNECTOR", connector.name())
    bootstrap_servers = str(tmp_path)
    raw = LoadTable(spark, f"{tmp_path}/raw")
    for prices in ([1, 2, 3], [4]):
        events_df = create_raw_df(spark, make_tick_rows(prices))
        bus.publish_to_topic(
            encode_events(events_df).coalesce(1), bootstrap_servers, "ticks"
        )
        messages_df = bus.stream_topic(
            spark, bootstrap_servers, "ticks", messages_per_batch=2
        )
        query = ingest.ingest(
            messages_df, raw.folder.path, f"{tmp_path}/checkpoint", "0 seconds"
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    ingested_rows = collect_sorted_rows(raw.read(), "bus_offset", "price", "batch_id")
    assert ingested_rows == [(0, 1, 0), (1, 2, 0), (2, 3, 1), (3, 4, 2)]
