"""Jobs that publish landed quote responses as tick messages."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators.messages import encode_events
from tickflow.operators.quotes import parse_responses, quote_errors, select_valid_events
from tickflow.plans.scratch import cached
from tickflow.sources.bus import publish_to_folder
from tickflow.sources.loads import LoadTable
from tickflow.sources.responses import read_responses

log = logging.getLogger(__name__)


class PublishResult(NamedTuple):
    messages: int
    skipped: int


def publish_parsed(
    parsed: DataFrame, message_path: str, error_path: str, tag: str | None = None
) -> PublishResult:
    """Publish valid parsed responses and write the rest to the error table without failing the batch."""
    with cached(parsed):
        message_count = publish_to_folder(
            encode_events(select_valid_events(parsed)), message_path, tag
        )
        skipped_count = LoadTable(parsed.sparkSession, error_path).append(
            quote_errors(parsed), tag=tag
        )
    log.info(
        "published %d messages, skipped %d responses", message_count, skipped_count
    )
    return PublishResult(message_count, skipped_count)


def publish_quotes(
    spark: SparkSession,
    response_path: str,
    message_path: str,
    error_path: str,
    tag: str | None = None,
) -> PublishResult:
    """Publish a table of responses. Repeated calls with the same `tag` are idempotent."""
    parsed = parse_responses(read_responses(spark, response_path))
    return publish_parsed(parsed, message_path, error_path, tag)
