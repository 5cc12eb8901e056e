"""The command line: one subcommand per job. A failed quality check exits with status 1."""

import argparse
import datetime as dt
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickflow import schemas
from tickflow.jobs import (
    backfill,
    chain,
    corrections,
    daily,
    incremental,
    maintenance,
    publish,
    quality,
    rebuild,
    restate,
)
from tickflow.operators.messages import parse_valid_ticks
from tickflow.plans.scratch import materialize, scratch_scope
from tickflow.queries import MODULES
from tickflow.session import build_session
from tickflow.sources import bus, partitioned
from tickflow.sources.editions import Editions
from tickflow.sources.folders import RETENTION
from tickflow.sources.loads import LoadTable
from tickflow.sources.raw import stream_raw
from tickflow.sources.streamed_versions import resolve_raw_versions
from tickflow.sources.tables import (
    get_snapshot_history,
    read_table,
    require_disjoint_paths,
)
from tickflow.streaming import alerts, bars, ingest, live
from tickflow.streaming.late_ticks import LateTickLog
from tickflow.streaming.runner import (
    DEFAULT_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    run_streams,
)

log = logging.getLogger(__name__)

REBUILDS = {
    "vwap": rebuild.rebuild_vwap,
    "moving-averages": rebuild.rebuild_moving_averages,
    "spikes": rebuild.rebuild_spikes,
    "bars": rebuild.rebuild_bars,
    "sketches": rebuild.rebuild_sketches,
    "partitioned": rebuild.rebuild_partitioned,
}
REFRESHES = {
    "vwap": incremental.refresh_vwap,
    "moving-averages": incremental.refresh_moving_averages,
}
RESTATEMENTS = {
    "vwap": restate.restate_vwap,
    "daily-tables": daily.restate_derived_tables,
    "partitioned": restate.refresh_partitioned,
}
TICK_STREAMS = {
    "bars": bars.stream_bars,
    "latest-prices": live.stream_latest_prices,
    "daily-vwap": live.stream_daily_vwap,
}
ALERT_STREAMS = {
    "spikes": alerts.stream_spike_alerts,
    "crossovers": alerts.stream_crossovers,
}
BATCH_LIMITS = (
    ("bytes", "folder", bus.MAX_BYTES_PER_BATCH),
    ("messages", "topic", bus.MAX_MESSAGES_PER_BATCH),
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of `tickflow.queries`, keyed by name."""
    modules = (importlib.import_module(f"tickflow.queries.{name}") for name in MODULES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _moment(text: str) -> dt.datetime:
    timestamp = dt.datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=dt.UTC)


def _read_message_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.servers:
        return bus.stream_topic(spark, args.servers, args.source, args.batch_messages)
    read_stream = bus.stream_archive if args.archive else bus.stream_folder
    return read_stream(spark, args.source, bytes_per_batch=args.batch_bytes)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(truncate=False)


def _cmd_ingest_partitioned(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.compact_every:
        raise ValueError(
            "a table that is laid out by date is compacted by `compact` or `daily`"
        )
    sinks = [(ingest.ingest_partitioned, args.table, args.checkpoint)]
    if args.quarantine:
        require_disjoint_paths(spark, args.table, args.quarantine)
        quarantine_checkpoint = f"{args.checkpoint}/quarantine"
        sinks.append(
            (ingest.quarantine_partitioned, args.quarantine, quarantine_checkpoint)
        )
    messages_df = _read_message_stream(spark, args)
    run_streams(
        *(partial(job, messages_df, *paths, args.trigger) for job, *paths in sinks)
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.partitioned:
        _cmd_ingest_partitioned(spark, args)
        return
    sink_args = (args.table, args.checkpoint, args.trigger)
    if not args.distinct:
        query = ingest.ingest(
            _read_message_stream(spark, args),
            *sink_args,
            args.quarantine,
            args.compact_every,
        )
    elif args.quarantine:
        raise ValueError("ingest that stores resent ticks once keeps no quarantine")
    else:
        query = ingest.ingest_distinct(
            _read_message_stream(spark, args), *sink_args, args.compact_every
        )
    query.awaitTermination()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    stream_args = (
        parse_valid_ticks(_read_message_stream(spark, args)),
        args.table,
        args.checkpoint,
        args.trigger,
    )
    if not args.late_log:
        TICK_STREAMS[args.job](*stream_args).awaitTermination()
    elif args.job != "bars":
        raise ValueError("only bars drop late ticks")
    else:
        with LateTickLog(spark, args.late_log) as late_log:
            late_log.stream_bars(*stream_args).awaitTermination()


def _signals(spark: SparkSession, args: argparse.Namespace) -> None:
    ticks_df = parse_valid_ticks(_read_message_stream(spark, args))
    vwap_df = read_table(spark, args.vwap, schemas.VWAP)
    query = live.stream_vwap_signals(
        ticks_df, vwap_df, args.table, args.checkpoint, args.trigger
    )
    query.awaitTermination()


def _alerts(spark: SparkSession, args: argparse.Namespace) -> None:
    stream_args = stream_raw(spark, args.raw), args.table, args.checkpoint, args.trigger
    ALERT_STREAMS[args.job](*stream_args, args.step_ticks).awaitTermination()


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    venue_df = read_table(spark, args.venue, schemas.VENUE_TICK)
    export_df = read_table(spark, args.export, schemas.TEXT_TICK)
    corrections.repair_outages(
        LoadTable(spark, args.raw), venue_df, export_df, args.vwap
    )


def _retract(spark: SparkSession, args: argparse.Namespace) -> None:
    reviews_df = read_table(spark, args.reviews, schemas.TICK_REVIEW)
    corrections.retract_bad_prints(
        LoadTable(spark, args.raw), reviews_df, args.audit, args.out
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    retention = dt.timedelta(hours=args.retention_hours)
    report_df = maintenance.compact_tables(
        spark, {path: path for path in args.tables}, retention
    )
    expired_folders = [
        folder for row in report_df.collect() for folder in row.expired_folders
    ]
    for folder in expired_folders + maintenance.expire_editions(
        spark, args.tables, retention
    ):
        print(folder)


def _verify(spark: SparkSession, args: argparse.Namespace) -> None:
    drift_df = materialize(
        daily.detect_derived_drift(spark, args.raw, args.tables), "drift"
    )
    _write_or_show(drift_df, args)
    if drift_count := drift_df.count():
        raise quality.QualityCheckFailed(
            f"{drift_count} days of the derived tables differ"
        )


def _versions(spark: SparkSession, args: argparse.Namespace) -> None:
    table = resolve_raw_versions(spark, args.raw)
    version = table.version_at(args.at) if args.at else args.version
    _write_or_show(table.history() if version is None else table.read(version), args)


def _changes(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(
        resolve_raw_versions(spark, args.raw).changes(args.after, args.through), args
    )


def _editions(spark: SparkSession, args: argparse.Namespace) -> None:
    path, as_of = args.table, args.at
    _write_or_show(
        (
            read_table(spark, path, at=as_of)
            if as_of
            else get_snapshot_history(spark, path)
        ),
        args,
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickflow", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit's, or local"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, summary: str, *path_options: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=summary, description=summary)
        sub.set_defaults(run=handler)
        for option in path_options:
            sub.add_argument(f"--{option}", required=True, metavar="PATH")
        return sub

    def add_stream_command(
        name: str, handler: Callable, summary: str, *path_options: str
    ) -> argparse.ArgumentParser:
        sub = add_command(name, handler, summary, *path_options, "table", "checkpoint")
        sub.add_argument(
            "--trigger",
            default=DEFAULT_TRIGGER,
            help=f"micro-batch interval, or '{AVAILABLE_NOW_TRIGGER}' to stop when done (%(default)s)",
        )
        if "source" in path_options:
            source_group = sub.add_mutually_exclusive_group()
            source_group.add_argument(
                "--archive", action="store_true", help="source is Parquet, not text"
            )
            source_group.add_argument(
                "--servers", help="Kafka servers; source is then a topic"
            )
            for unit, source, default_limit in BATCH_LIMITS:
                help_text = f"the most {unit} of a {source} in a micro-batch; 0 for all (%(default)s)"
                sub.add_argument(
                    f"--batch-{unit}",
                    type=int,
                    default=default_limit,
                    metavar="N",
                    help=help_text,
                )
        return sub

    sub = add_command(
        "daily",
        lambda spark, args: daily.daily_refresh(
            spark, args.raw, args.out, args.run_date, args.now, audit=args.audit
        ),
        "rebuild the derived tables, compact, check and summarise",
        "raw",
        "out",
    )
    sub.add_argument(
        "--run-date", type=dt.date.fromisoformat, default=daily.utc_today()
    )
    sub.add_argument(
        "--now", type=_moment, help="the time that retention goes by (the clock's)"
    )
    sub.add_argument(
        "--audit", action="store_true", help="verify each table before publishing it"
    )

    summary = "list the days on which the derived tables differ from the raw one, and fail if any"
    add_command("verify", _verify, summary, "raw", "tables").add_argument(
        "--out", metavar="PATH"
    )

    add_command(
        "rebuild",
        lambda spark, args: REBUILDS[args.job](spark, args.raw, args.out),
        "replace one derived table from the whole raw table",
        "raw",
        "out",
    ).add_argument("job", choices=REBUILDS)

    sub = add_command(
        "refresh",
        lambda spark, args: REFRESHES[args.job](
            spark, args.raw, args.out, args.through
        ),
        "update one derived table from new loads only",
        "raw",
        "out",
    )
    sub.add_argument("job", choices=REFRESHES)
    sub.add_argument(
        "--through", type=_moment, help="leave out loads committed after this time"
    )

    add_command(
        "restate",
        lambda spark, args: RESTATEMENTS[args.job](spark, args.raw, args.out),
        "bring rebuilt tables up to date, computing only the days that have changed",
        "raw",
        "out",
    ).add_argument("job", choices=RESTATEMENTS)

    add_command(
        "serve",
        lambda spark, args: Editions(spark, args.table).serve_as(args.name),
        "give a rebuilt table a name in Spark's catalog, which follows its rebuilds",
        "table",
    ).add_argument("name")

    sub = add_command(
        "editions", _editions, "list a rebuilt table's editions, or read one", "table"
    )
    sub.add_argument("--at", type=_moment, help="read the edition of this time")
    sub.add_argument("--out", metavar="PATH")

    add_command(
        "restore",
        lambda spark, args: Editions(spark, args.table).restore(args.edition),
        "undo rebuilds by publishing an earlier edition of a table again",
        "table",
    ).add_argument("edition", type=int)

    sub = add_command(
        "changes", _changes, "list the raw rows that came or went, by version", "raw"
    )
    sub.add_argument(
        "--after", type=int, help="the version to start from (the empty table)"
    )
    sub.add_argument("--through", type=int, help="the version to end at (the newest)")
    sub.add_argument("--out", metavar="PATH")

    sub = add_command(
        "versions", _versions, "list the raw table's versions, or read one", "raw"
    )
    version_group = sub.add_mutually_exclusive_group()
    version_group.add_argument("--version", type=int, help="read this version")
    version_group.add_argument(
        "--at", type=_moment, help="read the version of this time"
    )
    sub.add_argument("--out", metavar="PATH")

    add_command(
        "check",
        lambda spark, args: quality.require_quality(
            spark, args.raw, args.vwap, args.spikes
        ),
        "fail unless the raw, VWAP and spike tables have rows",
        "raw",
        "vwap",
        "spikes",
    )

    sub = add_command(
        "compact", _compact, "compact tables and print their expired folders"
    )
    sub.add_argument("tables", nargs="+", metavar="PATH")
    sub.add_argument(
        "--retention-hours", type=float, default=RETENTION / dt.timedelta(hours=1)
    )

    add_command(
        "history",
        lambda spark, args: _write_or_show(
            LoadTable(spark, args.table).history(), args
        ),
        "list the loads and compactions of a table",
        "table",
    ).add_argument("--out", metavar="PATH")

    add_command(
        "publish",
        lambda spark, args: publish.publish_quotes(
            spark, args.responses, args.messages, args.errors, args.tag
        ),
        "turn landed quote responses into JSON messages",
        "responses",
        "messages",
        "errors",
    ).add_argument(
        "--tag", help="a name for this delivery, so that a retry publishes nothing"
    )

    add_command(
        "chain",
        lambda spark, args: chain.quotes_to_vwap(spark, args.responses, args.out),
        "take new quote responses all the way to the VWAP table",
        "responses",
        "out",
    )

    add_command(
        "merge",
        lambda spark, args: backfill.merge_replayed_messages(
            spark, args.archive, args.raw
        ),
        "insert the captured messages that the raw table lacks",
        "archive",
        "raw",
    )

    add_command(
        "load-text",
        lambda spark, args: backfill.load_text_ticks(
            spark, args.export, args.out, args.quarantine
        ),
        "convert a text export to typed ticks",
        "export",
        "out",
        "quarantine",
    )

    summary = "fill silent five-minute windows from a second feed or an export"
    add_command("repair", _repair, summary, "raw", "venue", "export", "vwap")
    summary = "move ticks that were judged bad to an audit table, and rebuild"
    add_command("retract", _retract, summary, "raw", "reviews", "audit", "out")

    sub = add_command(
        "lookup",
        lambda spark, args: _write_or_show(
            partitioned.lookup_ticks(spark, args.table, args.date, args.symbol), args
        ),
        "read one date, one symbol or both from the partitioned table",
        "table",
    )
    sub.add_argument("--date", type=dt.date.fromisoformat)
    sub.add_argument("--symbol")
    sub.add_argument("--out", metavar="PATH")

    sub = add_stream_command(
        "ingest", _ingest, "stream messages into the raw table", "source"
    )
    sub.add_argument(
        "--compact-every",
        type=int,
        metavar="LOADS",
        help="compact the table, and remove this run's expired folders, after so many loads",
    )
    sub.add_argument("--quarantine", metavar="PATH", help="keep invalid messages here")
    mode_group = sub.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--partitioned",
        action="store_true",
        help="lay the table out by date and symbol",
    )
    mode_group.add_argument(
        "--distinct", action="store_true", help="store a resent tick only once"
    )

    sub = add_stream_command(
        "stream", _stream, "keep a table current from the messages", "source"
    )
    sub.add_argument("job", choices=TICK_STREAMS)
    sub.add_argument(
        "--late-log", metavar="PATH", help="for bars: count the dropped ticks here"
    )

    add_stream_command(
        "signals",
        _signals,
        "label messages against the last stored VWAP",
        "source",
        "vwap",
    )

    sub = add_stream_command(
        "alerts", _alerts, "raise alerts as loads reach the raw table", "raw"
    )
    sub.add_argument("job", choices=ALERT_STREAMS)
    help_text = (
        "the most ticks, in whole loads, to commit at a time; 0 for all (%(default)s)"
    )
    sub.add_argument(
        "--step-ticks",
        type=int,
        default=alerts.MAX_TICKS_PER_STEP,
        metavar="N",
        help=help_text,
    )

    queries = discover_queries()
    sub = add_command(
        "query",
        lambda spark, args: _write_or_show(
            queries[args.name](spark, args.data_dir), args
        ),
        "run a named query on a folder of input tables",
        "data-dir",
    )
    sub.add_argument(
        "name", choices=sorted(queries), metavar="name", help="%(choices)s"
    )
    sub.add_argument(
        "--out", metavar="PATH", help="write to this new folder, not the screen"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickflow").setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in args.conf)
    spark = spark or build_session(master=args.master, settings=settings)
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except quality.QualityCheckFailed as exc:
        log.error("%s", exc)
        return 1
    return 0
