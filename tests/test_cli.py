import pytest

from tests.support import collect_sorted_rows
from tickflow import cli
from tickflow.queries import inputs
from tickflow.sources import folders
from tickflow.sources.loads import LoadTable
from tickflow.sources.tables import read_table


@pytest.fixture
def run(spark, tmp_path, hostile_dir, monkeypatch):
    """Return a CLI runner that expands `@name` to a temp path and `<name` to an input table."""

    def run_command(command: str) -> int:
        # Simulate each command running in a separate process.
        monkeypatch.setattr(folders, "_RUN_SECRET", command)
        path_templates = {"@": f"{tmp_path}/{{}}", "<": f"{hostile_dir}/{{}}.parquet"}
        argv = [
            path_templates[arg[0]].format(arg[1:]) if arg[0] in path_templates else arg
            for arg in command.split()
        ]
        return cli.main(argv, spark)

    return run_command


def test_end_to_end_from_responses_to_daily_run(spark, run, tmp_path, capsys):
    drain_args = "--trigger drain --checkpoint"
    commands = [
        "publish --responses <quote_responses --messages @bus --errors @errors",
        f"ingest --source @bus --table @raw --quarantine @rejects {drain_args} @c1",
        "merge --archive <tick_messages --raw @raw",
        f"stream bars --source @bus --table @out/stock_prices_agg {drain_args} @c2",
        f"alerts spikes --raw @raw --table @alerts {drain_args} @c3",
        "daily --raw @raw --out @out --run-date 2025-04-05",
        f"signals --source <tick_messages --archive --vwap @out/vwap --table @signals {drain_args} @c4",
        "check --raw @raw --vwap @out/vwap --spikes @out/price_spikes",
        "refresh vwap --raw @raw --out @live-vwap",
        "history --table @raw --out @history",
        "compact @raw --retention-hours 0",
    ]
    assert [run(command) for command in commands] == [0] * len(commands)

    raw = LoadTable(spark, str(tmp_path / "raw"))
    assert (
        raw.read().count()
        == read_table(spark, str(tmp_path / "out/moving_avg")).count()
        > 0
    )
    history_df = spark.read.parquet(str(tmp_path / "history"))
    assert collect_sorted_rows(history_df.filter("live"), "merged") == [(True,)]
    assert capsys.readouterr().out.split() == [f"{raw.folder.path}/load-1"]


def test_rebuild_partitioned_lookup_and_load_text_commands(
    spark, run, tmp_path, hostile_dir
):
    assert run("rebuild partitioned --raw <stock_prices --out @by-day") == 0
    assert run("lookup --table @by-day --symbol 0482 --out @found") == 0
    assert run("load-text --export <text_ticks --out @typed --quarantine @refused") == 0
    lookup_count, parsed_count, quarantined_count = (
        read_table(spark, str(tmp_path / name)).count()
        for name in ("found", "typed", "refused")
    )
    assert (
        lookup_count == inputs.raw(spark, hostile_dir).filter("symbol = '0482'").count()
    )
    assert (
        parsed_count + quarantined_count
        == inputs.text_ticks(spark, hostile_dir).count()
    )


def test_query_command_prints_result(spark, hostile_dir, capsys):
    assert cli.main(["query", "most_volatile", "--data-dir", hostile_dir], spark) == 0
    assert "position" in capsys.readouterr().out


def test_failed_check_returns_nonzero_exit_code(run):
    assert run("check --raw <stock_prices --vwap @missing --spikes @missing") == 1


def test_partitioned_ingest_restatements_and_versions(spark, run, tmp_path):
    source_args = "--source <tick_messages --archive --trigger drain --checkpoint"
    commands = [
        f"ingest --partitioned --table @by-day {source_args} @c1",
        f"ingest --batch-bytes 1 --table @raw {source_args} @c2",
        f"stream bars --late-log @late --table @bars {source_args} @c3",
        "rebuild vwap --raw @by-day --out @rebuilt",
        "restate vwap --raw @raw --out @restated",
        "versions --raw @raw --at 2999-01-01 --out @newest",
    ]
    assert [run(command) for command in commands] == [0] * len(commands)
    rebuilt_df, restated_df, latest_df = (
        read_table(spark, str(tmp_path / name))
        for name in ("rebuilt", "restated", "newest")
    )
    assert collect_sorted_rows(rebuilt_df) == collect_sorted_rows(restated_df)
    late_log_df = LoadTable(spark, str(tmp_path / "late")).read()
    assert late_log_df.groupBy().sum("ticks").first()[0] == latest_df.count() > 0
