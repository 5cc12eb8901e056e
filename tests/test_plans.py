"""Test the physical plan properties that the jobs rely on to scale."""

import os
import re
import tempfile
import time
from contextvars import Context
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import create_raw_df, collect_sorted_rows, make_tick_rows
from tickflow.models import anomalies
from tickflow.operators import (
    averages,
    clipping,
    dashboard,
    messages,
    quotes,
    spikes,
    vwap,
)
from tickflow.plans import lookups, scratch
from tickflow.plans.cuts import MIN_ROWS_SETTING
from tickflow.plans.pairs import compute_pairwise_sums
from tickflow.queries import inputs, prices, storage
from tickflow.sources.folders import Folder


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count(node_name: str, df) -> int:
    return len(re.findall(rf"- {node_name} ", get_physical_plan(df)))


@pytest.mark.parametrize(
    "operator",
    [averages.moving_averages, spikes.detect_spikes, dashboard.rolling_metrics],
)
def test_rolling_metrics_shuffle_once_sort_once_and_prune_columns(
    spark, any_slicing, sample_dir, operator
):
    result_df = operator(inputs.raw(spark, sample_dir))
    assert [count(node, result_df) for node in ("Exchange", "Sort", "Window")] == [
        1,
        1,
        1,
    ]
    plan = get_physical_plan(result_df)
    assert (
        "ReadSchema: struct<symbol:string,price:decimal(18,4),timestamp:timestamp>"
        in plan
    )
    assert "Python" not in plan


def test_partition_count_respects_min_rows_setting(spark, sample_dir):
    spark.conf.set(MIN_ROWS_SETTING, "10000")
    try:
        result_df = averages.moving_averages(inputs.raw(spark, sample_dir))
    finally:
        spark.conf.unset(MIN_ROWS_SETTING)
    assert result_df.select(spark_partition_id()).distinct().count() == 3


def test_vwap_uses_partial_aggregation_and_single_shuffle(spark, sample_dir):
    result_df = vwap.daily_vwap(inputs.raw(spark, sample_dir))
    assert count("Exchange", result_df) == 1
    assert "partial_sum" in get_physical_plan(result_df)


def test_filters_are_pushed_down_to_scan(spark, sample_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        assert "LessThanOrEqual(batch_id" in get_physical_plan(
            storage.ticks_as_of(spark, sample_dir)
        )
        comparison_df = prices.vwap_date_comparison(spark, sample_dir)
        assert "GreaterThanOrEqual(timestamp" in get_physical_plan(comparison_df)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_filters_do_not_reparse_payloads(spark, sample_dir):
    ticks_df = messages.parse_valid_ticks(inputs.messages(spark, sample_dir))
    assert get_physical_plan(ticks_df).count("from_json") == 1
    events_df = quotes.select_valid_events(
        quotes.parse_responses(inputs.responses(spark, sample_dir))
    )
    assert get_physical_plan(events_df).count("from_json") == 2


@pytest.mark.parametrize(
    "limit, join", [(10_000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_within_row_limit(
    spark, sample_dir, monkeypatch, limit, join
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", limit)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        result_df = prices.price_vs_vwap(spark, sample_dir)
        assert join in get_physical_plan(result_df)
        assert result_df.count() == inputs.raw(spark, sample_dir).count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_scratch_scope_deletes_only_its_own_data(spark):
    unscoped_df = scratch.materialize(spark.range(3), "outside")
    with scratch.scratch_scope(spark):
        scoped_file = scratch.materialize(spark.range(3), "inside").inputFiles()[0]
        assert os.path.exists(urlparse(scoped_file).path)
    assert not os.path.exists(urlparse(scoped_file).path)
    assert unscoped_df.count() == 3


def test_checkpointed_steps_delete_intermediate_results(spark):
    input_df = scratch.materialize(spark.range(3), "given")
    tracked_files = []

    def double_ids(step_df):
        doubled_df = scratch.materialize(step_df.selectExpr("2 * id AS id"), "helper")
        tracked_files.extend(df.inputFiles()[0] for df in (step_df, doubled_df))
        return doubled_df

    result_df = scratch.apply_checkpointed_steps(
        input_df, [("first", double_ids), ("second", double_ids)]
    )
    assert sorted(row.id for row in result_df.collect()) == [0, 4, 8]
    assert [os.path.exists(urlparse(file).path) for file in tracked_files] == [
        True,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize("store", [scratch.materialize, lookups.lookup_table])
def test_materialization_cleans_up_shuffle_files(spark, store):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files() -> set[Path]:
        folders = (Path(folder) for folder in disk_manager.localDirsString())
        return {path for folder in folders for path in folder.glob("*/shuffle_*")}

    files_before = list_shuffle_files()
    materialized_df = store(spark.range(1000).repartition(3, "id"), "rows")
    # Shuffle files are deleted asynchronously.
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - files_before
    assert spark.conf.get(scratch.SHUFFLE_CLEANUP_SETTING, None) is None
    assert materialized_df.count() == 1000


def test_unscoped_scratch_data_is_marked_for_deletion_on_exit(spark):
    first_path, second_path = (
        Context().run(scratch.scratch_path, spark, "rows") for _ in range(2)
    )
    assert os.path.dirname(first_path) == os.path.dirname(second_path)
    folder = Folder(spark, os.path.dirname(first_path))
    assert folder._store.cancelDeleteOnExit(folder._entry())
    folder._store.deleteOnExit(folder._entry())


def test_market_snapshot_pushes_down_timestamp_filter(spark, sample_dir):
    plan = get_physical_plan(dashboard.market_snapshot(inputs.raw(spark, sample_dir)))
    assert re.search(r"PushedFilters: \[[^]]*GreaterThanOrEqual\(timestamp", plan)


def test_anomaly_scores_sort_ticks_only_once(spark, sample_dir):
    assert (
        count("Window", anomalies.compute_anomaly_scores(inputs.raw(spark, sample_dir)))
        == 0
    )


def test_clipping_scans_ticks_once_and_evaluates_one_python_udf(spark, monkeypatch):
    materialized = {}

    def materialize_spy(df, name):
        return materialized.setdefault(name, scratch.materialize(df, name))

    monkeypatch.setattr(clipping, "materialize", materialize_spy)
    ticks_df = create_raw_df(
        spark,
        make_tick_rows([10, 11] * 10, "calm")
        + make_tick_rows([10] * 19 + [99], "spiky"),
    )
    daily_df = clipping.clipped_daily_price(ticks_df)
    assert collect_sorted_rows(
        daily_df, "symbol", "kept_count", "rounds", "clean_mean"
    ) == [
        ("calm", 20, 0, 10.5),
        ("spiky", 19, 1, 10),
    ]
    (price_levels_df,) = materialized.values()
    assert price_levels_df.count() == 4 and set(daily_df.inputFiles()) == set(
        price_levels_df.inputFiles()
    )
    unexecuted_df = clipping.clipped_daily_price(ticks_df)
    assert [
        count(node, unexecuted_df) for node in ("FileScan", "ArrowEvalPython", "Union")
    ] == [1, 1, 0]


def test_pairwise_sums_pack_tiles_into_partitions_and_skip_unused_moments(spark):
    values_df = spark.range(400).selectExpr(
        "string(id % 40) symbol", "id div 40 slot", "1D value"
    )
    sparse_df = spark.range(1).selectExpr("'rare' symbol", "0L slot", "1D value")
    sums_df = compute_pairwise_sums(
        values_df.union(sparse_df),
        block_size=4,
        chunk_size=2,
        min_shared=2,
        moments=False,
    )
    assert sums_df.columns == ["a", "b", "shared", "products"]
    assert re.search(
        r"hashpartitioning\(first_block.*, 4\)", get_physical_plan(sums_df)
    )
    assert "squares" not in get_physical_plan(
        sums_df
    ) and "LeftSemi" in get_physical_plan(sums_df)


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    """Build a minimal SparkSession stub for resolving the scratch directory."""
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster(monkeypatch, tmp_path):
    def resolve_scratch_path(master: str, conf: dict) -> str:
        return Context().run(
            scratch.scratch_path, make_stub_session(master, conf), "rows"
        )

    monkeypatch.setattr(
        scratch, "_application_folder", lambda spark, folder: folder.rstrip("/")
    )
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    shared_dir_conf = {"spark.checkpoint.dir": "hdfs://shared/"}
    assert resolve_scratch_path("yarn", shared_dir_conf).startswith(
        "hdfs://shared/rows-"
    )
    assert resolve_scratch_path("local[2]", {}).startswith(str(tmp_path))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_scratch_path("yarn", {})
