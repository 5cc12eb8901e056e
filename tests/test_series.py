"""Sliced windows must match a single unsliced window per group, regardless of data skew."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, last, lead, lit, spark_partition_id, when

from tests.support import collect_sorted_rows
from tickflow.plans import cuts
from tickflow.plans.cuts import MIN_ROWS_SETTING, SLICE_COLUMN
from tickflow.plans.scratch import materialize
from tickflow.plans.series import FrameExtent, Series, max_aggregate, latest, total
from tickflow.sources.tables import create_small_dataframe

SCHEMA = "key string, time long, value long"

maybe = st.none() | st.integers(0, 6)
ROWS_STRATEGY = st.lists(
    st.tuples(st.sampled_from(["a", "a", "a", "b", "", "é", None]), maybe, maybe),
    max_size=60,
)
spark_hypothesis_settings = settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


def skewed(shape: str, row_count: int) -> list[tuple]:
    """Generate rows where a third share a key, a key and time, a null time, or all values."""
    rng = random.Random(row_count)
    make_hot_row = {
        "key": lambda: ("hot", rng.randrange(10**6), rng.randrange(100)),
        "instant": lambda: ("hot", 500_000, rng.randrange(10**6)),
        "no time": lambda: ("hot", None, rng.randrange(100)),
        "copies": lambda: ("hot", 500_000, 7),
    }[shape]
    keys = ["hot", *(f"k{i}" for i in range(40))]
    rows = [make_hot_row() for _ in range(row_count // 3)]
    rows += [
        (rng.choice(keys), rng.randrange(10**6), rng.randrange(100)) for _ in rows * 2
    ]
    rng.shuffle(rows)
    return rows


def reference_window():
    return Window.partitionBy("key").orderBy("time", "value")


def build_window_columns(window) -> dict:
    return {
        "recent": F.sum("value").over(window.rowsBetween(-3, 0)),
        "before": lag("time", 3).over(window),
        "after": lead("value", 2).over(window),
    }


def assert_window_frames_match(df) -> Series:
    series = Series.of(df, ["key"], ["time", "value"], behind=3, ahead=2)
    expected_df = df.withColumns(build_window_columns(reference_window()))
    actual_df = series.annotate(**build_window_columns(series.window))
    assert collect_sorted_rows(actual_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )
    return series


def assert_running_aggregates_match(df, extent: FrameExtent) -> None:
    start = Window.unboundedPreceding
    if extent is FrameExtent.TIES:
        order_by = ["time"]
        window = reference_window().orderBy("time").rangeBetween(start, 0)
    else:
        order_by = ["time", "value"]
        window = reference_window().rowsBetween(
            start, -1 if extent is FrameExtent.PRECEDING else 0
        )
    even_value = when(col("value") % 2 == 0, col("value"))
    aggregates = {"sum": total("value"), "top": max_aggregate("value")}
    expected_columns = {
        "sum": F.sum("value").over(window),
        "top": F.max("value").over(window),
    }
    if extent is not FrameExtent.TIES:
        aggregates["last"], expected_columns["last"] = latest(even_value), last(
            even_value, True
        ).over(window)
    series = Series.of(df, ["key"], order_by, behind=1)
    actual_df = series.owned(series.running(extent, **aggregates))
    assert collect_sorted_rows(
        actual_df, *df.columns, *aggregates
    ) == collect_sorted_rows(df.withColumns(expected_columns))


@spark_hypothesis_settings
@given(rows=ROWS_STRATEGY)
def test_window_frames_match_reference_window(spark, sliced, rows):
    assert_window_frames_match(create_small_dataframe(spark, rows, SCHEMA))


@spark_hypothesis_settings
@given(rows=ROWS_STRATEGY, extent=st.sampled_from(FrameExtent))
def test_running_aggregates_match_reference_window(spark, sliced, rows, extent):
    assert_running_aggregates_match(create_small_dataframe(spark, rows, SCHEMA), extent)


@pytest.mark.parametrize("shape", ["key", "instant", "no time", "copies"])
def test_skewed_input_is_evenly_partitioned_and_matches_reference(spark, sliced, shape):
    df = materialize(
        create_small_dataframe(spark, skewed(shape, 30_000), SCHEMA), "skewed"
    )
    series = assert_window_frames_match(df)
    partition_counts_df = series.rows.groupBy(spark_partition_id()).count()
    partition_sizes = [count for _, count in collect_sorted_rows(partition_counts_df)]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.4 * 30_000 / 8
    for extent in FrameExtent:
        assert_running_aggregates_match(df, extent)


def test_results_match_reference_with_many_slices(spark, sliced, monkeypatch):
    monkeypatch.setattr(cuts, "TARGET_ROWS", 5)
    monkeypatch.setattr(cuts, "_MAX_INLINE_VALUES", 100)
    df = materialize(
        create_small_dataframe(spark, skewed("key", 900), SCHEMA), "skewed"
    )
    assert assert_window_frames_match(df).cuts.slice_count > 150
    assert_running_aggregates_match(df, FrameExtent.TIES)


def test_small_groups_are_not_split(spark, sliced):
    rows = [(f"k{i % 500}", i, i) for i in range(20_000)]
    series = Series.of(
        create_small_dataframe(spark, rows, SCHEMA), ["key"], ["time"], behind=6
    )
    assert series.rows.count() == len(rows)
    assert series.rows.select("key", SLICE_COLUMN).distinct().count() == 500


def test_filtered_series_numbers_rows_across_slices(spark, sliced):
    df = create_small_dataframe(spark, [("a", i, i % 5) for i in range(400)], SCHEMA)
    series = Series.of(df, ["key"], ["time"])
    filtered_df = series.annotate(position=series.position).filter("value = 0")
    numbered_df = series.narrowed(filtered_df, "time").running(
        FrameExtent.CURRENT, n=total(lit(1))
    )
    assert collect_sorted_rows(numbered_df, "time", "n") == [
        (5 * i, i + 1) for i in range(80)
    ]


def test_small_inputs_are_not_sliced(spark):
    assert spark.conf.get(MIN_ROWS_SETTING, None) is None
    assert (
        Series.of(
            create_small_dataframe(spark, skewed("key", 900), SCHEMA), ["key"], ["time"]
        ).cuts
        is None
    )
