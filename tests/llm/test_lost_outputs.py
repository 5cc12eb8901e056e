"""Test that results are unchanged when shuffle output is lost mid-job, as on executor failure."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

import pytest

from tests.llm.corpora import collect_multiset
from tickflow.llm import queries
from tickflow.llm.conversations import repair_conversations
from tickflow.session import overridden

MAX_LOSSES = 3


@contextmanager
def losing_outputs(spark) -> Iterator[list[int]]:
    """Unregister all shuffle output mid-job, at most once per job, and yield the affected job ids.

    Some tasks in a stage then read the first attempt's output, while the rest read the retry's.
    """
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    affected_jobs, stop_event = [], Event()

    def is_partially_complete(job_id: int) -> bool:
        stage_ids = getattr(status_tracker.getJobInfo(job_id), "stageIds", [])
        last_stage = (
            status_tracker.getStageInfo(max(stage_ids)) if len(stage_ids) > 1 else None
        )
        return (
            bool(last_stage)
            and 0 < last_stage.numCompletedTasks < last_stage.numTasks // 2
        )

    def inject_failures() -> None:
        while len(affected_jobs) < MAX_LOSSES and not stop_event.wait(0.005):
            for job_id in filter(
                is_partially_complete,
                set(status_tracker.getActiveJobsIds()).difference(affected_jobs),
            ):
                map_output_tracker.removeOutputsOnExecutor("driver")
                affected_jobs.append(job_id)

    injector_thread = Thread(target=inject_failures)
    # Use many more tasks than cores so that some are still pending when the first ones finish.
    with (
        overridden(spark, "spark.sql.shuffle.partitions", 48),
        overridden(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        injector_thread.start()
        try:
            yield affected_jobs
        finally:
            stop_event.set()
            injector_thread.join()


def repaired_turns(spark, data_dir: str):
    turns = queries.table(spark, data_dir, "conversations")
    return repair_conversations(turns, segment_rows=4).turns()


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.simhash_components,
        queries.token_file_index,
        queries.source_mix,
        repaired_turns,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_dir, query):
    baseline = query(spark, sample_dir)
    expected = collect_multiset(baseline, *baseline.columns)
    with losing_outputs(spark) as affected_jobs:
        actual = collect_multiset(query(spark, sample_dir), *baseline.columns)
    assert affected_jobs
    assert actual == expected
