"""Materialization of intermediate results to shared storage, so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tickflow.session import overridden
from tickflow.sources.folders import StagingFolder

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tickflow-"))
    return context.getCheckpointDir()


@cache
def _application_folder(spark: SparkSession, shared_folder: str) -> str:
    folder = StagingFolder(spark, shared_folder, "tickflow")
    folder.remove_at_exit()
    return folder.path


def _get_scratch_dir(spark: SparkSession) -> str:
    return _scope.get() or _application_folder(spark, _get_checkpoint_dir(spark))


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path under `spark.checkpoint.dir`; `name` only says what it is for."""
    return f"{_get_scratch_dir(spark)}/{name}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch data to a dedicated directory and delete it on exit.

    DataFrames built inside the block must be written or collected inside it. Outside any scope,
    scratch data is retained until the application ends because a lazy result may still need it.
    """
    folder = StagingFolder(spark, _get_checkpoint_dir(spark), "tickflow")
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as soon as each write in the block completes.

    Spark otherwise retains them until garbage collection runs, so a multi-step job would need
    disk space for all of its shuffles combined instead of only the largest.
    """
    return overridden(spark, SHUFFLE_CLEANUP_SETTING, True)


def _stored(rows: DataFrame, path: str) -> DataFrame:
    with shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write `rows` to a scratch table and read it back to avoid recomputation."""
    return _stored(rows, scratch_path(rows.sparkSession, name))


def apply_checkpointed_steps(
    rows: DataFrame, steps: Iterable[tuple[str, Callable[[DataFrame], DataFrame]]]
) -> DataFrame:
    """Apply named steps in sequence, checkpointing the result of each.

    Once a step's result is written, its scratch data and the previous checkpoint are deleted, so
    shared storage holds at most two checkpoints. The input `rows` are never modified or deleted.
    """
    spark, previous_folder = rows.sparkSession, None
    for name, step in steps:
        folder = StagingFolder(spark, _get_scratch_dir(spark), name)
        with scratch_scope(spark):
            rows = _stored(step(rows), folder.path)
        if previous_folder is not None:
            previous_folder.remove()
        previous_folder = folder
    return rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
