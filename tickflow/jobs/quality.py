"""Data quality checks that gate the daily run."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickflow import schemas
from tickflow.operators.controls import find_drifted_days
from tickflow.sources.folders import Folder
from tickflow.sources.raw import read_raw
from tickflow.sources.tables import read_table, create_small_dataframe

log = logging.getLogger(__name__)


class QualityCheckFailed(RuntimeError):
    """Raised when a table is unexpectedly empty or fails reconciliation."""


def run_checks(
    spark: SparkSession, raw_path: str, vwap_path: str, spikes_path: str
) -> DataFrame:
    """Run a row count check on each table and report the results. A missing table counts as empty."""
    checks = {
        "raw_row_count": (raw_path, read_raw),
        "vwap_row_count": (vwap_path, partial(read_table, schema=schemas.VWAP)),
        "spike_row_count": (
            spikes_path,
            partial(read_table, schema=schemas.PRICE_SPIKES),
        ),
    }
    results = []
    for name, (path, read_fn) in checks.items():
        row_count = read_fn(spark, path).count() if Folder(spark, path).exists() else 0
        log.log(
            logging.INFO if row_count else logging.ERROR, "%s: %d rows", name, row_count
        )
        results.append((name, row_count, row_count > 0))
    return create_small_dataframe(
        spark, results, "check_name string, row_count long, passed boolean"
    )


def require_agreement(ticks: DataFrame, table: DataFrame) -> None:
    """Audit a rebuilt table, raising QualityCheckFailed if `find_drifted_days` returns any rows."""
    if day := find_drifted_days(ticks, table).first():
        raise QualityCheckFailed(f"{day.symbol!r} on {day.date} is {day.problem}")


def require_quality(
    spark: SparkSession, raw_path: str, vwap_path: str, spikes_path: str
) -> DataFrame:
    """Run all checks, then raise QualityCheckFailed if any failed, so that a scheduler retries."""
    report = run_checks(spark, raw_path, vwap_path, spikes_path)
    failed_checks = [check.check_name for check in report.collect() if not check.passed]
    if failed_checks:
        raise QualityCheckFailed("failed: " + ", ".join(failed_checks))
    return report
