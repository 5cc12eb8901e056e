"""Helpers for building test DataFrames and comparing results."""

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickflow import schemas
from tickflow.sources.tables import create_small_dataframe

START = dt.datetime(2025, 3, 3, 10, tzinfo=dt.UTC)


def at(text: str) -> dt.datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)


def minute(offset: float) -> dt.datetime:
    return START + dt.timedelta(minutes=offset)


def tick(
    price, time=START, symbol="A", volume=1, change="0%", load=0, loaded_at=None
) -> tuple:
    """Build one row matching the raw table schema."""
    date = time and time.date()
    return (
        symbol,
        Decimal(str(price)),
        volume,
        change,
        time,
        date,
        load,
        loaded_at or time or START,
    )


def make_tick_rows(prices, symbol="A", **fields) -> list[tuple]:
    """Build one raw row per price, at one-minute intervals."""
    return [tick(price, minute(i), symbol, **fields) for i, price in enumerate(prices)]


def create_raw_df(spark, rows) -> DataFrame:
    return create_small_dataframe(spark, rows, schemas.RAW)


def _normalize_rows(table: pa.Table) -> list[tuple]:
    """Return the rows with timestamps cast to UTC, sorted with nulls first."""
    utc = pa.timestamp("us", "UTC")
    columns = [
        c.cast(utc) if pa.types.is_timestamp(c.type) else c for c in table.columns
    ]
    rows = zip(*(column.to_pylist() for column in columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only `columns`."""
    return _normalize_rows((df.select(*columns) if columns else df).toArrow())


def count_spark_jobs(spark, action) -> int:
    """Run `action` and return the number of Spark jobs it triggers."""
    job_group, sc = uuid4().hex, spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, approx_columns=()
) -> None:
    """Assert that `df` matches the SQL result; only `approx_columns` get a float tolerance."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    # Sort by exact columns first so floating-point error cannot change which rows are compared.
    sort_columns = sorted(df.columns, key=lambda name: name in approx_columns)
    actual_rows = collect_sorted_rows(df, *sort_columns)
    expected_rows = _normalize_rows(expected.select(sort_columns))
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        for name, value, expected_value in zip(
            sort_columns, actual_row, expected_row, strict=True
        ):
            if name in approx_columns and None not in (value, expected_value):
                matches = math.isclose(
                    value, expected_value, rel_tol=1e-9, abs_tol=1e-9
                )
            else:
                matches = value == expected_value
            assert matches, f"{name} differs: {actual_row} != {expected_row}"
