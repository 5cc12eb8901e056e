"""Every job and report, exposed as a function of `(spark, data_dir)` that returns its result.

`data_dir` holds the input tables as `<name>.parquet` files or directories. Jobs that write use a
new directory under `spark.checkpoint.dir` and return the written data. Each module has a companion
`_sql` module with equivalent DuckDB queries, which the tests use as a reference.
"""

MODULES = (
    "ingestion",
    "streams",
    "storage",
    "prices",
    "trends",
    "spikes",
    "operations",
    "upkeep",
    "lifecycle",
    "consistency",
    "learning",
)
