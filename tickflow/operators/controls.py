"""Daily control totals for reconciling derived tables with the raw ticks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when, xxhash64

from tickflow import schemas
from tickflow.functions.exact import WIDE_DECIMAL, from_units, to_units
from tickflow.operators.restating import with_date
from tickflow.operators.vwap import DAY_KEYS, daily_vwap


def find_drifted_days(ticks: DataFrame, table: DataFrame) -> DataFrame:
    """Return `raw_ticks`, `table_ticks` and `problem` for each mismatched date and symbol.

    `problem` is "missing" (only in the raw ticks), "surplus" (only in the table), "miscounted"
    (counts differ) or otherwise "altered" (checksums differ). VWAP tables are compared on all
    metrics; tick-level tables only on timestamp and price, not on their averages. Both sides are
    pre-aggregated to a daily checksum before a single shuffle, so no rows are joined or sorted.
    Duplicates are counted, and ticks without a timestamp are grouped under a null date.
    """
    if "vwap" in table.columns:
        expected, actual = daily_vwap(ticks), table
        hash_columns = schemas.VWAP.names
        count = col("trade_count")
    else:
        expected = with_date(ticks).withColumn("price", from_units(to_units("price")))
        actual = with_date(table)
        hash_columns = ("timestamp", "price")
        count = lit(1)

    checksum = xxhash64(*hash_columns).cast(WIDE_DECIMAL)
    sum_columns = ("raw_ticks", "table_ticks", "balance")
    combined = expected.select(*DAY_KEYS, count, lit(0), checksum).toDF(
        *DAY_KEYS, *sum_columns
    )
    combined = combined.union(actual.select(*DAY_KEYS, lit(0), count, -checksum))
    raw_ticks, table_ticks, checksum_diff = map(col, sum_columns)
    mismatch_type = (
        when(table_ticks == 0, "missing")
        .when(raw_ticks == 0, "surplus")
        .when(raw_ticks != table_ticks, "miscounted")
        .when(checksum_diff != 0, "altered")
    )
    return (
        combined.groupBy(*DAY_KEYS)
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
        .select(*DAY_KEYS, raw_ticks, table_ticks, mismatch_type.alias("problem"))
        .filter(isnotnull("problem"))
    )
