"""Exact medians computed without loading a whole group into memory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tickflow.plans.scratch import materialize
from tickflow.plans.series import FrameExtent, Series, total


def histogram(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Materialize row counts per key and value as `weight`, and per key as `group_weight`."""
    counts = df.groupBy(key_col, value_col).agg(count("*").alias("weight"))
    group_sizes = counts.groupBy(key_col).agg(F.sum("weight").alias("group_weight"))
    return materialize(counts.join(group_sizes, key_col), "histogram")


def weighted_median(
    counts: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Compute each key's median from a `histogram`, averaging the middle two for even counts.

    A value may appear in several rows, so the histogram can be reused for a function of its values.
    """
    df = counts.select(key_col, value_col, "weight", "group_weight")
    cumulative_df = Series.of(df, [key_col], [value_col]).running(
        FrameExtent.CURRENT, reached=total("weight")
    )
    midpoint_offset = 2 * col("reached") - col("group_weight")
    lower = F.min(when(midpoint_offset >= 0, col(value_col)))
    upper = F.min(when(midpoint_offset > 0, col(value_col)))
    return cumulative_df.groupBy(key_col).agg(((lower + upper) / 2).alias(output_col))
