"""Helpers for building document row keys and joining results back to the input rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

ROW_KEY = ("key_id", "key_text")


def utf8(text: Column | str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    text = col(text) if isinstance(text, str) else text
    return coalesce(text.cast("binary"), lit(b""))


def row_key_columns() -> dict[str, Column]:
    """Return a composite key that identifies a document's text even with null or duplicate ids."""
    key_columns = coalesce(col("doc_id").cast("long"), lit(-1)), xxhash64(utf8())
    return dict(zip(ROW_KEY, key_columns, strict=True))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def join_results(
    df: DataFrame,
    join_keys: Mapping[str, Column],
    results_df: DataFrame,
    result_columns: Mapping[str, Column],
) -> DataFrame:
    """Left-join `results_df` on `join_keys` and add the `result_columns` computed from it.

    The input is packed into one struct to avoid column name collisions with `results_df`.
    """
    passthrough = {
        name: col("row")[name]
        for name in df.columns
        if name.lower() not in result_columns
    }
    packed = df.select(struct("*").alias("row"), *alias_columns(join_keys))
    return packed.join(results_df, list(join_keys), "left").select(
        *alias_columns(passthrough), *alias_columns(result_columns)
    )


def with_struct_fields(
    df: DataFrame, struct_column: Column, *field_names: str
) -> DataFrame:
    """Add the given struct fields as top-level columns."""
    return df.withColumns({name: struct_column[name] for name in field_names})
