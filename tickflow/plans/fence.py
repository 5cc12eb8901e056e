"""A predicate pushdown barrier that stops Catalyst from duplicating expensive expressions."""

from pyspark.sql import DataFrame


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Return the same rows, making downstream filters read `columns` rather than recompute them.

    Catalyst pushes a filter below a projection by inlining the expressions it references. That
    would parse a payload once per predicate, or expand exact arithmetic into a method too large
    for the JVM to compile. Catalyst cannot push a filter through a generator.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.selectExpr(
        *passthrough_cols, f"inline_outer(array(struct({', '.join(columns)})))"
    )
