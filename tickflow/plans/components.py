"""Connected components using the alternating large-star/small-star algorithm.

Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond" (2014). The number of iterations grows with the logarithm of a component's size, not with
its diameter. Each iteration is materialized to truncate lineage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from tickflow.plans.lookups import lookup_table
from tickflow.plans.scratch import materialize

# Each iteration has two per-node lookup tables, which the driver would hold at the same time.
MAX_BROADCAST_NODES = 50_000


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add a `lowest` column with the minimum of each edge's `node` and that node's neighbours."""
    min_neighbours = edges.groupBy("node").agg(
        least("node", F.min("other")).alias("lowest")
    )
    # Joining directly to the aggregate would reuse its shuffle and prevent splitting skewed keys.
    return edges.join(
        lookup_table(min_neighbours, "lowest", MAX_BROADCAST_NODES), "node"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    symmetric_edges = edges.union(edges.select("other", "node"))
    larger_neighbours = _with_min_neighbour(symmetric_edges).filter(
        col("other") > col("node")
    )
    return larger_neighbours.select(
        col("other").alias("node"), col("lowest").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    endpoints = explode(array("node", "other"))
    new_edges = _with_min_neighbour(edges).select(
        endpoints.alias("node"), col("lowest").alias("other")
    )
    return new_edges.filter(col("node") != col("other")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple outgoing edges, or both outgoing and incoming edges."""
    endpoints = edges.select(
        posexplode(array("other", "node")).alias("points", "member")
    )
    degrees = endpoints.groupBy("member").agg(
        F.sum("points").alias("out"), count("*").alias("all")
    )
    return degrees.filter((col("out") > 0) & (col("all") > 1)).isEmpty()


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root `node` in an edge list to its `root`, the component's minimum node."""
    edges = df.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("other")
    ).filter(col("node") != col("other"))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "stars")
    return edges.withColumnRenamed("other", "root")
