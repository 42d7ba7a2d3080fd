"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The edge count never grows, and even a long chain converges in about log(n) iterations. Each node's
minimum neighbour is aggregated and joined back, so no single task has to process all the edges of
a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from quarterhouse.operators.joins import join_totals
from quarterhouse.session import materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected `node` to its `component`, identified by the component's minimum node.

    The minimum node itself is omitted, as are nodes that only have self-loops.
    """
    endpoints = [
        greatest(src_col, dst_col).alias("high"),
        least(src_col, dst_col).alias("low"),
    ]
    edges = df.where(col(src_col) != col(dst_col)).select(*endpoints)
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges.toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's minimum lower neighbour, if any."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_totals(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = join_totals(edges, _min_neighbours(edges), ["high"])
    return joined.select(node.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return degrees.where((col("is_high") == 1) & (col("edges") > 1)).isEmpty()
