"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step
is an aggregation and a join, so a high-degree node is partially aggregated before the shuffle and its
skew is split in the join. The edge count never grows, and even a long chain converges in few iterations.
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

from tillhouse.operators.joins import join_dimension
from tillhouse.sources.storage import materialise


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges between ``a`` and ``b``, map each ``node`` to its ``root``, the smallest node in its component.

    Root nodes themselves are omitted from the result.
    """
    oriented_edges = input_edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges = materialise(oriented_edges.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``lowest``: the minimum neighbour of the node in ``endpoint_col``, or null if none is smaller than it."""
    return join_dimension(
        edges,
        edges.groupBy("high").agg(F.min("low")).toDF(endpoint_col, "lowest"),
        endpoint_col,
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "low").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        _with_min_neighbour(edges, "high")
        .select(high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return nodes.filter("is_high = 1 AND degree > 1").count() == 0
