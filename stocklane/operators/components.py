"""Distributed connected components using hooking and pointer jumping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklane.sources.scratch import materialize_to_parquet


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest reachable node. That root node gets no row itself.

    ``input_edges`` must have two non-null columns of the same orderable type. Edge direction, self-loops and
    duplicate edges are ignored.

    In each iteration, a node's parent is its smallest neighbour. Its edge to the parent is redirected to the
    grandparent, and its other edges are reassigned to the parent. This halves path lengths, so the number of
    iterations is logarithmic in path length. Adjacency lists are never collected: a high-degree node only costs
    a partial aggregate and a skewed join that Spark can split.
    """
    src, dst = (input_edges[name] for name in input_edges.columns)
    edges = _orient_edges(input_edges, src, dst, moved=F.lit(True))
    while not edges.filter("moved").isEmpty():
        parents = edges.groupBy("node").agg(F.min("lower").alias("parent"))
        edges_with_parents = edges.join(parents, "node").join(
            parents.toDF("lower", "beyond"), "lower", "left"
        )
        is_parent_edge = F.col("lower") == F.col("parent")
        edges = _orient_edges(
            edges_with_parents,
            F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent")),
            F.coalesce("beyond", "lower"),
            moved=~is_parent_edge | F.col("beyond").isNotNull(),
        )
    return edges.select("node", F.col("lower").alias("component"))


def _orient_edges(df: DataFrame, src: Column, dst: Column, moved: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("lower")
    edges = df.filter(src != dst).select(*endpoints, moved.alias("moved"))
    return materialize_to_parquet(
        edges.groupBy("node", "lower").agg(F.bool_or("moved").alias("moved"))
    )
