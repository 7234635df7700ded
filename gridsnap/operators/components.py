"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
converges in a logarithmic number of iterations even on long chains, and never collects a node's
neighbours. Each task first reduces a bounded partition of the edges to stars, which saves most
iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsnap.functions.forests import star_batches
from gridsnap.operators.joins import lookup
from gridsnap.session import checkpoint


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Label each `node` linked to an `other` node with the minimum node of its `component`."""
    edges = edges.where(F.col("node") != F.col("other")).select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    edges = checkpoint(edges.distinct())
    partitioned_edges = edges.repartition(edges.count() // edges_per_task + 1)
    edges = checkpoint(partitioned_edges.mapInArrow(star_batches, edges.schema))
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    members = edges.select(F.explode(F.array("node", "other")).alias("node"), "other")
    return members.distinct().withColumnRenamed("other", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = lookup(
        edges, _find_min_neighbours(edges), {"node": F.col("other")}, "left"
    )
    return joined.select("node", F.coalesce("least", "other").alias("other")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    joined = lookup(edges, _find_min_neighbours(edges), ["node"])
    return joined.select(
        source_node.alias("node"), F.col("least").alias("other")
    ).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node with an outgoing edge has degree one."""
    endpoints = edges.selectExpr("stack(2, node, true, other, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.where(F.col("points") & (F.col("edges") > 1)).isEmpty()
