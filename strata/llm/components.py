"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import stored


def _hang_below(edges: DataFrame, larger: bool) -> DataFrame:
    """Link a node's neighbours to the least of them and the node itself: those above
    the node (``larger``), or those below it together with the node."""
    around = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if larger else edges
    # Stored, so that Spark can split the join at a node with very many neighbours.
    least = stored(around.groupBy("u").agg(F.least("u", F.min("v")).alias("least")))
    moved = around.where("v > u") if larger else around.unionByName(edges.select("u", F.col("u").alias("v")))
    return moved.join(least, "u").where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (u, v: long) with the smallest node it is linked to.

    Returns (node, label) for all nodes but the labels themselves. Two steps alternate
    until nothing moves: each node's larger neighbours, then its smaller ones, are hung
    below their least; the rounds grow with the logarithm of the graph's size."""
    edges = stored(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("label"))
        before = state
        edges = stored(_hang_below(stored(_hang_below(edges, larger=True)), larger=False))
