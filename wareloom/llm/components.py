"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareloom.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has long columns a and b, in any direction and number; the result
    has node and component.  Each round joins every node's larger neighbours to
    its smallest neighbour, then its smaller ones, until only stars around the
    smallest nodes are left; the rounds grow with the logarithm of the longest
    chain.  A node without links, or with a link to itself only, is left out.
    """
    edges = stored(_downward(links), "components")
    state = _state(edges)
    while state[0]:
        edges = stored(_small_star(_large_star(edges)), "components")
        before, state = state, _state(edges)
        if state == before:
            break
    stars = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.unionByName(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )


def _downward(links: DataFrame) -> DataFrame:
    return (
        links.where("a != b")
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
    )


def _state(edges: DataFrame) -> tuple:
    """Number of edges and a checksum that changes when any edge does."""
    checksum = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), checksum).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node next to it."""
    smallest = edges.groupBy(F.col("high").alias("centre")).agg(F.min("low").alias("least"))
    moved = edges.join(smallest, edges.low == smallest.centre, "left")
    return moved.select("high", F.coalesce("least", "low").alias("low")).union(
        smallest.select("centre", "least")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node's smaller neighbours, and itself, to the smallest of them."""
    smallest = edges.groupBy(F.col("high").alias("centre")).agg(F.min("low").alias("least"))
    moved = edges.join(smallest, edges.high == smallest.centre)
    return (
        moved.where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        .union(smallest.select("centre", "least"))
        .distinct()
    )
