"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workledger.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of ``edges`` (a, b).

    Alternates two steps until nothing changes.  In the first, every node
    hands its larger neighbours to the smallest node it knows; in the second,
    its smaller ones.  Both keep components whole, and the graph turns into
    stars in about as many rounds as the logarithm of its longest path.  A node
    that most edges share costs one row per edge, never one per pair.
    """
    edges = materialize(_pairs(edges.select("a", "b")), "links")
    before = None
    while True:
        edges = materialize(_pairs(_hand_over(_both_ways(edges), larger=True)), "links")
        edges = materialize(_pairs(_hand_over(edges, larger=False)), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _pairs(edges: DataFrame) -> DataFrame:
    """Each edge once, from the larger to the smaller node."""
    edges = edges.where("a <> b")
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _hand_over(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours b of each node a to the smallest of them and a.

    With ``larger`` only neighbours above a are moved; else all are, and a too.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = edges.where("b > a") if larger else edges
    linked = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return linked if larger else linked.union(least.select("a", F.col("least").alias("b")))
