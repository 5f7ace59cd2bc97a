"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.storage import written


def _neighbours(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("b", "a"))


def _relink(pairs: DataFrame) -> DataFrame:
    """Link each node's neighbours in ``pairs (a, b)``, and the node, to the smallest of them."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return pairs.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``edges (a, b)``; a component is named by its smallest node.

    Alternates two relinking steps: first every larger neighbour of a node is linked to the node's
    smallest neighbour, then every smaller one. Each keeps the components and shortens paths, until
    all nodes hang directly on their smallest. Steps are joins and grouped minima, so a node with
    very many neighbours is never held in one task. Nodes without an edge are not returned; an
    edge from a node to itself returns the node.
    """
    nodes = edges.select("a").union(edges.select("b")).distinct()
    edges = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        large = _relink(_neighbours(edges)).where("b > a and b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = _relink(large)
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(small.select("a", F.col("least").alias("b")))
        edges = written(small.where("a <> b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return nodes.withColumnRenamed("a", "id").join(edges.withColumnRenamed("a", "id"), "id", "left").select(
        "id", F.coalesce("b", "id").alias("component")
    )
