"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import Scratch


def _smallest(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with the smallest node `m` among a and its neighbours."""
    return edges.join(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), "a")


def connected_components(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """(node, component) for every node of `edges` (a, b); the component's smallest node.

    Each round links all neighbours of a node to its smallest one, first the larger
    neighbours, then the smaller ones, until every node points at its component. A node
    with very many edges is handled edge by edge, never as one list. No edges, no rows.
    """
    current = scratch.save(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        f"{name}-0",
    )
    state, number = None, 0
    while True:
        found = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == state:
            break
        state, number = tuple(found), number + 1
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smaller = _smallest(larger)
        linked = smaller.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                  F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        current = scratch.save(linked.select("e.*").where("a <> b").distinct(), f"{name}-{number}")
        scratch.drop(f"{name}-{number - 1}")
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
