"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.tables import stored


def _towards_least(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with the least neighbour of a as ``m``.

    The minimum is stored first, so that the join sees two plain tables and can
    broadcast the small one or split a node that holds many of the edges.
    """
    least = stored(edges.groupBy("a").agg(F.min("b").alias("m")), "least")
    return edges.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (long columns a, b) to the least node it is connected with.

    Returns (node, component), without the components' least nodes themselves.
    Self links and repeated links are allowed. Each round links all neighbours
    larger than a node, then all smaller ones, to its least neighbour, until only
    stars are left; the number of rounds grows with the logarithm of the diameter.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "edges"), None
    while True:
        sign = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if sign == before or sign[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = sign
        both = stored(edges.union(edges.select("b", "a")), "both")
        large = _towards_least(both).where("b > a").select(F.col("b").alias("a"), F.least("m", "a").alias("b")).distinct()
        large = stored(large, "edges")
        small = _towards_least(large)
        ends = small.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stored(ends.select("e.*").where("a != b").distinct(), "edges")
