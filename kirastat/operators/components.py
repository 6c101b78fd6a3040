"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirastat.session import work_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the lowest node of its component, for nodes with an edge.

    ``edges`` has columns ``a`` and ``b`` in any order and direction. In each
    round, nodes are first linked to their lowest neighbour and then to the
    lowest node below them. The number of rounds grows with the logarithm of the
    longest path. Rounds are checkpointed to the shared folder.
    """
    work_root(edges.sparkSession)

    def linked(pairs: DataFrame) -> DataFrame:
        """Each pair as (higher, lower), once; a loop is left out."""
        return (pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .filter("a != b").distinct())

    def to_lowest(pairs: DataFrame) -> DataFrame:
        """Replace each pair (a, b) by (b, lowest neighbour of a), and link a to it."""
        lowest = pairs.groupBy("a").agg(F.min("b").alias("low"))
        return pairs.join(lowest, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x")).select("x.*")

    def above(pairs: DataFrame) -> DataFrame:
        """Link the higher neighbours of every node to its lowest neighbour or itself."""
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        return both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current = linked(edges).checkpoint()
    known = state(current)
    while True:
        current = linked(to_lowest(linked(above(current)))).checkpoint()
        now = state(current)
        if now == known:
            break
        known = now
    nodes = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.union(current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
