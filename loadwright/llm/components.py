"""Connected components of a graph whose edges are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.tables import saved


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours to a node's least neighbour: the larger ones (large star), or the smaller ones and the node."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    if large:
        out = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = both.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return out.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node that an edge (``a``, ``b``) links to a smaller one; root is the least reachable.

    Alternates the two star steps until nothing changes: every node then points at its root. Each round is saved,
    so plans stay short and a lost executor costs one round at most. Nulls and loops link nothing. Only a count and
    a checksum per round reach the driver.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    current, seen = saved(ordered), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        current = saved(_star(_star(current, large=True), large=False))
