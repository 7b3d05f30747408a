"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.rows import settled


def components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node id it can reach.

    ``links`` has long columns a and b, one row or more per link, in either
    direction; a node is linked to itself at no effect. Returns (node,
    component) for each node in a link between different nodes.

    Each round points every node at its smallest neighbour, follows these
    pointers to their ends, and merges each such tree into one node; links
    inside a tree disappear. The nodes left at least halve per round, and no
    task gathers a node's neighbours, however many there are.
    """
    edges = settled(links.select("a", "b").where("a <> b").distinct())
    found: DataFrame | None = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        ends = _ends(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("up")))
        merged = renamed(renamed(edges, "a", ends), "b", ends).where("a <> b").distinct()
        found = ends.select("node", F.col("up").alias("component")) if found is None else (
            renamed(found, "component", ends))
        found, edges = settled(found), settled(merged)
    return found if found is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _ends(pointers: DataFrame) -> DataFrame:
    """Follow pointers (node, up), each to a smaller node or itself, to their ends by doubling."""
    pointers = settled(pointers)
    while True:
        further = settled(renamed(pointers.withColumn("before", F.col("up")), "up", pointers))
        pointers = further.select("node", "up")
        if further.where("up <> before").isEmpty():
            return pointers


def renamed(frame: DataFrame, column: str, pointers: DataFrame) -> DataFrame:
    """``column`` replaced by where its node points, as (node, up) say; nodes without a pointer stay.

    The pointers' key is negated so that both sides are dealt anew and
    adaptive execution can split a node that occurs very often.
    """
    to = pointers.select((-F.col("node")).alias("negated"), F.col("up").alias("target"))
    return frame.join(to, -F.col(column) == F.col("negated"), "left").select(
        *[F.coalesce("target", column).alias(column) if c == column else F.col(c) for c in frame.columns])
