"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.tables import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))


def _to_lowest(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Links every given neighbour of a node to the lowest node around it."""
    lowest = neighbours.groupBy("node").agg(F.min("low").alias("to")).select(
        "node", F.least("node", "to").alias("to"))
    return edges.join(lowest, "node").select(F.col("low").alias("node"), F.col("to").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """The lowest node reachable from every linked node, as ``(node, component)``.

    ``links`` has two columns of node ids. Each round hooks neighbours to the lowest
    node around them, first the higher neighbours, then the lower ones, until the
    links form stars; a component of any shape takes a number of rounds that grows
    with the logarithm of its size. No node's neighbours are gathered in one place.
    Lowest nodes themselves and unlinked nodes have no row. Null ends and links from
    a node to itself are ignored.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where(
        f"`{a}` IS NOT NULL AND `{b}` IS NOT NULL AND node <> low").distinct()
    edges, before = stored(edges, "links"), None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.expr("xxhash64(node, low) % 1000000007"))).first()
        if seen == before or not seen[0]:
            return edges.select("node", F.col("low").alias("component"))
        before = seen
        ways = _both_ways(edges)
        higher = _to_lowest(ways.where("low > node"), ways).where("node <> low").distinct()
        lowest = higher.groupBy("node").agg(F.min("low").alias("to"))
        lower = higher.join(lowest, "node").select(F.col("low").alias("node"), F.col("to").alias("low"))
        edges = stored(lower.union(lowest.toDF("node", "low")).where("node <> low").distinct(), "links")
