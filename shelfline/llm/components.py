"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.session import durable_counted


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (node, other); component is its smallest node.

    Each round points every node and the smallest node it knows at the smallest node
    around it. Trees shrink by a constant factor each round, so a long chain takes few rounds.
    All aggregates combine before they shuffle, so a node may have any number of links.
    """
    edges = links.select("node", "other").filter("node <> other")
    before = None
    while True:
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        # Every neighbour and the node itself are moved under the node's root.
        moved = (both.join(least, "node").select(F.col("other").alias("node"), F.col("root").alias("other"))
                 .union(least.select("node", F.col("root").alias("other"))).filter("node > other").distinct())
        edges, n = durable_counted(moved)
        state = (n, edges.agg(F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()[0])
        if state == before:
            break
        before = state
    roots = edges.groupBy("node").agg(F.min("other").alias("component"))
    return roots.union(roots.select("component", "component").distinct())
