"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (a, b), where root is the component's least node.

    Alternates two rounds that reattach each node's neighbours to the least one, first those above
    the node and then the rest, until every component is a star around its root.  All steps are
    minimum aggregates and equi-joins, so the hub of a large component is never gathered in one
    task.  Each round is checkpointed, which keeps lineage short.  No edges give no rows.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = edges.checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        # Neighbours above a node attach to the least node around it.
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # A node and its neighbours below it attach to the least of them.
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        lower = edges.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = lower.union(least.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        ends = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if ends == state:
            break
        state = ends
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
