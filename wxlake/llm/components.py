"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.llm.store import keep


def _towards_least(links: DataFrame, *, both_ways: bool) -> DataFrame:
    """Replace the links of every node by links to its least neighbour.

    With ``both_ways`` a node moves its greater neighbours; otherwise it
    moves its lesser ones and itself.
    """
    near = links.union(links.select("b", "a")) if both_ways else links
    near = near.toDF("node", "other")
    least = near.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    moved = near.join(least, "node")
    if both_ways:
        moved = moved.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("other").alias("a"), F.col("least").alias("b")).union(least.select("node", "least"))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and the least node it reaches, ``root``, for every linked node.

    ``links`` has two columns of node numbers, in any direction.  Alternating
    steps hang greater, then lesser neighbours on each node's least one, until
    every link leads to a root; the number of steps grows with the logarithm
    of the longest chain.
    """
    first, second = links.columns
    links = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    links = links.where("a <> b").distinct()
    while True:
        links = _towards_least(_towards_least(links, both_ways=True), both_ways=False)
        links = keep(links, "links")
        # Done when every node has one link at most, and only roots are linked to.
        ends = links.select(F.col("a").alias("node"), F.lit(1).alias("own"), F.lit(0).alias("others"))
        ends = ends.union(links.select("b", F.lit(0), F.lit(1))).groupBy("node")
        open_nodes = ends.agg(F.sum("own").alias("own"), F.max("others").alias("others")).where("own + others > 1")
        if open_nodes.isEmpty():
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
