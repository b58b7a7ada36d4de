"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import shared_root


def connected_components(edges: DataFrame) -> DataFrame:
    """The nodes of ``edges`` (columns ``a``, ``b``) as ``node`` and ``root``, the smallest node they can reach.

    Every node first links its smaller neighbours to the smallest of them, until each node has one smaller
    neighbour at most. What is left is a forest; its links are then shortened by half at a time. Edges are only
    grouped by their larger node, so a small node with very many links is no hot key. Intermediate edges are
    checkpointed. Edges from a node to itself and repeated edges change nothing.
    """
    shared_root(edges.sparkSession)

    def downwards(pairs: DataFrame) -> DataFrame:
        ordered = pairs.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        return ordered.distinct().checkpoint()

    links = downwards(edges)
    while True:
        least = links.groupBy("node").agg(F.min("root").alias("least"), F.count(F.lit(1)).alias("n"))
        if least.where("n > 1").isEmpty():
            break
        both = F.array(F.struct(F.col("node").alias("a"), F.col("least").alias("b")), F.struct(F.col("root").alias("a"), F.col("least").alias("b")))
        links = downwards(links.join(least, "node").select(F.inline(both)))
    while True:
        above = links.select(F.col("node").alias("root"), F.col("root").alias("next"))
        jumped = links.join(above, "root", "left").select("node", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        links = jumped.select("node", "root")
        if jumped.where("moved").isEmpty():
            return links
