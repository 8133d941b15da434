"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmotifs.storage import cut_lineage


def _hook(edges: DataFrame) -> DataFrame:
    """Tie each node's neighbours to the least node among them and itself, instead of to the node."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    tied = both.join(least, "a")
    larger = tied.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return larger.unionByName(own).where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """node and label, the least node of its component, for every node of the edges (a, b).

    Every round ties nodes to smaller ones until each hangs on its component's least node, in a number of rounds that
    grows with the logarithm of the longest path. Only minima are gathered at a node, never its neighbours.
    """
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    state = lambda links: links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    links = cut_lineage(_hook(edges))
    before, now = None, state(links)
    while now != before:
        links = cut_lineage(_hook(links))
        before, now = now, state(links)
    return nodes.join(links.select(F.col("a").alias("node"), F.col("b").alias("label")), "node", "left").select(
        "node", F.coalesce("label", "node").alias("label")
    )
