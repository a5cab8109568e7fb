"""Connected components of a graph that may be larger than any machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.tables import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link every node's neighbours to the smallest of them and the node itself.

    A large star moves the neighbours above the node, a small star those below
    it and the node: neither separates what was connected.
    """
    if large:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("_least"))
    moved = links.join(least.withColumn("_least", F.least("a", "_least")), "a")
    if large:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("_least").alias("b")).unionByName(
            least.select("a", F.col("_least").alias("b")))
    return moved.where("a <> b")  # at most one row for each link and node


def _only_stars(links: DataFrame) -> bool:
    """Whether every node has one link down, to a node that has none."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("down")).unionAll(links.select("b", F.lit(0)))
    # a node is either linked down once and nothing else, or only linked to
    node = ends.groupBy("node").agg(F.sum("down").alias("down"), F.count(F.lit(1)).alias("n"))
    return node.where("down > 1 or (down = 1 and n > 1)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (columns ``a`` and ``b``, a link's two ends): ``node`` and ``root``.

    The root is the smallest node of the component.  Large and small stars
    alternate until every component is one star; the number of rounds grows with
    the logarithm of the graph's size, and nothing but one answer a round leaves
    the executors.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while not _only_stars(links):
        links = stored(_star(_star(links, large=True), large=False).distinct(), "links")
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())
