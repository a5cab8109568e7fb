"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import materialize


def connected_groups(links: DataFrame, a: str, b: str) -> DataFrame:
    """Each member of ``links`` with its ``group``, the least member that it can reach.

    Every round, a member takes the least group among its neighbours' and its own, and
    then the group which that one's namesake has by now.  The second step halves the way
    that is left, so the rounds grow with the logarithm of the longest chain.
    """
    both = materialize(links.select(F.col(a).alias("member"), F.col(b).alias("other"))
                       .union(links.select(F.col(b), F.col(a))).distinct())
    groups = both.groupBy("member").agg(F.least(F.min("other"), F.col("member")).alias("group"))
    while True:
        groups = materialize(groups)
        near = both.join(groups.select(F.col("member").alias("other"), "group"), "other").groupBy("member").agg(
            F.min("group").alias("near"))
        closer = groups.join(near, "member").select("member", F.col("group").alias("was"), F.least("group", "near").alias("via"))
        further = groups.select(F.col("member").alias("via"), F.col("group").alias("further"))
        moved = materialize(closer.join(further, "via").select("member", "was", F.least("via", "further").alias("group")))
        groups = moved.select("member", "group")
        if moved.where("was <> group").isEmpty():
            return groups
