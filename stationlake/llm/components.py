"""Connected components of a graph whose links and labels never leave the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.session import cut_lineage


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Hang every node's neighbours on the smallest number among them and the node itself.

    With `larger_only`, only neighbours above the node move; else all of them and the node.
    """
    least = links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("root"))
    moved = links.join(least, "u")
    if larger_only:
        moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("root").alias("v"))
    else:
        moved = moved.select(F.col("v").alias("u"), F.col("root").alias("v")).unionByName(
            least.select("u", F.col("root").alias("v")))
    return moved.where("u != v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    `links` has columns u and v (bigint, never null); direction, repeats and self-links do not
    matter. Returns u and root, a row for each node that is not itself the smallest of its
    component. Alternates two kinds of stars until nothing changes, which takes a number of
    rounds that grows with the logarithm of the longest path. Each round is checkpointed.
    """
    current = cut_lineage(
        links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v").distinct())
    state = None
    while True:
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if not seen[0] or seen == state:
            return current.withColumnRenamed("v", "root")
        state = seen
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        current = cut_lineage(_to_smallest(_to_smallest(both, larger_only=True), larger_only=False))
