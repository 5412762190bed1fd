"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Links are few and narrow beside documents, so they need far fewer partitions.
PARTITION_LINKS = 1 << 17


def _nearest(links: DataFrame) -> DataFrame:
    """Each link (u, v) with the least of u and all its neighbours."""
    least = links.groupBy("u").agg(F.min("v").alias("least"))
    return links.join(least.select("u", F.least("u", "least").alias("least")), "u")


def connect(links: DataFrame) -> DataFrame:
    """The least member (root) of each linked node's component, one row (id, root) a node.

    links has the columns a and b. Alternating star steps hang every node on ever
    smaller neighbours until each component is one star around its least member; the
    number of steps grows with the logarithm of the component's size. Each step's
    links are checkpointed. The number of partitions follows from the number of links.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct().checkpoint()
    partitions = 1 + edges.count() // PARTITION_LINKS
    before = None
    while True:
        both = edges.union(edges.select("v", "u")).coalesce(partitions)
        large = _nearest(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).coalesce(partitions)
        small = _nearest(large.where("u <> v").distinct()).coalesce(partitions)
        edges = (
            small.select("u", F.col("least").alias("v"))
            .union(small.where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v")))
            .distinct()
            .coalesce(partitions)
            .checkpoint()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("root")).union(
                edges.select(F.col("v").alias("id"), F.col("v").alias("root")).distinct()
            )
        before = now
