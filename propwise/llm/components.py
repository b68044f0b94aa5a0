"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propwise.llm.store import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for each node of ``links`` (``a``, ``b``).

    Each round links every node's larger neighbours, then its smaller ones, to
    the smallest neighbour; rounds follow the logarithm of the longest chain.
    Smallest neighbours are combined before the shuffle and joined back from a
    written table, so a node with very many links is split over tasks.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m")).select("n", F.least("n", "m").alias("m")), "least")
        large = stored(both.where("b > a").join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "links")
        least = stored(large.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m")), "least")
        small = large.join(least, F.col("a") == F.col("n"))
        links = stored(small.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
                       .unionByName(least.select(F.col("n").alias("a"), F.col("m").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
