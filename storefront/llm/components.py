"""Connected components of a graph that does not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` (long) for each node of ``edges`` (``a, b`` long); a component is named by its smallest node.

    Each round links every node's larger neighbours to its smallest one, then does the same for smaller neighbours, until
    every component is a star around its smallest node. That takes a number of rounds logarithmic in the longest path.
    Rounds are checkpointed, so a lost executor costs one round.
    """
    checkpoint_dir(edges.sparkSession)
    state = None
    stars = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b != m").select("b", "m").union(least.select("a", "m")).toDF("a", "b")
        stars = smaller.distinct().checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())
