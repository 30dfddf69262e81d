"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonlake.llm.storage import stored


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root) for every node that has a link to another one; ``root`` is
    the smallest node that can be reached.

    Alternates two steps until nothing changes: nodes hand their smallest
    neighbour to their larger ones, then to their smaller ones. Paths halve in
    length, so the number of turns grows with the logarithm of the longest.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v")
    edges = stored(edges.distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Larger neighbours of each node go to the smallest node around it.
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = (both.where("v > u").join(low, "u").select(F.col("v").alias("u"),
                                                         F.col("low").alias("v")))
        # The node itself and its smaller neighbours go to the smallest of them.
        large = large.distinct()
        least = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (large.join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .unionByName(least.select("u", F.col("low").alias("v")))
                 .where("u <> v").distinct())
        small = stored(small, "links")
        changed = small.exceptAll(edges).limit(1).count() + edges.exceptAll(small).limit(1).count()
        edges = small
        if not changed:
            break
    roots = edges.select(F.col("v").alias("node")).distinct()
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
            .unionByName(roots.select("node", F.col("node").alias("root"))))
