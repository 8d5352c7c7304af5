"""Connected components over a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topupwatch.llm.common import stored


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Per linked node, the smallest node of its component: (node, component).

    Alternates two steps until no link changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours likewise.  Both
    keep the components and need a number of rounds that grows with the
    logarithm of the longest chain.  Each round is stored in the shared folder.
    """
    edges = links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).where("u <> v").distinct()
    edges = stored(edges, "component-links")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.unionByName(least.select("u", F.col("m").alias("v"))).where("u <> v").distinct(),
                       "component-links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
    # Now each node links straight to its component's smallest one.
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select("v", "v").toDF("node", "component").distinct())
