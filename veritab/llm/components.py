"""Connected components of a link table, found by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two id columns); the component is its smallest id.

    Alternates two steps until nothing changes: every node points its larger
    neighbours, then its smaller ones, to the smallest it knows.  The number of
    rounds grows with the logarithm of the longest chain.  Each round ends in a
    checkpoint, so a lost executor repeats one round at most.
    """
    first, second = links.columns
    edges = (links.where(F.col(first) != F.col(second))
             .select(F.greatest(first, second).alias("u"), F.least(first, second).alias("v")).distinct().checkpoint())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("least"))
        edges = (larger.join(least, "u")
                 .select(F.explode(F.array(F.struct("u", F.col("least").alias("v")), F.struct(F.col("v").alias("u"), F.col("least").alias("v")))).alias("e"))
                 .select("e.u", "e.v").where("u != v").distinct().checkpoint())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component"))).groupBy("node").agg(F.min("component").alias("component"))
