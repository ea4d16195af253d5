"""Connected components of a link table through joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.store import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node in the links
    ``a``, ``b``.

    Each step connects every node's greater neighbours to its smallest one, then
    its smaller neighbours likewise, so that a component shrinks to a star around
    its smallest node in a number of steps that grows with the logarithm of its
    size. Nodes with many links are only ever aggregated, never collected.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u")
        shrunk = stored(
            small.select("u", F.col("m").alias("v"))
            .unionByName(small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")))
            .distinct()
        )
        # A star: no centre is itself linked onwards.
        ends = shrunk.select(F.col("u").alias("node"), F.lit(1).alias("end")).unionByName(shrunk.select(F.col("v").alias("node"), F.lit(2).alias("end")))
        onward = ends.groupBy("node").agg(F.bit_or("end").alias("ends")).where("ends = 3")
        if not onward.agg(F.count("*")).first()[0]:
            break
        edges = shrunk
    members = shrunk.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.unionByName(shrunk.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
