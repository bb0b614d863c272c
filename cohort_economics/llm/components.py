"""Connected components of links between items, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_economics.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The columns ``node`` and ``component``, the smallest node reachable, for every node with a link.

    ``links`` has two columns of node numbers; nulls and self-links mean nothing. Each step
    ties every node's neighbours to the smallest of them, first the larger neighbours, then
    the smaller ones, until only stars are left. The number of steps grows with the
    logarithm of the number of nodes. Steps are stored tables, so a lost executor costs one step.
    """
    spark = links.sparkSession
    first, second = links.columns[:2]
    edges = (links.select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
             .where(F.col(first).isNotNull() & F.col(second).isNotNull() & (F.col("high") > F.col("low"))).distinct())
    state = None
    while True:
        edges = materialize(spark, edges, "component_links")
        now = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
        if now == state:
            return edges.selectExpr("high AS node", "low AS component").unionByName(
                edges.selectExpr("low AS node", "low AS component").distinct())
        state = now
        both = edges.unionByName(edges.selectExpr("low AS high", "high AS low"))
        hubs = both.groupBy("high").agg(F.min("low").alias("least")).select(
            F.col("high").alias("node"), F.least("high", "least").alias("hub"))
        large = (edges.join(hubs, edges["low"] == hubs["node"])
                 .select("high", F.col("hub").alias("low")).distinct())
        least = large.groupBy("high").agg(F.min("low").alias("hub"))
        small = large.join(least, "high").select(F.explode(F.array(
            F.struct(F.col("high").alias("high"), F.col("hub").alias("low")),
            F.struct(F.col("low").alias("high"), F.col("hub").alias("low")))).alias("edge")).select("edge.*")
        edges = small.where(F.col("high") > F.col("low")).distinct()
