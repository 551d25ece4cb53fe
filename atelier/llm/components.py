"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.llm.words import save


def _toward_smallest(edges: DataFrame, only_smaller: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node around it."""
    if only_smaller:
        near = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    else:
        near = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
    least = near.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = near.join(least, "u")
    if only_smaller:
        out = moved.select(F.col("v").alias("a"), F.col("m").alias("b")).union(least.select("u", "m"))
    else:
        out = moved.filter("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return out.filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for every node of links (a, b) but the smallest.

    Each round costs two grouped minima and joins; the rounds end when no
    link changes, after about the logarithm of the longest chain. Every round
    is written to the shared folder, so a lost executor costs one round.
    """
    spark = links.sparkSession
    edges, before = save(spark, links.select("a", "b").filter("a <> b").distinct(), "links"), None
    while True:
        edges = save(spark, _toward_smallest(_toward_smallest(edges, False), True), "links")
        total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        now = edges.agg(F.count(F.lit(1)), total).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
