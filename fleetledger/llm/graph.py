"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.scratch import store


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node that it is joined to.

    Alternates two steps until nothing changes: each node hands its larger neighbours to its
    smallest one, then each node joins its smaller neighbours to the smallest of them. Both
    are aggregates with partial sums, so a node with many links is no burden to one task,
    and the number of rounds grows with the logarithm of the longest chain. Returns
    ``node`` and ``component``; nodes without links are absent.
    """
    down = lambda df: df.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = store(down(links), "edges"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = down(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = store(down(edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                           .union(least.select("a", F.col("m").alias("b")))), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
