"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.stored import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def _hang(pairs: DataFrame, keep) -> DataFrame:
    """For each vertex a, link the neighbours that `keep` selects to the least of a and its neighbours."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("at"), F.least("a", "least").alias("least"))
    joined = pairs.join(least, F.col("a") == F.col("at"))
    return keep(joined).where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(vertex, root) for every vertex of `edges` (columns a and b of one orderable type): the root is the least
    vertex that it reaches.

    Neighbours are hung by turns from the least vertex around them, larger ones first and then smaller ones,
    until only stars are left; the number of turns grows with the logarithm of the longest path. Each turn is
    kept in the session's checkpoint folder. A vertex with very many links is only ever aggregated or joined.
    """
    now, mark = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()), None
    while True:
        larger = _hang(_both_ways(now), lambda j: j.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        smaller = _hang(down, lambda j: j.select(F.col("b").alias("a"), F.col("least").alias("b")).union(j.select("a", F.col("least").alias("b"))))
        now = stored(smaller)
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            return now.select(F.col("a").alias("vertex"), F.col("b").alias("root")).union(now.select(F.col("b").alias("vertex"), F.col("b").alias("root")).distinct())
        mark = seen
