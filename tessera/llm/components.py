"""Connected components of a link table, computed by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id.

    ``links`` has two id columns ``a`` and ``b``; order, repeats and self-links do not
    matter, rows with a null are ignored. Returns ``id, component`` with one row per id
    that has a link. Every contraction is written to the session's checkpoint folder,
    so a lost executor costs one step, and no neighbour list is ever gathered.
    """
    edges = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a is not null and b is not null and a > b").distinct().checkpoint())
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        large = (both.where("b > a").join(low, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        edges = (large.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b")
                 .unionAll(least.select("a", F.col("low").alias("b"))).distinct().checkpoint())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return (edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .unionAll(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()))
