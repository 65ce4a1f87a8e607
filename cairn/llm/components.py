"""Connected groups of a link table, found by joins and sums only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.tables import stored


def connected_groups(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach.

    ``links`` has the columns ``a`` and ``b`` in any order and number. Returns ``node`` and ``root``
    for every node that is not its own root. Alternates two steps until nothing changes: each node
    hands its larger neighbours, then its smaller ones, to the smallest node around it. Links are
    replaced, never multiplied, and no group is gathered in one place.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.union(links.select("b", "a"))
        around = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(around, "a").where("b > a and b > low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        below = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(below, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")), F.struct("a", F.col("low").alias("b")))).alias("link"))
        links = stored(smaller.select("link.*").where("a > b").distinct(), "links")
