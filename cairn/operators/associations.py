"""How strongly categorical columns go with other columns, for many pairs from one pass over the rows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def category_associations(df: DataFrame, numbers: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """One row per number and category, and per two categories: ``col_x``, ``col_y``, ``n``, ``measure``, ``strength``.

    A number and a category give eta squared, the share of the number's squared deviations that lies
    between categories. Two categories give Cramér's V of their cross table, without correction. Only
    rows where both are present count, and strength is null if either column is constant in them.

    Rows are folded once into one row per combination of categories, with sums for every number; all
    pairs are worked out from these. Numbers are measured from their overall mean, which keeps the sums
    of squares exact enough.
    """
    means = df.agg(*[F.avg(c).alias(c) for c in numbers]).first()
    off = {c: F.col(c).cast("double") - F.lit(float(means[c] or 0)) for c in numbers}
    cells = df.groupBy(*categories).agg(F.count("*").alias("_rows"), *[
        F.struct(F.count(c).alias("n"), F.sum(off[c]).alias("s"), F.sum(off[c] * off[c]).alias("q"),
                 F.min(off[c]).alias("low"), F.max(off[c]).alias("high")).alias(f"_{c}") for c in numbers])

    def level(column: str) -> Column:
        return F.col(column).cast("string")

    mixed = [F.struct(F.lit(x).alias("col_x"), F.lit(y).alias("col_y"), level(y).alias("level"), F.col(f"_{x}").alias("part"))
             for x in numbers for y in categories]
    crossed = [F.struct(F.lit(x).alias("col_x"), F.lit(y).alias("col_y"), level(x).alias("level_x"), level(y).alias("level_y"), F.col("_rows").alias("k"))
               for x, y in combinations(categories, 2)]

    levels = cells.select(F.inline(F.array(*mixed))).where("level is not null and part.n > 0").groupBy("col_x", "col_y", "level").agg(
        *[F.sum(f"part.{c}").alias(c) for c in "nsq"], F.min("part.low").alias("low"), F.max("part.high").alias("high"))
    spread = F.sum("q") - F.sum("s") * F.sum("s") / F.sum("n")
    between = F.sum(F.col("s") * F.col("s") / F.col("n")) - F.sum("s") * F.sum("s") / F.sum("n")
    eta = levels.groupBy("col_x", "col_y").agg(F.sum("n").alias("n"), F.lit("eta_squared").alias("measure"), F.when(
        (F.max("high") > F.min("low")) & (F.count("*") > 1), between / spread).alias("strength"))
    if len(categories) < 2:
        return _bounded(eta)

    table = cells.select(F.inline(F.array(*crossed))).where("level_x is not null and level_y is not null").groupBy(
        "col_x", "col_y", "level_x", "level_y").agg(F.sum("k").alias("k"))
    across, down = [Window.partitionBy("col_x", "col_y", side) for side in ("level_x", "level_y")]
    share = F.col("k") * F.col("k") / (F.sum("k").over(across) * F.sum("k").over(down))
    least = F.least(F.count_distinct("level_x"), F.count_distinct("level_y")) - 1
    cramer = table.withColumn("share", share).groupBy("col_x", "col_y").agg(
        F.sum("k").alias("n"), F.lit("cramers_v").alias("measure"),
        F.when(least > 0, F.sqrt(F.greatest(F.sum("share") - 1, F.lit(0.0)) / least)).alias("strength"))
    return _bounded(eta.union(cramer))


def _bounded(pairs: DataFrame) -> DataFrame:
    """Strengths with rounding errors beyond 0 and 1 taken off."""
    return pairs.withColumn("strength", F.when(F.col("strength").isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), "strength"))))
