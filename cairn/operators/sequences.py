"""Ordered per-entity sequence operators that survive a hot entity.

A window partitioned by entity alone sends all of one entity's rows to one task; when one key
holds a large share of the table that task dominates the job. These operators partition by
(entity, time bucket) instead, and pass what must cross a bucket boundary through a small
table with one row per entity and bucket, whose per-entity windows are bounded by the number of
buckets rather than the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(
    df: DataFrame,
    entity: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    carry: Sequence[str],
    prefix: str = "next_",
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the entity's next row in ``order``.

    ``order`` must totally order an entity's rows and ``bucket`` must not decrease along it (for
    example the day of a timestamp that leads ``order``). The last row of an entity gets nulls.
    """
    entity, order, carry = list(entity), list(order), list(carry)
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*entity, "_bucket").orderBy(*order)
    b = b.withColumn("_nxt", F.lead(F.struct(*[F.col(c) for c in carry])).over(w))
    firsts = b.groupBy(*entity, "_bucket").agg(
        F.min(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_c_{c}") for c in carry])).alias("_first")
    )
    follow = firsts.select(
        *entity, "_bucket", F.lead("_first").over(Window.partitionBy(*entity).orderBy("_bucket")).alias("_follow")
    )
    j = b.join(follow, [*entity, "_bucket"], "left")
    nexts = [
        F.when(F.col("_nxt").isNotNull(), F.col("_nxt")[c]).otherwise(F.col("_follow")[f"_c_{c}"]).alias(prefix + c)
        for c in carry
    ]
    return j.select(*[F.col(c) for c in df.columns], *nexts)


def flag_walk(
    df: DataFrame,
    entity: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    opens: Column,
    closes: Column,
) -> DataFrame:
    """Walk each entity's rows with an on/off flag that starts off; add ``_flag_before`` and ``_skipped``.

    With the flag off, an opening row is skipped and turns the flag on; other rows count. With the
    flag on, every row is skipped and a closing row turns the flag off. As a transition each row is
    set (opens only), reset (closes only), toggle (both) or nothing, so the flag before a row is a
    prefix composition of transitions: the last set/reset, flipped once per toggle after it. That
    composition is computed inside (entity, bucket) windows and across buckets on a per-bucket
    summary table, never over all of an entity's rows at once.
    """
    entity, order = list(entity), list(order)
    kind = (
        F.when(opens & closes, F.lit("T"))
        .when(opens, F.lit("S"))
        .when(closes, F.lit("R"))
        .otherwise(F.lit("N"))
    )
    b = df.withColumn("_bucket", bucket).withColumn("_kind", kind)
    w = Window.partitionBy(*entity, "_bucket").orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    is_toggle = (F.col("_kind") == "T").cast("long")
    sr = F.col("_kind").isin("S", "R")
    b = b.withColumn("_tog_before", F.coalesce(F.sum(is_toggle).over(before), F.lit(0)))
    b = b.withColumn(
        "_last_sr",
        F.last(F.when(sr, F.struct((F.col("_kind") == "S").alias("on"), F.col("_tog_before").alias("t"))), True).over(before),
    )
    # Per-bucket summary: the bucket's own composed transition.
    summ = b.groupBy(*entity, "_bucket").agg(
        F.sum(is_toggle).alias("_tog_total"),
        F.max_by(F.struct((F.col("_kind") == "S").alias("on"), F.col("_tog_before").alias("t")),
                 F.when(sr, F.struct(*[F.col(c) for c in order]))).alias("_bucket_sr"),
        F.max(sr.cast("int")).alias("_has_sr"),
    )
    summ = summ.withColumn(
        "_sr_state",  # state right after the bucket's last set/reset, carried to the bucket end
        F.when(F.col("_has_sr") == 1,
               F.col("_bucket_sr.on") != ((F.col("_tog_total") - F.col("_bucket_sr.t")) % 2 == 1)),
    ).withColumn("_tog_after_sr", F.when(F.col("_has_sr") == 1, F.col("_tog_total") - F.col("_bucket_sr.t")))
    wb = Window.partitionBy(*entity).orderBy("_bucket")
    prev = wb.rowsBetween(Window.unboundedPreceding, -1)
    summ = summ.withColumn("_cum_tog", F.coalesce(F.sum("_tog_total").over(prev), F.lit(0)))
    summ = summ.withColumn(
        "_last_b", F.last(F.when(F.col("_has_sr") == 1, F.struct(F.col("_sr_state").alias("s"), F.col("_cum_tog").alias("c"), F.col("_tog_total").alias("tt"))), True).over(prev)
    )
    # Toggles strictly after the last set/reset of earlier buckets and before this bucket.
    enter = F.when(
        F.col("_last_b").isNull(), (F.col("_cum_tog") % 2) == 1
    ).otherwise(
        F.col("_last_b.s") != (((F.col("_cum_tog") - F.col("_last_b.c") - F.col("_last_b.tt")) % 2) == 1)
    )
    summ = summ.select(*entity, "_bucket", enter.alias("_enter"))
    j = b.join(summ, [*entity, "_bucket"], "left")
    flag_before = F.when(
        F.col("_last_sr").isNotNull(),
        F.col("_last_sr.on") != (((F.col("_tog_before") - F.col("_last_sr.t")) % 2) == 1),
    ).otherwise(F.col("_enter") != ((F.col("_tog_before") % 2) == 1))
    j = j.withColumn("_flag_before", flag_before)
    j = j.withColumn("_skipped", F.col("_flag_before") | opens)
    return j.select(*[F.col(c) for c in df.columns], "_flag_before", "_skipped")


def is_subsequence(arr: Column, pattern: Sequence) -> Column:
    """True if ``pattern`` occurs in ``arr`` in order, gaps allowed (greedy pointer in one pass)."""
    pat = F.array(*[F.lit(p) for p in pattern])
    m = len(pattern)
    walk = F.aggregate(
        arr,
        F.lit(0),
        lambda acc, x: F.when((acc < m) & (x == F.element_at(pat, acc + 1)), acc + 1).otherwise(acc),
    )
    return walk == m


def contains_all(arr: Column, pattern: Sequence) -> Column:
    """True if ``arr`` holds every element of ``pattern`` at least as often as ``pattern`` does."""
    pat = F.array(*[F.lit(p) for p in pattern])
    return F.forall(
        F.array_distinct(pat),
        lambda p: F.size(F.filter(arr, lambda x: x == p)) >= F.size(F.filter(pat, lambda q: q == p)),
    )


def compare_sequences(a: Column, b: Column) -> Column:
    """'identical' if equal element by element, 'reordered' if the same multiset, else 'different'."""
    return (
        F.when(a == b, F.lit("identical"))
        .when(F.array_sort(a) == F.array_sort(b), F.lit("reordered"))
        .otherwise(F.lit("different"))
    )


def running_totals(df: DataFrame, entity: Sequence[str], order: str, bucket: Column, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the entity's rows up to and including this one in ``order``.

    ``order`` must be unique within an entity and ``bucket`` must not decrease along it. Each bucket is
    summed on its own and starts from the total of the entity's earlier buckets.
    """
    entity = list(entity)
    rows = df.withColumn("_bucket", bucket)
    totals = rows.groupBy(*entity, "_bucket").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*entity).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*entity, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*entity, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn(name, F.sum(value).over(within)).join(starts, [*entity, "_bucket"]).select(
        *df.columns, (F.col(name) + F.col("_start")).alias(name))
