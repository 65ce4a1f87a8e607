"""Row selection, ranking and ordering operators that stay distributed.

Every operator here keeps the heavy work inside Spark: thresholds are scalar subqueries
(``DataFrame.scalar()``) that Spark evaluates once and inlines as a literal, and row positions
are assigned from per-partition offsets rather than by pulling rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.sources.storage import materialize

ColumnLike = str | Column


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def kth_value(df: DataFrame, value: ColumnLike, k: int, ascending: bool = False) -> Column:
    """Scalar-subquery Column holding the k-th largest (or smallest) non-null value, ties counted.

    With fewer than k values it is the last value present, so a ``>=`` filter keeps every row.
    The inner plan is a top-k (``TakeOrderedAndProject``): each task keeps k rows, never a full sort.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    v = _col(value).alias("_v")
    order = F.col("_v").asc() if ascending else F.col("_v").desc()
    top = df.select(v).where(F.col("_v").isNotNull()).orderBy(order).limit(k)
    edge = F.max("_v") if ascending else F.min("_v")
    return top.agg(edge).scalar()


def top_k_with_ties(df: DataFrame, value: ColumnLike, k: int, ascending: bool = False) -> DataFrame:
    """Rows whose value is at least the k-th largest (at most the k-th smallest), keeping ties at the cut."""
    cut = kth_value(df, value, k, ascending)
    cond = (_col(value) <= cut) if ascending else (_col(value) >= cut)
    return df.where(cond)


def filter_vs_aggregate(df: DataFrame, value: ColumnLike, agg: Column, op: str = ">") -> DataFrame:
    """Rows whose value compares with an aggregate of the whole input, e.g. above the mean."""
    ref = df.agg(agg).scalar()
    v = _col(value)
    ops = {">": v > ref, ">=": v >= ref, "<": v < ref, "<=": v <= ref, "==": v == ref}
    return df.where(ops[op])


def rows_at_extreme(df: DataFrame, value: ColumnLike, highest: bool = True) -> DataFrame:
    """Rows holding the maximum (or minimum) non-null value, with every tie kept."""
    ref = df.agg(F.max(_col(value)) if highest else F.min(_col(value))).scalar()
    return df.where(_col(value) == ref)


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows 1..n in the given order without moving all rows into one task.

    ``order`` must be a total order (end it with a unique key). Rows are range-partitioned on the
    order and sorted within each partition; each row's position is its offset inside the
    partition plus the number of rows in earlier partitions. The per-partition counts form a table
    with one row per partition, which is the only thing broadcast.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    offsets = sizes.withColumn(
        "_before",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_pid", "_m0", "_before")
    out = ranged.join(F.broadcast(offsets), "_pid")
    pos = (F.col("_before") + F.col("_mid") - F.col("_m0") + 1).alias(name)
    return out.select(pos, *[F.col(c) for c in df.columns])


def rank_small(df: DataFrame, order: Sequence[Column], name: str = "rnk") -> DataFrame:
    """SQL ``RANK()`` over an already reduced table (group results, top-k cuts): gaps after ties."""
    return df.withColumn(name, F.rank().over(Window.orderBy(*order)).cast("int"))


def number_small(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``ROW_NUMBER()`` over an already reduced table, where one task can hold every row."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def semi_join_either(df: DataFrame, key: str, other: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``key`` appears in any of ``cols`` of ``other`` (one semi join, no repeats)."""
    keys = other.select(F.explode(F.array(*[F.col(c) for c in cols])).alias(key)).where(F.col(key).isNotNull())
    return df.join(keys, key, "left_semi")


def natural_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on every column name the two sides share; raises when they share none."""
    shared = [c for c in left.columns if c in right.columns]
    if not shared:
        raise ValueError("natural join needs at least one shared column")
    return left.join(right, shared, how)


def join_suffixed(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner", suffixes: tuple[str, str] = ("_x", "_y")
) -> DataFrame:
    """Join that renames same-named non-key columns with suffixes instead of leaving them ambiguous."""
    clash = [c for c in left.columns if c in right.columns and c not in on]
    lren = left.withColumnsRenamed({c: c + suffixes[0] for c in clash})
    rren = right.withColumnsRenamed({c: c + suffixes[1] for c in clash})
    return lren.join(rren, list(on), how)
