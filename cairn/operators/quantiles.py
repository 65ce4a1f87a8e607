"""Exact and approximate quantiles that do not gather a column into one task.

``exact_quantiles`` reduces the column to (value, multiplicity) pairs, range-partitions them by value,
and gives every distinct value the number of rows below it (a distributed prefix sum). The order
statistics at positions ``1 + (n - 1) p`` are then read off in one aggregate and interpolated
linearly, as R's default quantile type does. Nothing holds more than one range partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.sources.storage import materialize


def prefix_sums(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    weight: str,
    name: str = "_before",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = sum of ``weight`` over rows of the same ``by`` group that sort strictly before.

    ``order`` must be unique within a group. Rows are range-partitioned on (by, order); a running sum
    inside each partition plus the totals of earlier partitions of the same group gives the prefix.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in by] + [F.col(order)]
    ranged = materialize(df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local",
        F.coalesce(
            F.sum(weight).over(
                Window.partitionBy("_pid", *by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    sizes = ranged.groupBy("_pid", *by).agg(F.sum(weight).alias("_psum"))
    offsets = sizes.withColumn(
        "_poff",
        F.coalesce(
            F.sum("_psum").over(Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_psum")
    joined = local.join(offsets, ["_pid", *by], "left") if by else local.join(F.broadcast(offsets), "_pid")
    return joined.withColumn(name, F.col("_local") + F.col("_poff")).drop("_pid", "_local", "_poff")


def exact_quantiles(
    df: DataFrame,
    value: str | Column,
    probs: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``by`` group: ``n`` (non-null values) and one column per probability.

    Quantiles interpolate between order statistics at position ``1 + (n - 1) p``; all are null for a
    group without values (such a group then does not appear, unless it has no ``by`` keys).
    """
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    v = F.col(value) if isinstance(value, str) else value
    vals = df.select(*[F.col(c) for c in by], v.cast("double").alias("_v")).where(F.col("_v").isNotNull())
    counts = vals.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_cnt"))
    cum = prefix_sums(counts, by, "_v", "_cnt")
    if by:
        cum = cum.join(cum.groupBy(*by).agg(F.sum("_cnt").alias("_n")), list(by), "inner")
    else:
        cum = cum.withColumn("_n", counts.agg(F.sum("_cnt")).scalar())
    aggs: list[Column] = [F.first("_n").alias("n")]
    for p, nm in zip(probs, names):
        h = F.lit(1.0) + (F.col("_n") - 1) * F.lit(float(p))
        lo, hi = F.floor(h), F.ceil(h)
        covers_lo = (F.col("_before") < lo) & (lo <= F.col("_before") + F.col("_cnt"))
        covers_hi = (F.col("_before") < hi) & (hi <= F.col("_before") + F.col("_cnt"))
        aggs += [
            F.max(F.when(covers_lo, F.col("_v"))).alias(f"_{nm}_lo"),
            F.max(F.when(covers_hi, F.col("_v"))).alias(f"_{nm}_hi"),
            F.first(h - lo).alias(f"_{nm}_frac"),
        ]
    reduced = cum.groupBy(*by).agg(*aggs) if by else cum.agg(*aggs)
    outs = [F.col(c) for c in by] + [F.col("n").cast("long").alias("n")]
    for nm in names:
        lo_v, hi_v, fr = F.col(f"_{nm}_lo"), F.col(f"_{nm}_hi"), F.col(f"_{nm}_frac")
        outs.append((lo_v + (hi_v - lo_v) * fr).alias(nm))
    out = reduced.select(*outs)
    if not by:
        out = out.withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    return out


def exact_quantile(df: DataFrame, value: str | Column, p: float) -> Column:
    """Scalar-subquery Column with the exact interpolated ``p`` quantile of a column."""
    return exact_quantiles(df, value, [p], names=["q"]).select("q").scalar()


def approx_quantiles(df: DataFrame, value: str | Column, probs: Sequence[float], by: Sequence[str] = (),
                     names: Sequence[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """Mergeable-sketch quantiles (``percentile_approx``): rank error about 1/accuracy, no interpolation."""
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    v = F.col(value) if isinstance(value, str) else value
    arr = F.percentile_approx(v.cast("double"), list(probs), accuracy).alias("_qs")
    red = df.groupBy(*by).agg(arr) if by else df.agg(arr)
    return red.select(*[F.col(c) for c in by], *[F.col("_qs")[i].alias(nm) for i, nm in enumerate(names)])
