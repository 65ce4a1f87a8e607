"""Distribution summaries a chart would draw: histograms, normal fits, coverage and Q-Q grids."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.stats import normal_cdf, normal_ppf
from cairn.operators.quantiles import exact_quantiles


def histogram(df: DataFrame, value: str | Column, bins: int = 30, binwidth: float | None = None) -> DataFrame:
    """Counts and densities in equal-width bins centred on whole multiples of the width.

    Width is ``binwidth`` if given, else (max − min) / (bins − 1), and 1 when all values are equal.
    Bin k covers ((k − ½)w, (k + ½)w]; the lowest one also holds its lower edge. Every bin from the minimum's to the maximum's appears, empty
    ones with count 0. The bin grid comes from one aggregate; counting is one grouped pass.
    """
    v = F.col(value) if isinstance(value, str) else value
    x = df.select(v.cast("double").alias("x")).where(F.col("x").isNotNull())
    stats = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n"))
    if binwidth is not None:
        w = F.lit(float(binwidth))
    else:
        w = F.when(F.col("hi") == F.col("lo"), F.lit(1.0)).otherwise((F.col("hi") - F.col("lo")) / F.lit(bins - 1))
    stats = stats.withColumn("w", w)
    w_s = stats.select("w").scalar()
    n_s = stats.select("n").scalar()
    stats = stats.withColumn("first", F.floor(F.col("lo") / F.col("w") - 0.5) + 1)
    k = F.greatest(F.ceil(F.col("x") / w_s - F.lit(0.5)), stats.select("first").scalar())
    counts = x.groupBy(k.alias("k")).agg(F.count(F.lit(1)).alias("count"))
    grid = stats.where(F.col("n") > 0).select(
        F.explode(F.sequence("first", F.greatest("first", F.ceil(F.col("hi") / F.col("w") - 0.5)))).alias("k")
    )
    j = grid.join(counts, "k", "left").withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("long"))
    c = F.col("k") * w_s
    return j.select(
        c.alias("bin_center"), (c - w_s / 2).alias("lower"), (c + w_s / 2).alias("upper"), "count",
        (F.col("count") / (n_s * w_s)).alias("density"),
    )


def normal_density(x: Column, mean: Column, sd: Column) -> Column:
    return F.exp(-((x - mean) ** 2) / (2 * sd * sd)) / (sd * F.lit(math.sqrt(2 * math.pi)))


def normal_fit(df: DataFrame, value: str | Column, bins: int = 30) -> DataFrame:
    """Histogram beside the normal density with the sample mean and sd, at each bin centre."""
    v = F.col(value) if isinstance(value, str) else value
    h = histogram(df, v, bins)
    m = df.agg(F.avg(v.cast("double")).alias("m"), F.stddev_samp(v.cast("double")).alias("s"))
    return h.select("bin_center", "count", "density",
                    normal_density(F.col("bin_center"), m.select("m").scalar(), m.select("s").scalar()).alias("normal_density"))


def sigma_coverage(df: DataFrame, value: str | Column, ks: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Percentage of values within k sample sds of the mean, beside the normal expectation."""
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    x = df.select(v.alias("x")).where(F.col("x").isNotNull())
    m = x.agg(F.avg("x").alias("m"), F.stddev_samp("x").alias("s"))
    z = (F.col("x") - m.select("m").scalar()) / m.select("s").scalar()
    agg = x.agg(*[(100.0 * F.avg((F.abs(z) <= k).cast("double"))).alias(f"w{k}") for k in ks])
    rows = F.array(*[
        F.struct(F.lit(int(k)).alias("k"), F.col(f"w{k}").alias("pct_within"),
                 F.lit(100.0 * (2.0 * normal_cdf(float(k)) - 1.0)).alias("pct_normal"))
        for k in ks
    ])
    return agg.select(F.inline(rows))


def normal_qq(df: DataFrame, value: str | Column, probs: Sequence[float] | None = None) -> DataFrame:
    """Sample quantiles against normal quantiles on a fixed grid, with the line through the quartiles."""
    probs = list(probs) if probs is not None else [round(i / 100, 2) for i in range(1, 100)]
    names = [f"s{i}" for i in range(len(probs))]
    q = exact_quantiles(df, value, list(probs) + [0.25, 0.75], names=names + ["q25", "q75"])
    z25, z75 = normal_ppf(0.25), normal_ppf(0.75)
    slope = (F.col("q75") - F.col("q25")) / F.lit(z75 - z25)
    intercept = F.col("q25") - slope * F.lit(z25)
    rows = F.array(*[
        F.struct(F.lit(float(p)).alias("p"), F.lit(normal_ppf(p)).alias("theoretical"), F.col(nm).alias("sample"),
                 (intercept + slope * F.lit(normal_ppf(p))).alias("line_value"))
        for p, nm in zip(probs, names)
    ])
    return q.select(F.inline(rows))
