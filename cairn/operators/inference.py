"""Resampling inference that is repeatable and independent of partitioning.

Randomness comes from NumPy generators seeded by what is drawn for, such as a value or a replicate,
never from a stream whose state depends on how rows are split into tasks. Rows of equal value share
their draws, so that work grows with distinct values, and tasks fold it into partial sums.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Distinct values that one group of a permutation test holds.
VALUES = 4096


def _mix64(z: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser on uint64 arrays (wrapping arithmetic)."""
    with np.errstate(over="ignore"):
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))


def hash_uniforms(seed: int, keys: np.ndarray, reps: np.ndarray) -> np.ndarray:
    """Uniforms in (0, 1), one per (key, replicate): a len(keys) × len(reps) matrix."""
    with np.errstate(over="ignore"):
        k = _mix64(keys.astype(np.uint64) ^ _mix64(np.full(keys.shape, seed, dtype=np.uint64)))
        r = _mix64(reps.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))
        z = _mix64(k[:, None] ^ r[None, :])
    return ((z >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def row_key(df: DataFrame, cols: Sequence[str] | None = None) -> Column:
    """A 64-bit key for each row from its columns (distinct rows give distinct keys almost surely)."""
    return F.xxhash64(*[F.col(c) for c in (cols or df.columns)])


def bootstrap_means(df: DataFrame, value: str, reps: int, seed: int = 1) -> DataFrame:
    """Replicate table (replicate, stat): the mean of ``value`` over resamples with replacement.

    In the Poisson bootstrap every row enters a resample a Poisson(1) number of times, so n rows of equal
    value enter it Poisson(n) times together. One draw per distinct value and replicate is therefore
    enough, however many rows there are. Draws are seeded by (seed, value), not by partition.
    """
    values = df.select(F.col(value).cast("double").alias("x")).where("x is not null").groupBy("x").count()
    values = values.repartition(df.sparkSession.sparkContext.defaultParallelism)

    def fold(batches):
        total, weighted = np.zeros(reps), np.zeros(reps)
        for pdf in batches:
            xs = pdf["x"].to_numpy(np.float64)
            for x, bits, n in zip(xs, xs.view(np.uint64), pdf["count"]):
                times = np.random.Generator(np.random.Philox(key=np.array([seed, bits], np.uint64))).poisson(n, reps)
                total += times
                weighted += x * times
        yield pd.DataFrame({"replicate": np.arange(1, reps + 1, dtype=np.int32), "total": total, "weighted": weighted})

    return values.mapInPandas(fold, "replicate int, total double, weighted double").groupBy("replicate").agg(
        F.try_divide(F.sum("weighted"), F.sum("total")).alias("stat"))


def binomial_share_replicates(spark: SparkSession, n: Column, p: Column, reps: int, seed: int = 1) -> DataFrame:
    """Replicates of the share of successes in ``n`` draws at probability ``p`` (scalar Columns).

    This is exactly the bootstrap distribution of a sample proportion (resampling n rows with
    replacement gives Binomial(n, p̂) successes), so no per-row work is needed per replicate.
    """
    frame = spark.range(1, reps + 1).select(F.col("id").cast("int").alias("replicate"),
                                             n.cast("long").alias("n"), p.cast("double").alias("p"))

    def draw(batches):
        for pdf in batches:
            stats = [
                np.random.default_rng([seed, int(r)]).binomial(int(nn), float(pp)) / nn if nn > 0 else float("nan")
                for r, nn, pp in zip(pdf["replicate"], pdf["n"], pdf["p"])
            ]
            yield pd.DataFrame({"replicate": pdf["replicate"].astype(np.int32), "stat": stats})

    return frame.mapInPandas(draw, "replicate int, stat double")


def percentile_interval(reps: DataFrame, level: float, stat: str = "stat") -> DataFrame:
    """Central percentile interval of a replicate table, with the replicates' mean as the estimate."""
    lo, hi = (1 - level) / 2, (1 + level) / 2
    return reps.agg(
        F.avg(stat).alias("estimate"),
        F.percentile(F.col(stat), lo).alias("lower"),
        F.percentile(F.col(stat), hi).alias("upper"),
    )


def chosen(counts: np.ndarray, size: int, draws: np.random.Generator) -> np.ndarray:
    """How many items of each kind a random choice of ``size`` items holds, all items being equally likely.

    Every item is first taken with the same chance, which costs one binomial draw per kind; what is then
    too much or too little, about the square root of ``size``, is put back or taken in the same way. The
    distribution is exact for any number of items.
    """
    taken, left = np.zeros_like(counts), counts
    while size:
        total = int(left.sum())
        if 2 * size > total:
            return taken + left - chosen(left, total - size, draws)
        more = draws.binomial(left, size / total)
        size -= int(more.sum())
        if size < 0:
            more, size = more - chosen(more, -size, draws), 0
        taken, left = taken + more, left - more
    return taken


def permutation_group_sums(rows: DataFrame, value: str, in_a: Column, reps: int, seed: int = 1) -> DataFrame:
    """(replicate, sum_a): the sum of ``value`` over a random choice of as many rows as ``in_a`` marks.

    Rows of equal value are interchangeable, so each replicate only draws how many rows of each distinct
    value are chosen. Values fall into groups by hash; a first draw splits the choice over the groups, and
    each group splits its part over its values. Draws are seeded by (seed, replicate, group). Only the
    groups' sizes, one number for ``VALUES`` distinct values, pass through the driver.
    """
    counts = rows.groupBy(F.col(value).cast("double").alias("x")).agg(F.count("*").alias("n"), F.count_if(in_a).alias("a"))
    groups = max(1, math.ceil(counts.count() / VALUES))
    counts = counts.withColumn("j", F.pmod(F.xxhash64("x"), F.lit(groups)).cast("int"))
    sizes, size = np.zeros(groups, np.int64), 0
    for r in counts.groupBy("j").agg(F.sum("n").alias("n"), F.sum("a").alias("a")).collect():
        sizes[r["j"]] = r["n"]
        size += r["a"]

    def split(batches):
        for pdf in batches:
            for r in pdf["replicate"]:
                yield pd.DataFrame({"replicate": np.int32(r), "j": np.arange(groups, dtype=np.int32),
                                    "take": chosen(sizes, size, np.random.default_rng([seed, r]))})

    parts = rows.sparkSession.range(1, reps + 1).select(F.col("id").cast("int").alias("replicate")).mapInPandas(
        split, "replicate int, j int, take long")

    def pick(values: pd.DataFrame, takes: pd.DataFrame) -> pd.DataFrame:
        values = values.sort_values("x")
        x, n = values["x"].to_numpy(), values["n"].to_numpy()
        sums = [float(x @ chosen(n, take, np.random.default_rng([seed, r, j])))
                for r, j, take in takes[["replicate", "j", "take"]].itertuples(index=False)]
        return pd.DataFrame({"replicate": takes["replicate"].astype(np.int32), "sum_a": np.array(sums, float)})

    return counts.groupBy("j").cogroup(parts.groupBy("j")).applyInPandas(pick, "replicate int, sum_a double").groupBy(
        "replicate").agg(F.sum("sum_a").alias("sum_a"))


def quota_split(
    df: DataFrame, key: Column, by: Sequence[str], fraction: float, seed: int = 1, name: str = "in_train",
    bits: int = 10,
) -> DataFrame:
    """Mark exactly round-half-even(fraction × group size) rows of each ``by`` group, chosen by hash.

    Rows are ordered within their group by h = hash(seed, key). Counts per (group, top-``bits`` hash
    bucket) locate the bucket holding each group's cut; only rows in that bucket are ranked, so no
    task ever sorts a whole group. The choice depends on the seed and keys, not on partitioning.
    """
    by = list(by)
    h = F.xxhash64(key, F.lit(seed))
    shift = 64 - bits
    d = df.withColumn("_h", h).withColumn("_b", F.shiftrightunsigned(F.col("_h"), shift).cast("int"))
    d = d.withColumn("_hs", F.col("_h").bitwiseXOR(F.lit(-(1 << 63))))  # signed order == unsigned order
    counts = d.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*by).orderBy("_b")
    counts = counts.withColumn("_below", F.coalesce(F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    counts = counts.withColumn("_total", F.sum("_c").over(Window.partitionBy(*by)))
    counts = counts.withColumn("_quota", F.bround(F.col("_total") * F.lit(float(fraction)), 0).cast("long"))
    j = d.join(counts.select(*by, "_b", "_below", "_c", "_quota"), [*by, "_b"], "left")
    all_in = F.col("_below") + F.col("_c") <= F.col("_quota")
    none_in = F.col("_below") >= F.col("_quota")
    cut_rows = j.where(~all_in & ~none_in)
    rk = F.row_number().over(Window.partitionBy(*by, "_b").orderBy("_hs", "_h"))
    ranked = cut_rows.withColumn("_in", (F.col("_below") + rk) <= F.col("_quota"))
    rest = j.where(all_in | none_in).withColumn("_in", all_in)
    out = ranked.unionByName(rest)
    return out.select(*[F.col(c) for c in df.columns], F.col("_in").alias(name))
