"""Intermediate tables and size checks shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.sources.storage import scratch_path

#: Setting by which Spark removes the shuffle files of a query at its end, not when the driver next collects garbage.
REMOVE_SHUFFLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The Parquet table ``table`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps read the files instead of repeating the work, so a lost executor costs only the
    tasks it was running. What was shuffled for the table is removed as soon as it is written.
    """
    path, conf = scratch_path(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(REMOVE_SHUFFLED)
    conf.set(REMOVE_SHUFFLED, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(REMOVE_SHUFFLED, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_enough(df: DataFrame, width: int, limit_mb: int = 64) -> DataFrame:
    """``df`` with a broadcast hint if its rows, of about ``width`` bytes each, fit in ``limit_mb``.

    A larger table comes back without the hint, so that Spark joins it by a shuffle.
    """
    return fitting(df, df.count() * width, limit_mb)


def fitting(df: DataFrame, size: int, limit_mb: int = 64) -> DataFrame:
    """``df`` with a broadcast hint if its ``size`` in bytes is at most ``limit_mb``."""
    return F.broadcast(df) if size <= limit_mb << 20 else df


def joined_with_common(rows: DataFrame, names: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns that ``names`` has for their ``key``; its ``copies`` say how many rows have it.

    Keys of over a thousandth of all rows, of which there are fewer than a thousand, are broadcast, so that
    no task gets all rows of a common key. Both tables must be written ones, as they are read twice.
    """
    total = names.agg(F.sum("copies")).first()[0] or 0
    common = names.where(F.col("copies") * 1000 > total)
    rare = names.where(F.col("copies") * 1000 <= total)
    return rows.join(F.broadcast(common), key).unionByName(
        rows.join(F.broadcast(common.select(key)), key, "left_anti").join(rare, key))
