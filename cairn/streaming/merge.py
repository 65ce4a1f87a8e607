"""Keep one current row per key, merged from batches in any order.

The winner for a key is the row that is greatest in a fixed total order (latest date, then
highest price with null lowest, then the lowest remaining columns in column order). Picking a
maximum is associative, commutative and idempotent, so merging batches in any order, or the
same batch twice, gives the table a single pass would. The pick is an ordinary ``min`` aggregate
over a struct that encodes that order, so it combines map-side and never gathers a key's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.streaming.versions import latest_version, write_version


def latest_per_key(df: DataFrame, key: str = "id", ts: str = "date", value: str = "price") -> DataFrame:
    """One row per ``key``: latest ``ts``; then highest ``value`` (null lowest); then lowest other columns."""
    others = [c for c in df.columns if c != key]
    order_key = F.struct(
        (-F.unix_micros(F.col(ts).cast("timestamp"))).alias("_t"),
        F.coalesce(-F.col(value), F.lit(float("inf"))).alias("_v"),
        *[F.col(c).alias(f"_c{i}") for i, c in enumerate(others)],
    )
    best = df.groupBy(key).agg(F.min(order_key).alias("_best"))
    return best.select(F.col(key), *[F.col("_best")[f"_c{i}"].alias(c) for i, c in enumerate(others)]).select(*df.columns)


def merge_batch(current: DataFrame | None, batch: DataFrame, key: str = "id") -> DataFrame:
    """The current table after merging ``batch`` into it (re-merging the same batch changes nothing)."""
    combined = batch if current is None else current.unionByName(batch)
    return latest_per_key(combined, key)


def merge_into(spark: SparkSession, table_root: str, batch: DataFrame, key: str = "id") -> str:
    """Merge ``batch`` into the versioned table under ``table_root``; returns the new version's path.

    Each merge writes a complete new version through Spark's commit protocol and never edits an older
    one, so a stopped merge leaves the previous version intact.
    """
    version = latest_version(spark, table_root)
    current = spark.read.parquet(version[1]) if version else None
    return write_version(merge_batch(current, batch, key), table_root, version[0] + 1 if version else 1)
