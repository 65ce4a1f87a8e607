"""A keyed upsert table kept as an append-only log of micro-batch results.

Each micro-batch appends its rows tagged with the batch's epoch; the current table is, per key, the
row of the highest epoch. Appends go through Spark's commit protocol, and a replayed epoch carries
the same rows again, so a restart from the stream checkpoint neither loses nor doubles anything,
and no file is ever rewritten or removed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def epoch_appender(target: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends a batch's upserts, tagged with its epoch, to ``target``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.withColumn("_epoch", F.lit(int(epoch_id))).write.mode("append").parquet(target)

    return write


def current_rows(spark: SparkSession, target: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The current table: for each key, the values written by the latest epoch."""
    log = spark.read.parquet(target)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_epoch")).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[v].alias(v) for v in values])
