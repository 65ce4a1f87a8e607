"""Posts per day and hashtag, kept current while post files stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.text import hashtag_list
from cairn.sources.tables import SCHEMAS
from cairn.streaming.upserts import current_rows, epoch_appender

KEYS = ["date", "hashtag"]


def run_daily_hashtags(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                       files_per_trigger: int = 1) -> None:
    """Process every post file now in ``source_dir`` and stop; counts are upserted by (date, hashtag).

    The running count per key is the stream's state, one row per output row. Each post contributes
    each of its distinct tags once.
    """
    stream = (
        spark.readStream.schema(SCHEMAS["posts"]).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
        .where(F.col("hashtags").isNotNull())
    )
    tags = stream.select(F.to_date("created_at").alias("date"), F.explode(hashtag_list(F.col("hashtags"))).alias("hashtag"))
    counts = tags.groupBy("date", "hashtag").agg(F.count(F.lit(1)).alias("n_posts"))
    query = (
        counts.writeStream.outputMode("update").foreachBatch(epoch_appender(target, KEYS))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def daily_hashtags(spark: SparkSession, target: str) -> DataFrame:
    """The current (date, hashtag) counts written by ``run_daily_hashtags``."""
    return current_rows(spark, target, KEYS, ["n_posts"])
