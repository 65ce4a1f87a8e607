"""Departures per station and hour, kept current while trip files stream in, however late a trip arrives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.sources.tables import SCHEMAS


#: Trips that one task compares when repeated rows are dropped.
TASK_TRIPS = 250_000


def distinct_trips(trips: DataFrame) -> DataFrame:
    """``trips`` without repeated rows, spread over more tasks the more trips there are."""
    return trips.repartition(trips.count() // TASK_TRIPS + 1, *trips.columns).distinct()


def hour_start(time: Column) -> Column:
    """The full hour of a local time, whatever the session's time zone."""
    return F.make_timestamp_ntz(F.year(time), F.month(time), F.day(time), F.hour(time), F.lit(0), F.lit(0))


def run_hourly_departures(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                          files_per_trigger: int = 1) -> None:
    """Process every trip file now in ``source_dir`` (oldest first) and stop; rerun to pick up new files.

    Each batch adds its trips to those kept by month under ``target`` and counts the days it touches again,
    so a late trip costs a read of its own month and none is ever dropped. Exact repeated rows count once,
    also when their copies arrive years apart. A batch that is repeated after a stop, or by a new
    ``checkpoint``, adds only such copies. Trips without a start time belong to no hour.
    """

    def take_in(batch: DataFrame, _: int) -> None:
        trips = batch.where("start_time is not null").withColumn("month", F.trunc("start_time", "month"))
        days = [r.day for r in trips.select(F.to_date("start_time").alias("day")).distinct().collect()]
        trips.hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(f"{target}/trips")
        kept = batch.sparkSession.read.schema(T.StructType([*batch.schema.fields, T.StructField("month", T.DateType())])).parquet(
            f"{target}/trips")
        touched = F.col("month").isin({day.replace(day=1) for day in days}) & F.to_date("start_time").isin(days)
        distinct_trips(kept.where(touched)).groupBy(hour_start(F.col("start_time")).alias("window_start"), "start_station").agg(
            F.count("*").alias("departures")).write.mode("append").parquet(f"{target}/departures")

    stream = spark.readStream.schema(SCHEMAS["bike_trips"]).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
    stream.writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start().awaitTermination()


def hourly_departures(spark: SparkSession, target: str) -> DataFrame:
    """The current departures under ``target``: trips are only ever added, so an hour's highest count is its latest."""
    return spark.read.parquet(f"{target}/departures").groupBy("window_start", "start_station").agg(F.max("departures").alias("departures"))
