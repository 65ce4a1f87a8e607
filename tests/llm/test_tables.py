from pyspark.sql import functions as F

from cairn.llm.tables import REMOVE_SHUFFLED, stored


def test_stored_tables_leave_no_shuffle_files(spark):
    tracker = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    before, setting = tracker.shuffleStatuses().size(), spark.conf.get(REMOVE_SHUFFLED)
    table = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("rest")).count(), "rests")
    assert table.count() == 7 and spark.conf.get(REMOVE_SHUFFLED) == setting
    assert tracker.shuffleStatuses().size() <= before + 1  # the count's own
