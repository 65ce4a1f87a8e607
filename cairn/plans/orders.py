"""Line items by who ordered them and how urgently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.sources.tables import load


def orders_by_segment_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of all line items per market segment and order priority.

    Items are counted per order, then per customer, before each join, so that no join sees single items.
    Items without an order or customer count under null.
    """
    items = load(spark, base_dir, "lineitem")
    orders = load(spark, base_dir, "orders").select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey", "o_orderpriority")
    customers = load(spark, base_dir, "customer").select(F.col("c_custkey").alias("o_custkey"), "c_mktsegment")
    per_order = items.groupBy("l_orderkey").agg(F.count("*").alias("n"))
    per_customer = per_order.join(orders, "l_orderkey", "left").groupBy("o_custkey", "o_orderpriority").agg(F.sum("n").alias("n"))
    return per_customer.join(customers, "o_custkey", "left").groupBy("c_mktsegment", "o_orderpriority").agg(
        F.sum("n").alias("n_items")).withColumn("share", F.col("n_items") / items.agg(F.count("*")).scalar())


ORDERS_BY_SEGMENT_SHARE_SQL = """
SELECT c_mktsegment, o_orderpriority, count(*) AS n_items, count(*) / (SELECT count(*) FROM lineitem) AS share
FROM lineitem LEFT JOIN orders ON o_orderkey = l_orderkey LEFT JOIN customer ON c_custkey = o_custkey
GROUP BY ALL
"""
