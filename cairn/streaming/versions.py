"""Tables that change by whole new versions, so that a stopped job leaves the last one as it was."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> tuple[int, str] | None:
    """Number and folder of the newest complete version under ``root``, or of the newest one below ``before``."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(root)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return None
    found = []
    for status in files.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v-") and files.exists(hadoop.Path(status.getPath(), "_SUCCESS")):
            found.append((int(name.split("-")[1]), status.getPath().toString()))
    return max((v for v in found if before is None or v[0] < before), default=None)


def write_version(df: DataFrame, root: str, number: int) -> str:
    """Write ``df`` as version ``number`` in a folder of its own, which counts once Spark has committed it."""
    path = f"{root.rstrip('/')}/v-{number:012d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path
