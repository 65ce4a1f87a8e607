"""Where jobs keep what they write: checkpoints and intermediate or result tables.

Everything lives under the folder the cluster names in ``spark.checkpoint.dir`` (a shared file
system), so a lost executor never takes written data with it. Only a local-mode session with no
such setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables; set on the SparkContext as well."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured
    if current is not None:
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="cairn-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: write ``df`` once to the shared folder and read it back with its partitioning.

    Used where two branches of a plan must see exactly the same partitions (for example offsets
    computed from ``spark_partition_id``), and to cut long lineages.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for a table this run writes."""
    return os.path.join(checkpoint_root(spark), "tables", f"{name}-{uuid.uuid4().hex[:12]}")
