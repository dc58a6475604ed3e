"""Sinks: where jobs write their tables, and how labelled outputs are laid out.

Jobs write under the session's ``spark.checkpoint.dir`` -- on a cluster that is the
shared, fault-tolerant folder every executor can reach.  Only a local session that has
no such setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and stream checkpoints.

    Read from ``spark.checkpoint.dir``.  A local session without it gets a new folder,
    which is then also set as the session's checkpoint folder; a cluster session
    without it is an error, since a machine-local folder is not shared.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a shared folder before running jobs")
    root = tempfile.mkdtemp(prefix="sequin-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name``."""
    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by=None) -> str:
    """Write ``df`` as Parquet, replacing whatever is at ``path``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    w.parquet(path)
    return path


def write_parts(parts: dict[str, DataFrame], path: str, partition_by: str) -> str:
    """Write each DataFrame as one partition, named by its key. One write of their union would first sort all rows."""
    for value, df in parts.items():
        df.write.mode("overwrite").parquet(f"{path}/{partition_by}={value}")
    return path


def read_table(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """A table that a job wrote, which has no files if the job had no rows."""
    return spark.read.schema(columns).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: str, values: list) -> str:
    """Replace the partitions of all ``values``, also those without rows; others at ``path`` stay."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for value in values:
            part = df.where(F.col(partition_by) == F.lit(value)).drop(partition_by)
            part.write.mode("overwrite").parquet(f"{path}/{partition_by}={value}")
    finally:
        df.unpersist()
    return path
