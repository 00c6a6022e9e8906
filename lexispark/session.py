"""Session-level helpers: the shared work folder and the recommended settings.

Jobs that must survive executor loss cut lineage with reliable checkpoints or
write intermediate tables. Both go under the folder the cluster names in
``spark.checkpoint.dir``. On a local master with nothing configured a private
folder is created once per application; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set and the master is local, a private folder is created and
    registered as the checkpoint folder; on a cluster a missing setting is an
    error, because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir() or path
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        path = tempfile.mkdtemp(prefix="lexispark-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir() or path
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_utc(spark: SparkSession) -> None:
    """Status times are UTC; pin the session zone so timestamps print as such."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def spread(df: DataFrame) -> DataFrame:
    """Give a thinly partitioned input one partition per core before heavy per-row work.

    A small table stored as one row group scans as one or two tasks; large
    inputs already have many partitions and pass through without a shuffle.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
