"""Session settings the library reads, and the few it supplies when they are unset."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Setting that names the root folder for result tables; unset, results go under the
# session's warehouse folder.
TARGET_ROOT_SETTING = "tillroll.target.dir"


def partition_count(spark: SparkSession) -> int:
    """Partitions for an explicit repartition: the session's shuffle partition count."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder the session or cluster names, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, naming one only when none is set.

    An unset folder is placed under the library's result root (or the session's
    warehouse folder), which a cluster configures as shared storage.
    """
    current = checkpoint_dir(spark)
    sc = spark.sparkContext
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    root = spark.conf.get(TARGET_ROOT_SETTING, None) or spark.conf.get("spark.sql.warehouse.dir")
    folder = f"{root.rstrip('/')}/tillroll/_checkpoints"
    sc.setCheckpointDir(folder)
    return folder
