"""Intermediate tables in the cluster's shared folder.

Iterative jobs cut their lineage by writing a table and reading it back. The tables lie
under the folder that `spark.checkpoint.dir` names, so every executor sees them and a
lost executor costs no more than its running tasks.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import ensure_checkpoint_dir


# With this setting Spark deletes a query's shuffle files as soon as the query has ended.
# What Scratch has written is read back, so nothing needs those files again.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
_writes = 0  # at work at this moment
_before = "false"


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """The setting on while any write is at work, then as it was before the first of them."""
    global _writes, _before
    with _lock:
        if not _writes:
            _before = spark.conf.get(SHUFFLE_CLEANUP, "false")
            spark.conf.set(SHUFFLE_CLEANUP, "true")
        _writes += 1
    try:
        yield
    finally:
        with _lock:
            _writes -= 1
            if not _writes:
                spark.conf.set(SHUFFLE_CLEANUP, _before)


class Scratch:
    """A new folder of intermediate tables for one run of one job."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"
        self._tables: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write `df` once and return a read of the stored rows."""
        path = f"{self.root}/{name}"
        with _shuffle_cleanup(self.spark):
            df.write.parquet(path)
        self._tables.add(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this object wrote and that no later step reads."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in (f"{self.root}/{name}" for name in names):
            if path in self._tables:
                target = jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(conf).delete(target, True)
                self._tables.discard(path)
