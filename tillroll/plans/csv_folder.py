"""Loading a folder of landed CSV files bit by bit: each run takes the files not loaded before.

A file is known by its path and modification time. A run reads the texts of new files only,
replaces the raw rows of the batches whose latest delivery is among them, and then adds the
files to the log. A run that stops before that is repeated as a whole by the next one, which
replaces the same batches again, so no file is lost or loaded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import warehouse
from tillroll.sources.feed import parse_lines
from tillroll.sources.landed_csv import latest_files, lines_by_path
from tillroll.sources.tables import exists, staged, table_path

LOG_SCHEMA = (
    "path string, modified_at timestamp, run int, lines long, valid_lines long, rejected_lines long, "
    "loaded_at timestamp"
)


def _log_path(target: str) -> str:
    return table_path(target, warehouse.RAW_LAYER, "loaded_files")


def loaded_files(spark: SparkSession, target: str) -> DataFrame:
    """Every file loaded so far, with the run that loaded it and its lines."""
    path = _log_path(target)
    return spark.read.schema(LOG_SCHEMA).parquet(path) if exists(spark, path) else spark.createDataFrame([], LOG_SCHEMA)


def load_new_files(files: DataFrame, target: str) -> int | None:
    """Load those of `files` (path, modified_at, content) that no run has loaded yet.

    Returns the number of the run, or None if there was nothing to load. Of several
    deliveries of one file name only the latest has rows in the raw table, whichever run
    loaded it. Fails without changing anything if a new file lacks a sale column.
    """
    spark = files.sparkSession
    log = loaded_files(spark, target)
    new = files.join(log.select("path", "modified_at"), ["path", "modified_at"], "left_anti")
    if new.select("path").isEmpty():
        return None
    run, loaded_at = (log.agg(F.max("run")).first()[0] or 0) + 1, warehouse.run_time()
    listed = new.select("path", "modified_at")
    with staged(parse_lines(lines_by_path(new)).withColumnRenamed("batch_id", "path"), target) as parsed:
        known = log.select("path", "modified_at").union(listed)
        counting = latest_files(known).join(listed, ["path", "modified_at"], "left_semi")
        rows = parsed.join(counting.select("path", "batch_id", F.col("modified_at").alias("received_at")),
                           ["path", "received_at"])
        warehouse.store_lines(rows, loaded_at, warehouse.raw_path(target), warehouse.quarantine_path(target), counting)
        counts = parsed.groupBy("path", F.col("received_at").alias("modified_at")).agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(F.col("reject_reason").isNull()).alias("valid_lines")
        )
        numbers = {c: F.coalesce(c, F.lit(0)) for c in ("lines", "valid_lines")}
        listed.join(counts, ["path", "modified_at"], "left").select(
            "path", "modified_at", F.lit(run).alias("run"), numbers["lines"].alias("lines"),
            numbers["valid_lines"].alias("valid_lines"),
            (numbers["lines"] - numbers["valid_lines"]).alias("rejected_lines"),
            F.lit(loaded_at).alias("loaded_at"),
        ).coalesce(1).write.mode("append").parquet(_log_path(target))
    return run


def file_report(spark: SparkSession, target: str) -> DataFrame:
    """Each loaded file with its run and lines, and whether its delivery is the one that counts."""
    log = loaded_files(spark, target)
    current = latest_files(log.select("path", "modified_at")).select("path", "modified_at", F.lit(True).alias("current"))
    return log.join(current, ["path", "modified_at"], "left").select(
        "path", "run", "lines", "valid_lines", "rejected_lines", F.coalesce("current", F.lit(False)).alias("is_current")
    )
