"""Reading source tables and writing result tables.

A source directory holds one Parquet dataset per table, named `<table>.parquet`.
Result tables are written as Parquet directories under a target directory; a write
replaces the table and returns a fresh read of what was committed, so later steps
read the stored rows instead of recomputing their lineage.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.session import TARGET_ROOT_SETTING

# Names of the landed and stored tables this library reads.
SALES_FEED = "sales_feed"
SALES_CSV_FILES = "sales_csv_files"
HOLIDAY_CALENDAR = "holiday_calendar"
HOLIDAY_RESPONSES = "holiday_responses"
DWH_FACT_SALES = "dwh_fact_sales"
DWH_DIM_CITIES = "dwh_dim_cities"
DWH_DIM_BRANCHES = "dwh_dim_branches"
DWH_DIM_CUSTOMERS = "dwh_dim_customers"
DWH_DIM_PRODUCTS = "dwh_dim_products"
DWH_DIM_PAYMENT_METHODS = "dwh_dim_payment_methods"
DWH_DIM_TIME = "dwh_dim_time"


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table of `source_dir`."""
    return spark.read.parquet(source_path(source_dir, name))


def new_target(spark: SparkSession) -> str:
    """A new folder for the result tables of one run.

    It lies under the folder the session names in `tillroll.target.dir`, or else
    under the session's warehouse folder, which on a cluster is shared storage. Runs never
    share it, so they can work side by side and results stay readable after later runs.
    """
    root = spark.conf.get(TARGET_ROOT_SETTING, None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/tillroll/run-{uuid.uuid4().hex}"


def table_path(target_dir: str, layer: str, name: str) -> str:
    return f"{target_dir.rstrip('/')}/{layer}/{name}"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace the table at `path` with `df` and return a read of the stored rows."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.parquet(path)


def measures(df: DataFrame) -> list[Column]:
    """Number of rows and two sums over their hashes, whatever order the rows have."""
    cells = F.xxhash64(*(F.col(f"`{c}`") for c in df.columns))
    return [
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.bit_xor(cells), F.lit(0)).alias("mixed"),
        F.coalesce(F.sum(cells % 1_000_003), F.lit(0)).alias("added"),
    ]


def measured(figures) -> tuple[int, str]:
    """Number of rows and content digest from the values of `measures`."""
    return figures["rows"], f"{figures['rows']}:{figures['mixed']}:{figures['added']}"


def write_measured(df: DataFrame, path: str, mode: str = "overwrite") -> tuple[int, str]:
    """Write `df` to the table at `path`; its number of rows and content digest.

    Both are taken while the rows are written, so the table isn't read again.
    """
    seen = Observation()
    df.observe(seen, *measures(df)).write.mode(mode).parquet(path)
    return measured(seen.get)


def stored_measures(df: DataFrame) -> tuple[int, str]:
    """Number of rows and content digest of a stored table, as `write_measured` gives them."""
    return measured(df.agg(*measures(df)).first())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at `path`."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job has made itself in this run."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


@contextmanager
def staged(df: DataFrame, target: str) -> Iterator[DataFrame]:
    """Rows that several steps of one run read, stored under `target` until the run ends.

    Unlike cached rows they outlive a lost executor and take no room on executors.
    """
    path = f"{target.rstrip('/')}/_staged-{uuid.uuid4().hex}"
    df.write.parquet(path)
    try:
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        remove_folder(df.sparkSession, path)


# ---- tables kept by batch ----
#
# A table that users query by file is partitioned by `batch_id`, and a reloaded batch
# overwrites its partition. Side tables are journals instead: every load appends its rows
# and then the list of its batches, and a reader takes each batch from its latest load. A
# load then costs a few files however many batches it has, and one that stops before its
# list is written changes nothing.


def append_batches(rows: DataFrame, loaded: DataFrame, path: str) -> DataFrame:
    """Add a load to the journal at `path`: all batches in `loaded`, with the rows in `rows`.

    Returns the rows of this load as stored.
    """
    load = time.time_ns()
    rows.withColumn("_load", F.lit(load)).write.mode("append").parquet(f"{path}/rows")
    batches = loaded.select("batch_id").distinct()
    batches.withColumn("_load", F.lit(load)).write.mode("append").parquet(f"{path}/loads")
    stored = rows.sparkSession.read.schema(rows.schema.add("_load", "long")).parquet(f"{path}/rows")
    return stored.where(F.col("_load") == load).drop("_load")


def read_journal(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of each batch's latest load, columns in schema order."""
    latest = spark.read.schema("batch_id string, _load long").parquet(f"{path}/loads").groupBy("batch_id").agg(
        F.max("_load").alias("_load")
    )
    rows = spark.read.schema(f"{schema}, _load long").parquet(f"{path}/rows")
    return rows.join(latest, ["batch_id", "_load"], "left_semi").select(*(part.split()[0] for part in schema.split(", ")))


def replace_batches(rows: DataFrame, loaded: DataFrame, path: str) -> None:
    """Replace, for every `batch_id` in `loaded`, the batch's rows at `path` by those of `rows`.

    A stored batch that has no rows now gets one whose `line_no` is null, as a partition
    without any file would keep its earlier rows. `read_batches` leaves such rows out.
    """
    spark = rows.sparkSession
    if exists(spark, path):
        stored = spark.read.schema("batch_id string").parquet(path).distinct()
        emptied = loaded.select("batch_id").join(stored, "batch_id", "left_semi").distinct()
        emptied = emptied.join(rows.select("batch_id").distinct(), "batch_id", "left_anti")
        rows = rows.unionByName(emptied, allowMissingColumns=True)
    replace_partitions(rows, path, ("batch_id",))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a table that `replace_batches` maintains, columns in schema order."""
    stored = spark.read.schema(schema).parquet(path)
    return stored.filter(F.col("line_no").isNotNull()).select(*(part.split()[0] for part in schema.split(", ")))


def replace_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Overwrite only the partitions of `path` that occur in `df`.

    Partitions absent from `df` are left as they are, so reloading one file replaces
    that file's rows and nothing else.

    Rows are rebalanced on `partition_by` before the write: small table partitions are
    written together by one task, one file each, and one that is large, such as a file
    with a third of all rows, is split over several tasks.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format("parquet")
        .save(path)
    )
