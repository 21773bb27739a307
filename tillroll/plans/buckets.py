"""Invoices and their items stored in matching buckets, so that they join without a shuffle.

Both tables are hashed on `invoice_id` once, when they are written. Every later join or
grouping by invoice reads bucket by bucket where the rows lie. It pays when the same layer is
joined again and again; all lines of one invoice share a bucket, and one task reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

BUCKETED = ("invoices", "invoice_items")
KEY = "invoice_id"
ROWS_PER_BUCKET = 2_000_000  # of the larger table; about 100 MB of Parquet


def bucket_count(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    return max(1, -(-rows // rows_per_bucket))


def bucketed_layer(
    tables: dict[str, DataFrame], database: str, folder: str, rows_per_bucket: int = ROWS_PER_BUCKET
) -> dict[str, DataFrame]:
    """`tables` with both invoice tables replaced by bucketed copies.

    The copies are tables of `database` with their files under `folder`. Fails, changing
    nothing, if the database has a table of either name. Rows without an invoice id are kept.
    """
    spark = next(iter(tables.values())).sparkSession
    buckets = bucket_count(max(tables[name].count() for name in BUCKETED), rows_per_bucket)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    taken = [name for name in BUCKETED if spark.catalog.tableExists(f"`{database}`.`{name}`")]
    if taken:
        raise ValueError(f"database {database} already has {', '.join(taken)}")
    stored = {}
    for name in BUCKETED:
        full = f"`{database}`.`{name}`"
        # As many partitions as buckets, by the same hash: a task writes few files.
        rows = tables[name].hint("rebalance", buckets, KEY)
        rows.write.bucketBy(buckets, KEY).sortBy(KEY).option("path", f"{folder.rstrip('/')}/{name}").saveAsTable(full)
        stored[name] = spark.table(full)
    return tables | stored
