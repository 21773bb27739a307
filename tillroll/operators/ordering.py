"""Order-dependent operators that must not funnel a table through one task.

A global `row_number()` or a running sum over a window without a partition key sends
every row to a single task. Instead the rows are range-partitioned on the order key,
so each partition holds one contiguous slice of the global order, numbered locally,
and shifted by the sizes of the slices before it. The table of slice sizes has one
row per partition, so broadcasting it is bounded by the partition count.

The numbered slices are checkpointed before the slice sizes are taken: range bounds
are sampled per plan, so the local numbers and the sizes must come from the same
stored rows, which also keeps them consistent if a task or an executor is lost. An
input that is not a plain read of stored data is kept (memory, then disk) while it is
sampled and numbered, so it is computed once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir, partition_count

# The low 33 bits of monotonically_increasing_id() count rows within a partition.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def _cols(names) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def numbered_slices(df: DataFrame, order: list, partitions: int | None = None, stored: bool = False) -> DataFrame:
    """Range-partition `df` on `order`, sort each slice, and number rows locally.

    Adds `_slice` (the slice index, which follows the global order) and `_pos` (0-based
    position in the slice). The result is checkpointed. `stored` says `df` is a plain
    read of stored data, which is cheap to read twice (once to sample the ranges).
    """
    spark: SparkSession = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or partition_count(spark)
    source = df if stored else df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ordered = source.repartitionByRange(n, *_cols(order)).sortWithinPartitions(*_cols(order))
        tagged = ordered.select(
            "*",
            F.spark_partition_id().alias("_slice"),
            (F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_IN_PARTITION_MASK))).alias("_pos"),
        )
        return tagged.checkpoint(eager=True)
    finally:
        if not stored:
            source.unpersist()


def _with_ids(slices: DataFrame, columns: list[str], id_col: str, start: int) -> DataFrame:
    """Rows of numbered slices with their place in the whole order, counted from `start`."""
    sizes = slices.groupBy("_slice").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    return slices.join(F.broadcast(offsets), "_slice").select(
        (F.lit(start).cast("bigint") + F.col("_offset") + F.col("_pos")).alias(id_col), *columns
    )


def assign_row_ids(df: DataFrame, order: list, id_col: str, start: int = 0, stored: bool = False) -> DataFrame:
    """Number rows `start, start + 1, ...` without gaps in the order of `order`.

    `order` should be unique per row for the numbering to be reproducible; `stored`
    says `df` is a plain read of stored data (see `numbered_slices`).
    """
    return _with_ids(numbered_slices(df, order, stored=stored), df.columns, id_col, start)


def store_numbered(
    df: DataFrame, order: list, id_col: str, path: str, partitions: int | None = None,
    seen: Observation | None = None, figures: tuple[Column, ...] = (),
) -> DataFrame:
    """Write `df` in the order of `order` to `path`; read it back numbered from 0 without gaps.

    For several tables that need the same numbers: the rows are sorted once, and every
    reader takes only the columns it needs. `df` is a plain read of stored data. `seen` gets
    the aggregates `figures` of the rows while they are written.
    """
    n = partitions or partition_count(df.sparkSession)
    rows = df.repartitionByRange(n, *_cols(order)).sortWithinPartitions(*_cols(order)).select(
        "*", F.spark_partition_id().alias("_slice"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_IN_PARTITION_MASK)).alias("_pos"),
    )
    (rows.observe(seen, *figures) if seen else rows).write.parquet(path)
    return _with_ids(df.sparkSession.read.parquet(path), df.columns, id_col, 0)


def running_weight_before(df: DataFrame, keys: list[str], value: str, weight: str, stored: bool = False) -> DataFrame:
    """Add `_before`: the sum of `weight` over rows of the same `keys` with a smaller `value`.

    `(keys, value)` must be unique per row, as after a group-by. Rows are
    range-partitioned on `(keys, value)`; the running sum inside a slice uses a window
    partitioned by slice and keys, and the slices before it supply the offset.
    """
    slices = numbered_slices(df, [*keys, value], stored=stored)
    per_slice = slices.groupBy("_slice", *keys).agg(F.sum(weight).alias("_slice_weight"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(
        "_slice", *keys, F.coalesce(F.sum("_slice_weight").over(earlier), F.lit(0)).alias("_offset")
    )
    inside = Window.partitionBy("_slice", *keys).orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    local = slices.withColumn("_local", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    joined = local.join(offsets, ["_slice", *keys]) if keys else local.join(offsets, "_slice")
    return joined.withColumn("_before", F.col("_offset") + F.col("_local")).drop(
        "_slice", "_pos", "_offset", "_local"
    )
