"""Continuous loading of landed sales files with Structured Streaming.

Every micro-batch goes through `foreachBatch`. The landed rows of each file's latest
delivery are kept as they came; a micro-batch's rows are merged with them, so it does not
matter how a delivery is spread over files and micro-batches. A later delivery of a file
takes the place of the earlier one, and an older one that comes late is ignored.

From the merged rows the file's partition of the raw table is written anew, and the
quarantine and the daily contributions get the file's new rows in place of the earlier ones,
by the same rules as the batch load. What is written depends only on the rows that have
landed, so a replayed micro-batch changes nothing; with the query's checkpoint, a restart
neither loses nor repeats rows.

The daily figures are kept at (date, batch_id, branch, invoice_id) grain, which is
what makes a redelivered file removable and distinct invoices countable; the daily
report sums that table per (date, branch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.columns import MONEY_SUM_TYPE
from tillroll.plans.warehouse import run_time, store_lines
from tillroll.session import ensure_checkpoint_dir
from tillroll.sources.feed import (
    QUARANTINE_SCHEMA, RAW_SCHEMA, SALE_COLUMNS, counted_lines, parse_lines, repeated_keys, require_columns,
)
from tillroll.sources.tables import append_batches, exists, read_batches, read_journal, staged

LANDED_SCHEMA = "batch_id string, received_at timestamp, line_no int, " + ", ".join(f"{c} string" for c in SALE_COLUMNS)
DAILY_SCHEMA = (
    "date date, batch_id string, branch string, invoice_id string, lines bigint, "
    f"sales decimal({MONEY_SUM_TYPE.precision + 10},{MONEY_SUM_TYPE.scale}), quantity bigint"
)


class FeedStreamSink:
    """The tables a feed stream maintains under `target`, and the micro-batch step."""

    def __init__(self, target: str):
        self.target = target.rstrip("/")

    @property
    def raw_path(self) -> str:
        return f"{self.target}/raw_sales"

    @property
    def quarantine_path(self) -> str:
        return f"{self.target}/quarantine"

    @property
    def daily_path(self) -> str:
        return f"{self.target}/daily_contributions"

    @property
    def landed_path(self) -> str:
        return f"{self.target}/landed"

    @property
    def checkpoint_path(self) -> str:
        return f"{self.target}/_checkpoint"

    def landed(self, spark: SparkSession) -> DataFrame:
        """The rows of each file's latest delivery that have landed so far."""
        if exists(spark, f"{self.landed_path}/loads"):
            return read_journal(spark, self.landed_path, LANDED_SCHEMA)
        return spark.createDataFrame([], LANDED_SCHEMA)

    def apply(self, batch: DataFrame, epoch_id: int) -> None:
        """Load one micro-batch of landed rows."""
        spark = batch.sparkSession
        require_columns(batch)
        ensure_checkpoint_dir(spark)
        known = self.landed(spark).join(batch.select("batch_id").distinct(), "batch_id", "left_semi")
        rows = known.unionByName(batch.select(*known.columns))
        with staged(repeated_keys(rows), self.target) as repeated:
            merged = append_batches(counted_lines(rows, repeated), batch, self.landed_path)
        if merged.isEmpty():
            return
        with staged(parse_lines(merged), self.target) as parsed:
            store_lines(parsed, run_time(), self.raw_path, self.quarantine_path)
            contributions = parsed.filter(F.col("reject_reason").isNull()).groupBy(
                "date", "batch_id", "branch", "invoice_id"
            ).agg(
                F.count(F.lit(1)).cast("bigint").alias("lines"),
                F.sum(F.col("total").cast(MONEY_SUM_TYPE)).alias("sales"),
                F.sum("quantity").cast("bigint").alias("quantity"),
            )
            append_batches(contributions, parsed, self.daily_path)

    # ---- reading what the stream maintains ----

    def raw_sales(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.raw_path, RAW_SCHEMA)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return read_journal(spark, self.quarantine_path, QUARANTINE_SCHEMA)

    def daily_branch_sales(self, spark: SparkSession) -> DataFrame:
        """Sales, transactions, lines and quantity per (date, branch)."""
        contributions = read_journal(spark, self.daily_path, DAILY_SCHEMA)
        return (
            contributions.groupBy("date", "branch")
            .agg(
                F.coalesce(F.sum("sales"), F.lit(0)).cast("double").alias("total_sales"),
                F.count_distinct("invoice_id").cast("bigint").alias("transactions"),
                F.sum("lines").cast("bigint").alias("lines"),
                F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
            )
            .filter(F.col("date").isNotNull() & F.col("branch").isNotNull())
        )


def landed_feed_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str = "*.parquet",
                       files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of the Parquet files landing in `folder`, oldest first."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def run_feed_stream(stream: DataFrame, sink: FeedStreamSink, available_now: bool = True, query_name: str | None = None):
    """Start the stream into `sink`. With `available_now`, process what has landed and
    stop; otherwise keep running. Returns the started query."""
    writer = stream.writeStream.foreachBatch(sink.apply).option("checkpointLocation", sink.checkpoint_path)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
