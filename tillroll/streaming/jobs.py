"""Streaming jobs over a folder of source tables: stream the landed sales feed into
the raw table and the daily branch figures, then return what the stream maintains.

Each query's checkpoint and tables live in a folder of its own under the job's target
folder. Called again with the same target, a job resumes from its checkpoint: files already
loaded are not read again. Without a target, every call loads anew into a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.tables import SALES_FEED, new_target, source_path
from tillroll.streaming.feed_stream import FeedStreamSink, landed_feed_stream, run_feed_stream


def catch_up(spark: SparkSession, source_dir: str, target_dir: str | None, query: str) -> FeedStreamSink:
    """Stream every landed feed file not yet loaded, then stop."""
    sink = FeedStreamSink(f"{(target_dir or new_target(spark)).rstrip('/')}/{query}")
    feed = source_path(source_dir, SALES_FEED)
    table = spark.read.parquet(feed)
    # A table stored as one file is streamed from the folder that holds it, by its exact name.
    if any(path.endswith(f"/{SALES_FEED}.parquet") for path in table.inputFiles()):
        stream = landed_feed_stream(spark, source_dir.rstrip("/"), table.schema, f"{SALES_FEED}.parquet")
    else:
        stream = landed_feed_stream(spark, feed, table.schema)
    run_feed_stream(stream, sink).awaitTermination()
    return sink


def stream_raw_sales(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    sink = catch_up(spark, source_dir, target_dir, "stream_raw_sales")
    return sink.raw_sales(spark).select("batch_id", "line_no", "invoice_id", "date", "total", "loaded_at")


def stream_daily_branch_sales(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    sink = catch_up(spark, source_dir, target_dir, "stream_daily_branch_sales")
    return sink.daily_branch_sales(spark).select(
        "date", "branch", "total_sales", "transactions", "lines", "total_quantity"
    )
