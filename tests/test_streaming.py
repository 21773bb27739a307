"""The streaming load gives the batch load's rows, across restarts and redeliveries."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tillroll.plans import reports
from tillroll.sources.feed import quarantined_lines, valid_lines
from tillroll.streaming import jobs
from tillroll.streaming.feed_stream import FeedStreamSink, landed_feed_stream, run_feed_stream


def _land_in_arrival_order(source: str, landing: str, files: int) -> list[str]:
    """Split the feed into `files` Parquet files in received_at order, wherever the cuts fall,
    so that deliveries are spread over files."""
    table = pq.read_table(source).sort_by([("received_at", "ascending"), ("batch_id", "ascending"), ("line_no", "descending")])
    step, paths = -(-table.num_rows // files), []
    for number in range(files):
        path = os.path.join(landing, f"feed_{number:03d}.parquet")
        pq.write_table(table.slice(number * step, step), path)
        paths.append(path)
    return paths


def test_stream_matches_batch_across_a_restart(spark, small_dir, target):
    source = f"{small_dir}/sales_feed.parquet"
    landing_all = os.path.join(target, "all")
    os.makedirs(landing_all)
    paths = _land_in_arrival_order(source, landing_all, 6)
    landing = os.path.join(target, "landing")
    os.makedirs(landing)
    schema = spark.read.parquet(source).schema
    sink = FeedStreamSink(os.path.join(target, "stream"))

    # first half lands, the stream catches up and stops
    for p in paths[:3]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    run_feed_stream(landed_feed_stream(spark, landing, schema, "feed_*.parquet", files_per_trigger=1), sink).awaitTermination()
    # the rest lands; a new query on the same checkpoint picks up only the new files
    for p in paths[3:]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    run_feed_stream(landed_feed_stream(spark, landing, schema, "feed_*.parquet", files_per_trigger=1), sink).awaitTermination()

    batch = valid_lines(spark.read.parquet(source))
    streamed = sink.raw_sales(spark).select(*batch.columns)
    assert sorted(streamed.collect()) == sorted(batch.collect())

    rejected = quarantined_lines(spark.read.parquet(source))
    assert sorted(sink.quarantine(spark).collect()) == sorted(rejected.select("batch_id", "received_at", "line_no", "reason").collect())

    daily = sink.daily_branch_sales(spark)
    expected = (
        batch.groupBy("date", "branch")
        .agg(
            F.sum(F.col("total").cast("decimal(18,4)")).cast("double").alias("total_sales"),
            F.count_distinct("invoice_id").alias("transactions"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("total_quantity"),
        )
        .filter(F.col("date").isNotNull())
    )
    assert sorted(daily.select(*expected.columns).collect()) == sorted(expected.collect())

    # running again with nothing new changes nothing
    run_feed_stream(landed_feed_stream(spark, landing, schema, "feed_*.parquet"), sink).awaitTermination()
    assert sink.raw_sales(spark).count() == batch.count()
    assert reports.sales_kpis(sink.raw_sales(spark)).first() == reports.sales_kpis(batch).first()


def test_feed_table_may_be_a_folder(spark, small_dir, target):
    folder = os.path.join(target, "tables")
    spark.read.parquet(f"{small_dir}/sales_feed.parquet").repartition(3).write.parquet(f"{folder}/sales_feed.parquet")
    streamed = jobs.stream_raw_sales(spark, folder).drop("loaded_at")
    assert sorted(streamed.collect()) == sorted(jobs.stream_raw_sales(spark, small_dir).drop("loaded_at").collect())
