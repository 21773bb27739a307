"""Sales figures from partial results that are kept for each landed file.

A refresh parses only deliveries it has not seen: it stores their sums per file and group,
and their invoices, as a run of its own. The list of the run's files is written last and makes
both visible, so a refresh that stops before that changes nothing. Figures fold the partial
results of each file's latest delivery and never touch the landed lines.

Layout under a target folder:

    partials/sums/run=<id>      measures per file and group, added up
    partials/invoices/run=<id>  the invoices of each file and group
    partials/files/run=<id>     the deliveries that the run has read
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import MONEY_SUM_TYPE
from tillroll.sources.feed import latest_deliveries, stored_feed
from tillroll.sources.tables import exists, staged, table_path

LAYER = "partials"
GROUPS = ("date", "branch", "city", "product_line", "customer_type", "gender")
GROUP_SCHEMA = "date date, branch string, city string, product_line string, customer_type string, gender string"
FILES_SCHEMA = "batch_id string, received_at timestamp, run string"
INVOICES_SCHEMA = f"batch_id string, {GROUP_SCHEMA}, invoice_id string, run string"
SUMS_SCHEMA = (
    f"batch_id string, {GROUP_SCHEMA}, lines long, quantity long, total decimal(28,4), gross_income decimal(28,4), "
    "rating decimal(28,4), ratings long, run string"
)

# Reports and the columns they group by.
REPORTS = {
    "all": (),
    "month": ("year", "month"),
    "branch": ("branch", "city"),
    "product_line": ("product_line",),
    "customer_segment": ("customer_type", "gender"),
}
KEYS = tuple(key for keys in REPORTS.values() for key in keys)


def _read(spark: SparkSession, target: str, name: str, schema: str) -> DataFrame:
    path = table_path(target, LAYER, name)
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def _append(rows: DataFrame, target: str, name: str, run: str) -> None:
    rows.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(table_path(target, LAYER, name))


def current_files(spark: SparkSession, target: str) -> DataFrame:
    """Each file's latest delivery that a refresh has read, and the run that read it."""
    latest = F.max(F.struct("received_at", "run")).alias("latest")
    return _read(spark, target, "files", FILES_SCHEMA).groupBy("batch_id").agg(latest).select("batch_id", "latest.*")


def refresh(feed: DataFrame, target: str) -> int:
    """Read the deliveries of `feed` that are new or later than the known ones; their number.

    A file without a valid line counts as read and has no figures. Deliveries older than the
    known one of their file are passed over.
    """
    spark, run = feed.sparkSession, uuid.uuid4().hex
    known = current_files(spark, target).select("batch_id", F.col("received_at").alias("known_at"))
    new = latest_deliveries(feed).join(known, "batch_id", "left").where("known_at IS NULL OR received_at > known_at")
    with staged(new.drop("known_at"), target) as files:
        count = files.count()
        if count:
            with stored_feed(feed.join(files, ["batch_id", "received_at"], "left_semi"), target) as parsed:
                lines = parsed.where("reject_reason is null")
                sums = lines.groupBy("batch_id", *GROUPS).agg(
                    F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"),
                    *(F.sum(F.col(c).cast(MONEY_SUM_TYPE)).alias(c) for c in ("total", "gross_income", "rating")),
                    F.count("rating").alias("ratings"),
                )
                _append(sums, target, "sums", run)
                _append(lines.select("batch_id", *GROUPS, "invoice_id").distinct(), target, "invoices", run)
            _append(files, target, "files", run)
    return count


def figures(spark: SparkSession, target: str) -> DataFrame:
    """All REPORTS in one table: sales, income, quantity, lines, transactions and averages.

    `report` names the report a row belongs to; keys of other reports are null. Lines with a
    null key are left out of the report it belongs to. Without any line there are no rows.
    """
    files = current_files(spark, target).select("batch_id", "run")
    sums, invoices = (
        _read(spark, target, name, schema).join(files, ["batch_id", "run"], "left_semi").drop("batch_id", "run")
        for name, schema in (("sums", SUMS_SCHEMA), ("invoices", INVOICES_SCHEMA))
    )
    rows = sums.unionByName(invoices, allowMissingColumns=True).withColumns({"year": F.year("date"), "month": F.month("date")})
    folded = rows.groupingSets(list(REPORTS.values()), *KEYS).agg(
        *(F.sum(c).alias(c) for c in ("lines", "quantity", "total", "gross_income", "rating", "ratings")),
        F.count_distinct("invoice_id").alias("transactions"),
        *(F.grouping(k).alias(f"no_{k}") for k in KEYS),
    )
    complete = reduce(lambda a, b: a & b, ((F.col(f"no_{k}") == 1) | F.col(k).isNotNull() for k in KEYS))
    report = F.coalesce(*(F.when(F.col(f"no_{keys[0]}") == 0, F.lit(name)) for name, keys in REPORTS.items() if keys), F.lit("all"))
    total, rating = (F.col(c).cast("double") for c in ("total", "rating"))
    return folded.where(complete).select(
        report.alias("report"), *KEYS, total.alias("total_sales"), F.col("gross_income").cast("double").alias("gross_income"),
        F.col("quantity").alias("total_quantity"), "lines", "transactions",
        F.try_divide(total, F.col("lines").cast("double")).alias("avg_transaction"),
        F.try_divide(rating, F.col("ratings").cast("double")).alias("avg_rating"),
    )
