"""Loads that add to what is there: CSV folders, warehouse versions, extended star schemas."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from tests.test_warehouse import  _delivery
from tillroll.plans import analysis, csv_folder, extend, jobs, stored, warehouse
from tillroll.sources.tables import table_path

# ---- CSV folders ----


def files(spark, *rows):
    return spark.createDataFrame(
        [(path, datetime(2024, 1, day), content) for path, day, content in rows],
        "path string, modified_at timestamp, content string",
    )


def report(spark, target):
    return sorted(tuple(r) for r in csv_folder.file_report(spark, target).collect())


# ---- versions ----


# ---- extended star schemas ----


def test_adding_the_same_sales_twice_changes_no_count(spark, small_dir, target):
    tables, calendar = jobs._stored(spark, small_dir), jobs.holiday_calendar(spark, small_dir)
    feed = _delivery(spark, datetime(2020, 1, 1), ["1", "2", "x"])
    known = stored.dedupe_fact(tables["fact_sales"])
    some = known.orderBy("sale_id", "date_id").first()
    # One of the new lines has the invoice and day of a stored fact.
    feed = feed.withColumn("invoice_id", F.when(F.col("line_no") == 1, some.invoice_id).otherwise("new")).withColumn(
        "date", F.lit(some.date_id.strftime("%m/%d/%Y"))
    )
    first = {r.table_name: r for r in extend.extend_star_schema(tables, feed, calendar, f"{target}/1").collect()}
    replaced = known.where((F.col("invoice_id") == some.invoice_id) & (F.col("date_id") == some.date_id)).count()
    fact = first["dwh_fact_sales"]
    assert (fact.kept_rows, fact.replaced_rows, fact.added_rows) == (known.count() - replaced, replaced, 2)
    assert (first["dwh_dim_branches"].added_rows, first["dwh_dim_time"].replaced_rows) == (1, 0)
    extended = {name: spark.read.parquet(table_path(f"{target}/1", extend.EXTENDED, name)) for name in tables}
    last = tables["fact_sales"].agg(F.max("sale_id")).first()[0]
    assert sorted(r.sale_id for r in extended["fact_sales"].where(F.col("sale_id") > last).collect()) == [last + 1, last + 2]
    again = {r.table_name: r for r in extend.extend_star_schema(extended, feed, calendar, f"{target}/2").collect()}
    assert {n: r.row_count for n, r in again.items()} == {n: r.row_count for n, r in first.items()}
    assert again["dwh_fact_sales"].replaced_rows == 2
    assert warehouse.read_quarantine(spark, f"{target}/1").count() == 1


# ---- the whole analysis ----


def test_analysis_lists_what_the_single_reports_return(spark, small_dir, target):
    found = {}
    for r in jobs.run_sales_analysis(spark, small_dir, target).collect():
        found.setdefault(r.report, {})[r.group_1, r.group_2, r.measure] = r.value
    assert set(found) == set(analysis.REPORTS)
    for name in ("sales_kpis", "monthly_sales", "customer_segments_all", "holiday_daily_rates", "top_product_lines"):
        single = analysis.figures(getattr(jobs, name)(spark, small_dir), name).collect()
        assert found[name] == {(r.group_1, r.group_2, r.measure): r.value for r in single}
    assert found["holiday_summary"]["true", None, "transactions"] > 0
    assert spark.read.parquet(table_path(target, analysis.ANALYSIS, "holiday_dates")).count() > 0
