"""The warehouse load: row-count invariants, reruns that change nothing, a stopped
load resumed without loss or duplication, and a star schema that joins back."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tillroll.plans import jobs, warehouse
from tillroll.plans.normalized import NDS_TABLES
from tillroll.sources.feed import valid_lines
from tillroll.sources.tables import read_source, stored_measures
from tillroll.streaming.feed_stream import LANDED_SCHEMA

STEP_TABLES = [warehouse.RAW_TABLE, *(n for n, _ in NDS_TABLES), *warehouse.DDS_TABLES]


def _table_rows(spark, target):
    out = {"raw_sales": spark.read.parquet(warehouse.raw_path(target))}
    for layer, names in ((warehouse.NDS_LAYER, STEP_TABLES[1:11]), (warehouse.DDS_LAYER, STEP_TABLES[11:])):
        out.update(warehouse.read_layer(spark, target, layer, names))
    return out


def _contents(df):
    return sorted(tuple(r) for r in df.drop("loaded_at").collect()) if "loaded_at" in df.columns else sorted(
        tuple(r) for r in df.collect()
    )


class Stop(RuntimeError):
    pass


@pytest.fixture(scope="module")
def built(spark, small_dir, scratch_root):
    """One warehouse built from the smallest tables, shared by the read-only checks."""
    folder = f"{scratch_root}/built-warehouse"
    counts = {r.table_name: r.row_count for r in jobs.build_warehouse(spark, small_dir, folder).collect()}
    return folder, counts


def test_build_twice_changes_nothing(spark, small_dir, built):
    target, first = built
    assert len(first) == 18
    assert first["raw_sales"] == first["invoice_items"] == first["fact_sales"]
    assert first["raw_sales"] == valid_lines(read_source(spark, small_dir, "sales_feed")).count()
    before = {n: _contents(df) for n, df in _table_rows(spark, target).items()}
    second = {r.table_name: r.row_count for r in jobs.build_warehouse(spark, small_dir, target).collect()}
    assert second == first
    after = {n: _contents(df) for n, df in _table_rows(spark, target).items()}
    assert after == before


@pytest.mark.parametrize("stop_after", ["products", "dim_branches"])
def test_stopped_load_resumes_to_the_same_tables(spark, small_dir, target, scratch_root, stop_after):
    feed = read_source(spark, small_dir, "sales_feed")
    calendar = jobs.holiday_calendar(spark, small_dir)

    def stop(step):
        if step == stop_after:
            raise Stop(step)

    with pytest.raises(Stop):
        warehouse.build_warehouse(feed, calendar, target, after_step=stop)
    resumed = {r.table_name: r.row_count for r in warehouse.build_warehouse(feed, calendar, target, resume=True).collect()}
    fresh_target = f"{target}-fresh"
    fresh = {r.table_name: r.row_count for r in warehouse.build_warehouse(feed, calendar, fresh_target).collect()}
    assert resumed == fresh
    mine, theirs = _table_rows(spark, target), _table_rows(spark, fresh_target)
    for name in STEP_TABLES:
        assert _contents(mine[name]) == _contents(theirs[name]), name
    # one run, one load time, on every table that carries it
    stamps = {r[0] for name in ("raw_sales", "fact_sales") for r in mine[name].select("loaded_at").distinct().collect()}
    assert len(stamps) == 1


def test_star_schema_joins_back_to_the_lines(spark, small_dir, built):
    target, _ = built
    t = warehouse.read_layer(spark, target, warehouse.DDS_LAYER, warehouse.DDS_TABLES)
    fact = t["fact_sales"]
    joined = (
        fact.join(t["dim_branches"].select("branch_id", "branch_name"), "branch_id")
        .join(t["dim_products"].select("product_id", "product_line"), "product_id")
        .join(t["dim_payment_methods"].select("payment_id", "payment_type"), "payment_id")
        .join(t["dim_time"].select("date_id"), "date_id")
    )
    assert joined.count() == fact.count()
    lines = valid_lines(read_source(spark, small_dir, "sales_feed"))
    back = joined.select(
        "invoice_id", F.col("branch_name").alias("branch"), "product_line", F.col("payment_type").alias("payment"), F.col("date_id").alias("date")
    )
    assert sorted(back.collect()) == sorted(lines.select("invoice_id", "branch", "product_line", "payment", "date").collect())


def test_sale_ids_follow_the_line_order(spark, built):
    target, _ = built
    fact = warehouse.read_layer(spark, target, warehouse.DDS_LAYER, ["fact_sales"])["fact_sales"]
    ids = [r.sale_id for r in fact.orderBy("sale_id").collect()]
    assert ids == list(range(1, len(ids) + 1))


def test_star_schema_fails_on_empty_input(spark, small_dir, target):
    raw = valid_lines(read_source(spark, small_dir, "sales_feed")).limit(0).withColumn("loaded_at", F.current_timestamp())
    with pytest.raises(warehouse.EmptyInputError):
        warehouse.build_star_schema(raw, jobs.holiday_calendar(spark, small_dir), target, warehouse.run_time())


def _delivery(spark, received_at, cells):
    """Made-up lines of one file, delivered at the given time; `cells` holds their totals."""
    line = dict(batch_id="a.csv", invoice_id="1", branch="S1", city="C", customer_type="Member", gender="Male",
                product_line="P", unit_price="1", quantity="1", tax_5percent="1", date="1/2/2020", time="9:00",
                payment="Cash", cogs="1", gross_margin_percent="4.761904762", gross_income="1", rating="5")
    rows = [line | {"line_no": n, "total": total, "received_at": received_at} for n, total in enumerate(cells, 1)]
    return spark.createDataFrame(rows, LANDED_SCHEMA)


@pytest.mark.parametrize("first, second", [(["1", "2"], ["x", "x"]), (["x"], ["1"]), (["x"], ["y"]), (["1"], ["2"])])
def test_redelivery_replaces_all_earlier_rows(spark, target, first, second):
    for day, cells in ((1, first), (2, second)):
        feed = _delivery(spark, datetime(2020, 1, day), cells)
        raw = warehouse.load_raw_sales(feed, target, warehouse.run_time())
        good = [float(c) for c in cells if c.isdigit()]
        assert sorted(r.total for r in raw.collect()) == good
        assert warehouse.read_quarantine(spark, target).count() == len(cells) - len(good)


def test_results_stay_readable_after_another_run(spark, small_dir):
    first = jobs.load_raw_sales(spark, small_dir)
    count = first.count()
    assert jobs.load_raw_sales(spark, small_dir).count() == count == first.count()


def test_resume_redoes_what_was_damaged(spark, small_dir, target):
    feed, calendar = read_source(spark, small_dir, "sales_feed").limit(300), jobs.holiday_calendar(spark, small_dir)
    feed = spark.createDataFrame(feed.collect(), feed.schema)
    built = sorted(warehouse.build_warehouse(feed, calendar, target).collect())
    path = f"{target}/{warehouse.DDS_LAYER}/fact_sales"
    empty = spark.createDataFrame([], spark.read.parquet(path).schema)
    empty.write.mode("overwrite").parquet(path)
    assert sorted(warehouse.build_warehouse(feed, calendar, target, resume=True).collect()) == built
    assert spark.read.parquet(path).count() == dict(built)["fact_sales"]


def test_lookups_are_built_from_the_categories(spark, target):
    feed = _delivery(spark, datetime(2020, 1, 1), ["1", "2", "3"])
    with warehouse.numbered_lines(valid_lines(feed), target) as lines:
        assert lines.categories.count() == 1
        assert lines.measures == stored_measures(valid_lines(feed))
        read = {name: build().inputFiles() for name, build in warehouse.nds_builders(lines)}
        assert all("/categories/" in path for name in ("cities", "branches", "customers") for path in read[name])
        assert all("/lines/" in path for path in read["invoice_items"])
    assert os.listdir(target) == []
