"""Audits of written layers find planted faults, named tables follow the latest load, and a
repaired star schema has no broken key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.operators.holidays import holiday_lookup
from tillroll.plans import built, jobs, repair, stored


@pytest.fixture(scope="module")
def loaded(spark, scratch_root, small_dir):
    target = f"{scratch_root}/built"
    counts = {r.table_name: r.row_count for r in jobs.build_warehouse(spark, small_dir, target).collect()}
    return target, counts


def violations(tables):
    return {(r.constraint_type, r.table_name, r.column_name): r.violations for r in built.key_audit(tables).collect()}


def test_planted_faults_are_counted(spark, loaded):
    tables = built.built_tables(spark, loaded[0])
    clean = violations(tables)
    assert len(clean) == 17 + 15
    lost = tables["dim_branches"].agg(F.min("city_id")).first()[0]
    orphans = tables["dim_branches"].where(F.col("city_id") == lost).count()
    null_row = spark.createDataFrame([(None,) * len(tables["genders"].columns)], tables["genders"].schema)
    damaged = tables | {
        "dim_cities": tables["dim_cities"].where(F.col("city_id") != lost),
        "genders": tables["genders"].union(tables["genders"]).union(null_row),
    }
    found = violations(damaged)
    changed = {k: found[k] - clean[k] for k in clean if found[k] != clean[k]}
    genders = tables["genders"].count()
    assert changed == {
        ("foreign_key", "dim_branches", "city_id"): orphans,
        ("primary_key", "genders", "gender_id"): genders + 1,
    }


def test_named_tables(spark, loaded):
    target, counts = loaded
    spark.sql("CREATE DATABASE IF NOT EXISTS named_nds")
    spark.range(3).write.mode("overwrite").saveAsTable("named_nds.other")
    for _ in range(2):
        rows = built.publish_tables(spark, target, "named_nds", "named_dwh").collect()
        assert {r.table_name: r.row_count for r in rows} == counts and len(rows) == 18
    assert spark.table("named_nds.other").count() == 3
    assert spark.table("named_dwh.fact_sales").count() == counts["fact_sales"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repair(spark, data_dir, target, folder):
    source = f"{data_dir}/{folder}"
    got = {r.table_name: r for r in jobs.repair_stored_warehouse(spark, source, target).collect()}
    assert len(got) == 7 and all(r.row_count == r.kept_rows + r.added_rows <= r.stored_rows + r.added_rows for r in got.values())
    assert got["dwh_dim_branches"].added_rows > 0 and got["dwh_dim_time"].added_rows > 0
    tables = {name[4:]: spark.read.parquet(f"{target}/{repair.REPAIRED}/{name[4:]}") for name in got}
    assert stored.foreign_key_audit(tables).agg(F.sum("orphan_rows")).first()[0] == 0
    lookup = holiday_lookup(jobs.holiday_calendar(spark, source))
    again = repair.repair_star_schema(tables, lookup, f"{target}/again").collect()
    assert all(r.stored_rows == r.kept_rows == r.row_count and not r.added_rows for r in again)
