"""Bucketed invoices join their items where they lie, with the same lines as the plain layer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tillroll.plans import buckets, jobs, normalized, warehouse


def exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")


@pytest.fixture(scope="module")
def layers(spark, small_dir, scratch_root):
    target = f"{scratch_root}/bucketed"
    jobs.build_normalized_layer(spark, small_dir, target)
    plain = warehouse.read_layer(spark, target, warehouse.NDS_LAYER, [name for name, _ in normalized.NDS_TABLES])
    return plain, buckets.bucketed_layer(plain, "sales_buckets", f"{target}/buckets", rows_per_bucket=200)


def test_invoices_meet_their_items_without_a_shuffle(spark, layers):
    plain, bucketed = layers
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = [t["invoice_items"].join(t["invoices"], "invoice_id") for t in layers]
        assert exchanges(joined[0]) == 2 and exchanges(joined[1]) == 0
        assert exchanges(joined[1].groupBy("invoice_id").agg(F.sum("total"))) == 0
        assert joined[0].count() == joined[1].count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_rebuilt_lines_are_the_same(layers):
    plain, bucketed = (normalized.denormalize(tables).collect() for tables in layers)
    assert_same_rows(bucketed, plain)


def test_tables_of_that_name_are_left_alone(spark, layers, target):
    count = spark.table("sales_buckets.invoices").count()
    with pytest.raises(ValueError, match="invoices, invoice_items"):
        buckets.bucketed_layer(layers[0], "sales_buckets", target)
    assert spark.table("sales_buckets.invoices").count() == count


def test_buckets_grow_with_the_rows():
    assert [buckets.bucket_count(n, 100) for n in (0, 1, 100, 101, 100_000)] == [1, 1, 1, 2, 1000]
