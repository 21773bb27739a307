"""Landed CSV files of different layouts load by header name and replace earlier deliveries."""

from __future__ import annotations

import csv
import io
import os
import re
from datetime import datetime

import pytest

from tests.conftest import duckdb_over
from tillroll.plans import jobs


def load(spark, target, *files):
    rows = [(path, datetime(2024, 1, day), content) for path, day, content in files]
    source = f"{target}/in-{len(os.listdir(target))}"
    spark.createDataFrame(rows, "path string, modified_at timestamp, content string").write.parquet(
        f"{source}/sales_csv_files.parquet"
    )
    return {(r.batch_id, r.line_no): r for r in jobs.sales_csv_load(spark, source, f"{target}/out").collect()}


def test_whole_table_matches_a_csv_parser(spark, small_dir, target):
    files = duckdb_over(small_dir).execute("SELECT path, modified_at, content FROM sales_csv_files").fetchall()
    latest = {}
    for path, modified, content in files:
        name = path.rsplit("/", 1)[-1]
        latest[name] = max(latest.get(name, (modified, path, content)), (modified, path, content))
    landed = {
        (name, k): row for name, (_, _, content) in latest.items()
        for k, row in enumerate(csv.DictReader(io.StringIO(content.lstrip("\ufeff"))), 1)
    }
    loaded = {(r.batch_id, r.line_no): r for r in jobs.sales_csv_load(spark, small_dir, target).collect()}
    assert set(loaded) <= set(landed) and len(loaded) > 0.95 * len(landed)
    for key, row in loaded.items():
        source = landed[key]
        assert (row.invoice_id, row.product_line, row.branch) == (source["Invoice ID"], source["Product line"], source["Branch"])
        assert (row.total, row.quantity) == (float(source["Total"]), int(source["Quantity"]))
    for key in set(landed) - set(loaded):  # every line left out has a cell that can't be loaded
        cells = landed[key]
        numbers = [cells[h] for h in ("Unit price", "Quantity", "Tax 5%", "Total", "cogs", "gross margin percentage", "gross income")]
        date_ok = re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", cells["Date"].strip()) and cells["Date"].strip() != "2/30/2019"
        assert not date_ok or not all(re.fullmatch(r"[\d.]+", n.strip()) for n in numbers), cells
