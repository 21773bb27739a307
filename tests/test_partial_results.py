"""Partial results per file: only new deliveries are read, and figures equal a full scan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tillroll.plans import partials
from tillroll.sources.tables import SALES_FEED, read_source


@pytest.fixture()
def feed(spark, small_dir):
    return read_source(spark, small_dir, SALES_FEED)


def runs(spark, target) -> dict:
    return {r.batch_id: r.run for r in partials.current_files(spark, target).collect()}


def test_a_later_delivery_recomputes_its_file_only(spark, feed, target):
    redelivered = feed.groupBy("batch_id").agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    changed = {r.batch_id for r in redelivered.where("first < last").collect()}
    earliest = feed.join(redelivered, "batch_id").where("received_at = first").select(*feed.columns)
    assert partials.refresh(earliest, target) == redelivered.count()
    before = runs(spark, target)

    assert changed and partials.refresh(feed, target) == len(changed)
    after = runs(spark, target)
    assert {b for b in after if after[b] != before[b]} == changed
    assert partials.refresh(feed, target) == 0
    assert partials.refresh(earliest, target) == 0

    whole = f"{target}/whole"
    partials.refresh(feed, whole)
    assert_same_rows(partials.figures(spark, target).collect(), partials.figures(spark, whole).collect())


def test_a_refresh_that_stops_changes_nothing(spark, feed, target, monkeypatch):
    files = [r.batch_id for r in feed.select("batch_id").distinct().orderBy("batch_id").limit(4).collect()]
    partials.refresh(feed.where(F.col("batch_id").isin(files[:2])), target)
    before = partials.figures(spark, target).collect()
    append = partials._append

    def stopping(rows, folder, name, run):
        if name == "files":
            raise RuntimeError("stopped")
        append(rows, folder, name, run)

    monkeypatch.setattr(partials, "_append", stopping)
    with pytest.raises(RuntimeError):
        partials.refresh(feed.where(F.col("batch_id").isin(files)), target)
    monkeypatch.undo()
    assert_same_rows(partials.figures(spark, target).collect(), before)
    assert partials.refresh(feed.where(F.col("batch_id").isin(files)), target) == 2


def test_no_lines_give_no_figures(spark, feed, target):
    assert partials.refresh(feed.limit(0), target) == 0
    assert partials.figures(spark, target).count() == 0
