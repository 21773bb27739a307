"""The branch forecast has every day, uses no later lines and beats repeating the last week."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tillroll.plans import jobs
from tillroll.plans.forecast import branch_sales_forecast


def test_weekday_means(spark):
    last = date(2024, 3, 31)
    rows = [("A", last - timedelta(days=k), float(10 * ((last - timedelta(days=k)).weekday() + 1))) for k in range(70)]
    rows += [("A", last, 1000.0), ("new", last, 5.0)]
    got = branch_sales_forecast(spark.createDataFrame(rows, "branch string, date date, total double")).collect()
    assert {r.branch for r in got} == {"A"} and len({r.sales_date for r in got}) == len(got) == 56
    for r in got:
        usual = 10.0 * (r.sales_date.weekday() + 1)
        late_sunday = r.sales_date > last and r.sales_date.weekday() == 6
        assert r.forecast_sales == pytest.approx(usual + (100 if late_sunday else 0))
        assert r.actual_sales == (None if r.sales_date > last else usual + 1000 * (r.sales_date == last))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_backtest_beats_the_last_week(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    rows = [r for r in jobs.branch_sales_forecast(spark, source).collect() if r.actual_sales is not None]
    start = min(r.sales_date for r in rows)
    week = jobs.sales_lines(spark, source).where(f"date >= date'{start}' - 7 AND date < date'{start}'")
    sold = {(r.branch, r.date): r.s for r in week.groupBy("branch", "date").agg({"total": "sum"}).toDF("branch", "date", "s").collect()}
    repeated = sum(
        (r.actual_sales - sold.get((r.branch, start - timedelta(days=7 - (r.sales_date - start).days % 7)), 0.0)) ** 2 for r in rows
    )
    error = sum((r.actual_sales - r.forecast_sales) ** 2 for r in rows)
    assert error <= repeated, (error, repeated)


def test_refunds_never_make_a_negative_forecast(spark):
    last = date(2024, 3, 31)
    rows = [("A", last - timedelta(days=k), -5.0 if k % 7 else 5.0) for k in range(70)]
    got = branch_sales_forecast(spark.createDataFrame(rows, "branch string, date date, total double")).collect()
    assert {r.forecast_sales for r in got} == {0.0, 5.0}


def test_reads_the_lines_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(rows):
        for batch in rows:
            read.add(batch.num_rows)
            yield batch

    rows = [("A", date(2024, 3, 31) - timedelta(days=k), 5.0) for k in range(70)]
    lines = spark.createDataFrame(rows, "branch string, date date, total double")
    assert len(branch_sales_forecast(lines.mapInArrow(seen, lines.schema)).collect()) == 56
    assert read.value == len(rows)
