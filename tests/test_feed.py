"""Loading the landed feed: delivery choice, copies, parsing, validation, quarantine."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tillroll.functions.columns import exact_text
from tillroll.plans import warehouse
from tillroll.sources import feed as feed_steps
from tillroll.sources.feed import (
    redelivery_changes,
    MissingColumnsError,
    SALE_COLUMNS,
    quarantined_lines,
    valid_lines,
)

FEED_COLUMNS = ["batch_id", "received_at", "line_no", *SALE_COLUMNS]
T1 = datetime(2019, 1, 5, 17, 0)
T2 = datetime(2019, 1, 9, 8, 0)


def line(batch, received, no, **cells):
    """A landed line; every cell is made up for the test."""
    base = dict(
        invoice_id="100-00-0001",
        branch="S0001",
        city="Tamsford",
        customer_type="Member",
        gender="Female",
        product_line="Beverages",
        unit_price="10.00",
        quantity="2",
        tax_5percent="1.0",
        total="21.0",
        date="1/4/2019",
        time="10:05",
        payment="Cash",
        cogs="20.0",
        gross_margin_percent="4.761904762",
        gross_income="1.0",
        rating="9.1",
    )
    base.update(cells)
    return (batch, received, no, *[base[c] for c in SALE_COLUMNS])


@pytest.fixture()
def feed(spark):
    rows = [
        # file a, first delivery: superseded by the second, so none of these count
        line("pos00_sales_20190104.csv", T1, 1, total="999.0"),
        line("pos00_sales_20190104.csv", T1, 2),
        line("pos00_sales_20190104.csv", T1, 3, invoice_id="100-00-0003"),
        # file a, second delivery: line 3 is missing, line 1 landed twice
        line("pos00_sales_20190104.csv", T2, 1, date="01/04/2019", rating="NA"),
        line("pos00_sales_20190104.csv", T2, 1, date="01/04/2019", rating="NA"),
        line("pos00_sales_20190104.csv", T2, 2, branch="S0042 ", unit_price=" 40.00 ", rating=None),
        # file b: odd and invalid lines
        line("pos00_sales_20190105.csv", T1, 1, date="2/30/2019"),
        line("pos00_sales_20190105.csv", T1, 2, date="2021-03-04"),
        line("pos00_sales_20190105.csv", T1, 3, date="6/15/20"),
        line("pos00_sales_20190105.csv", T1, 4, quantity="two"),
        line("pos00_sales_20190105.csv", T1, 5, unit_price="12,50"),
        line("pos00_sales_20190105.csv", T1, 6, rating="high"),
        line("pos00_sales_20190105.csv", T1, 7, payment=None, date="bad"),
        line("pos00_sales_20190105.csv", T1, 8, city="  "),
        line("pos00_sales_20190105.csv", T1, 9, date=None),
        line("pos00_sales_20190105.csv", T1, 10, quantity="3.0"),
        line("pos00_sales_20190105.csv", T1, 11, customer_type="Normal ", gender=None, time=None),
        line("pos00_sales_20190105.csv", T1, 12, quantity="2147483648"),
        # identical sale lines on different line numbers are two sales
        line("pos00_sales_20190105.csv", T1, 13, invoice_id="100-00-0009"),
        line("pos00_sales_20190105.csv", T1, 14, invoice_id="100-00-0009"),
    ]
    schema = "batch_id string, received_at timestamp, line_no int, " + ", ".join(f"{c} string" for c in SALE_COLUMNS)
    return spark.createDataFrame(rows, schema)


def test_valid_lines_choose_latest_delivery_and_parse(feed):
    rows = {(r.batch_id, r.line_no): r for r in valid_lines(feed).collect()}
    assert set(rows) == {
        ("pos00_sales_20190104.csv", 1),
        ("pos00_sales_20190104.csv", 2),
        ("pos00_sales_20190105.csv", 11),
        ("pos00_sales_20190105.csv", 13),
        ("pos00_sales_20190105.csv", 14),
    }
    first = rows[("pos00_sales_20190104.csv", 1)]
    assert first.total == 21.0 and first.date == date(2019, 1, 4) and first.rating is None
    second = rows[("pos00_sales_20190104.csv", 2)]
    assert second.branch == "S0042 " and second.unit_price == 40.0 and second.rating is None
    assert second.quantity == 2 and second.time == "10:05"
    odd = rows[("pos00_sales_20190105.csv", 11)]
    assert odd.customer_type == "Normal " and odd.gender is None and odd.time is None


def test_quarantine_gives_first_reason_and_covers_the_rest(feed):
    reasons = {r.line_no: r.reason for r in quarantined_lines(feed).collect()}
    assert reasons == {
        1: "bad_date",
        2: "bad_date",
        3: "bad_date",
        4: "bad_number",
        5: "bad_number",
        6: "bad_rating",
        7: "missing_field",
        8: "missing_field",
        9: "bad_date",
        10: "bad_number",
        12: "bad_number",
    }
    counted = feed.select("batch_id", "received_at", "line_no").distinct()
    latest = feed.groupBy("batch_id").agg(F.max("received_at").alias("received_at"))
    counted = counted.join(latest, ["batch_id", "received_at"], "left_semi").count()
    assert valid_lines(feed).count() + len(reasons) == counted


def test_missing_columns_are_all_named(feed):
    with pytest.raises(MissingColumnsError) as err:
        valid_lines(feed.drop("city", "rating"))
    assert "city" in str(err.value) and "rating" in str(err.value)


def test_extra_and_reordered_columns_do_not_matter(feed):
    shuffled = feed.select(F.lit("x").alias("extra"), *reversed(feed.columns))
    assert sorted(valid_lines(shuffled).collect()) == sorted(valid_lines(feed).collect())


def test_result_does_not_depend_on_partitioning(feed):
    assert sorted(valid_lines(feed.repartition(7)).collect()) == sorted(valid_lines(feed.coalesce(1)).collect())


def test_cells_are_parsed_where_they_are_read(feed):
    """Only the columns in use travel in the feed's one shuffle, as typed values."""
    plan = valid_lines(feed).select("total")._jdf.queryExecution().optimizedPlan().toString()
    copies = plan[plan.index("Aggregate"):].splitlines()[0]
    assert "total" in copies and "city" not in copies and "cogs" not in copies


def test_only_lines_of_redelivered_files_move(feed):
    """The list of deliveries is broadcast, whatever size Spark expects it to have."""
    plan = redelivery_changes(feed)._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan


def test_load_sorts_only_lines_that_have_copies(spark, target, monkeypatch):
    # Made-up lines of one file, three of them landed again, and lines of an earlier delivery.
    rows = [line("b1", T2, no, invoice_id=f"inv-{no}") for no in range(400)]
    rows += [line("b1", T2, no, invoice_id=f"inv-{no}") for no in (7, 7, 8, 399)]
    rows += [line("b1", T1, 7), line("b2", T1, 7, total="x")]
    landed = spark.createDataFrame(rows, ["batch_id", "received_at", "line_no", *SALE_COLUMNS]).withColumn(
        "line_no", F.col("line_no").cast("int")
    )
    checked, remove = [], feed_steps.without_copies
    monkeypatch.setattr(feed_steps, "without_copies", lambda lines: checked.append(lines.count()) or remove(lines))
    raw = warehouse.load_raw_sales(landed, target, warehouse.run_time())
    assert checked == [7]
    assert sorted((r.line_no, r.invoice_id) for r in raw.collect()) == [(no, f"inv-{no}") for no in range(400)]
    assert [(r.batch_id, r.reason) for r in warehouse.read_quarantine(spark, target).collect()] == [("b2", "bad_number")]


def test_cells_are_missing_or_kept_whatever_they_begin_with(spark):
    """Made-up cells around the characters that tell most present cells from missing ones."""
    missing = ["", " ", "NA", "\t NA\r\n", None]
    present = ["N", "NAN", "M", "O", "!", "na", " x ", "0", "\x0bNA", "\u00a0NA", "\u00e9", "Nord"]
    cells = spark.createDataFrame([(c,) for c in missing + present], "cell string")
    assert [r[0] for r in cells.select(exact_text("cell")).collect()] == [None] * len(missing) + present
