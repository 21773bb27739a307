"""Holiday calendar sources: the saved calendar and saved holiday service responses.

A calendar is `ord` (position in the file), `date` and `name`; other fields of the
saved forms are ignored. A missing calendar is treated as empty, with a warning, so
that sales simply carry no holidays; a calendar whose dates do not parse fails.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
)

log = logging.getLogger(__name__)

CALENDAR_SCHEMA = StructType(
    [
        StructField("ord", LongType()),
        StructField("date", DateType()),
        StructField("name", StringType()),
    ]
)

# The part of a holiday service response the calendar needs.
RESPONSE_BODY_SCHEMA = StructType(
    [
        StructField(
            "holidays",
            ArrayType(StructType([StructField("name", StringType()), StructField("date", StringType())])),
        )
    ]
)


def empty_calendar(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], CALENDAR_SCHEMA)


def conform_calendar(raw: DataFrame) -> DataFrame:
    """Keep `ord`, `date` (ISO text or date, parsed) and `name`.

    A date text that does not parse stops the job with an error naming it.
    """
    date_text = F.col("date").cast("string")
    parsed = F.try_to_date(date_text, "yyyy-MM-dd")
    checked = F.when(
        date_text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("holiday calendar date does not parse: "), date_text)),
    ).otherwise(parsed)
    if "ord" in raw.columns:
        ord_col = F.col("ord").cast("bigint")
    else:
        ord_col = F.monotonically_increasing_id()
    return raw.select(ord_col.alias("ord"), checked.cast("date").alias("date"), F.col("name").cast("string"))


def read_calendar_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved calendar stored as Parquet; empty, with a warning, if absent."""
    try:
        raw = spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        log.warning("holiday calendar %s is missing; no dates are holidays", path)
        return empty_calendar(spark)
    return conform_calendar(raw)


# Cells keep their outer white space, quotes, backslashes and line breaks.
EXACT_CELLS = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_calendar_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a calendar CSV with a header; empty, with a warning, if absent.

    Without an `ord` column, file order is kept by the row's position in the file.
    """
    try:
        raw = spark.read.options(header=True, multiLine=True, **EXACT_CELLS).csv(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        log.warning("holiday calendar %s is missing; no dates are holidays", path)
        return empty_calendar(spark)
    return conform_calendar(raw)


def write_calendar_csv(calendar: DataFrame, path: str) -> None:
    """Save the calendar as CSV with a header and no index column, keeping `ord`."""
    (
        calendar.select("ord", F.date_format("date", "yyyy-MM-dd").alias("date"), "name")
        .orderBy("ord")
        .coalesce(1)
        .write.mode("overwrite")
        .options(header=True, quoteAll=True, **EXACT_CELLS)
        .csv(path)
    )


def readable_body(body) -> F.Column:
    """True when a response body is valid JSON."""
    return F.get_json_object(body, "$").isNotNull()


def holiday_entries(responses: DataFrame) -> DataFrame:
    """One row per entry of each response's `holidays` array, in array order.

    Columns: fetched_at, year, position (from 0), date, name. A body without the key,
    with an empty array, or that is not valid JSON gives no rows.
    """
    parsed = responses.filter(readable_body(F.col("body"))).select(
        "fetched_at", "year", F.from_json("body", RESPONSE_BODY_SCHEMA).alias("_doc")
    )
    entries = parsed.select("fetched_at", "year", F.posexplode("_doc.holidays").alias("position", "_entry"))
    return entries.select(
        "fetched_at",
        F.col("year").cast("int"),
        F.col("position").cast("int"),
        F.try_to_date(F.col("_entry.date"), "yyyy-MM-dd").alias("date"),
        F.col("_entry.name").alias("name"),
    )


def unreadable_bodies(responses: DataFrame) -> DataFrame:
    """One row: the number of response bodies that are not valid JSON."""
    return responses.agg(F.count_if(~readable_body(F.col("body"))).alias("unreadable"))

