"""Holiday lookup and tagging by month and day.

The calendar covers one year, and its holidays are applied to every year by month and
day. A month-day listed twice resolves to the name that comes last in the file. The
reduced lookup has at most 366 rows, so broadcasting it is bounded whatever the size
of the sales it tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import month_day_key


def holiday_lookup(calendar: DataFrame) -> DataFrame:
    """One row per month-day (`MM-dd`) with the name of its last calendar row.

    `calendar` has `ord` (file position), `date` (date) and `name`.
    """
    return (
        calendar.filter(F.col("date").isNotNull())
        .groupBy(F.date_format("date", "MM-dd").alias("month_day"))
        .agg(F.max_by("name", "ord").alias("holiday_name"))
    )


def _keyed(lookup: DataFrame) -> DataFrame:
    month = F.substring("month_day", 1, 2).cast("int")
    day = F.substring("month_day", 4, 2).cast("int")
    return lookup.select((month * 100 + day).alias("_holiday_key"), "holiday_name")


def tag_holidays(lines: DataFrame, lookup: DataFrame, date_col: str = "date") -> DataFrame:
    """Add `is_holiday` and `holiday_name` (null on ordinary days) to every line.

    Matches month and day only; 29 February matches only 29 February. An empty
    lookup flags nothing. The row count is unchanged.
    """
    keyed = F.broadcast(_keyed(lookup))
    tagged = lines.withColumn("_holiday_key", month_day_key(date_col)).join(keyed, "_holiday_key", "left")
    return tagged.drop("_holiday_key").withColumn("is_holiday", F.col("holiday_name").isNotNull())
