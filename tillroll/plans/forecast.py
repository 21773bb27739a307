"""Daily sales forecasts per branch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import money_total
from tillroll.session import ensure_checkpoint_dir

HORIZON_DAYS = 28
# A weekday's forecast is its mean over so many weeks, or since the branch's first line.
WEEKS = 26


def branch_sales_forecast(lines: DataFrame) -> DataFrame:
    """Forecast each branch's daily sales for four weeks, and for the last four as a backtest.

    A day's forecast is the branch's mean sales on that weekday over the 26 weeks before the
    forecast starts, days without lines counting as 0. Weeks before a branch's first line
    don't count. The backtest uses only lines dated before its first day; branches without
    any such line have no rows.

    The daily sales are checkpointed, as five steps read them: the lines are read once.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    daily = lines.groupBy("branch", "date").agg(money_total("total").alias("sales")).checkpoint()
    end = F.broadcast(daily.agg(F.max("date").alias("last_day")))
    starts = F.array(F.date_add("last_day", 1 - HORIZON_DAYS), F.date_add("last_day", 1))
    ages = daily.groupBy("branch").agg(F.min("date").alias("first_day")).crossJoin(end)
    runs = ages.select("branch", "first_day", "last_day", F.explode(starts).alias("start")).where(
        F.col("first_day") < F.date_add("last_day", 1 - HORIZON_DAYS)
    )
    days = runs.select(
        "*", F.explode(F.sequence("start", F.date_add("start", HORIZON_DAYS - 1))).alias("sales_date")
    ).withColumn("weekday", F.weekday("sales_date"))

    past = daily.crossJoin(end).select("branch", "date", "sales", F.explode(starts).alias("start")).where(
        (F.col("date") < F.col("start")) & (F.col("date") >= F.date_sub("start", 7 * WEEKS))
    )
    weekdays = past.groupBy("branch", "start", F.weekday("date").alias("weekday")).agg(F.sum("sales").alias("sold"))
    weeks = F.least(F.lit(WEEKS), F.ceil(F.date_diff("start", "first_day") / 7))
    actual = daily.select("branch", F.col("date").alias("sales_date"), "sales")
    return days.join(weekdays, ["branch", "start", "weekday"], "left").join(actual, ["branch", "sales_date"], "left").select(
        "branch", "sales_date",
        F.when(F.col("sales_date") <= F.col("last_day"), F.coalesce("sales", F.lit(0.0))).alias("actual_sales"),
        # A weekday with more refunds than sales lets expect nothing, not less.
        (F.greatest(F.coalesce("sold", F.lit(0.0)), F.lit(0.0)) / weeks).alias("forecast_sales"),
    )
