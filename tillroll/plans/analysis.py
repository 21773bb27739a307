"""The whole sales analysis as one job: every report over the same lines, stored and listed.

The lines are parsed, tagged with holidays and given their time features once and stored;
each report then reads only the columns it needs. Every report is written as a table of its
own, and its figures are listed in one long table for comparison between runs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import profiling
from tillroll.plans import reports
from tillroll.sources.feed import LINE_COLUMNS, NUMERIC_COLUMNS
from tillroll.sources.tables import staged, table_path, write_table

ANALYSIS = "analysis"
TEXT_FIELDS = ["invoice_id", "branch", "city", "customer_type", "gender", "product_line", "date", "time", "payment"]
TIME_FEATURES = ["month", "weekday", "hour"]

# Reports by name, each over tagged lines with time features.
REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "column_info": lambda lines: profiling.column_info(lines.select(*LINE_COLUMNS)),
    "null_counts": lambda lines: profiling.null_counts(lines.select(*LINE_COLUMNS)),
    "describe_numeric": lambda lines: profiling.describe_numeric(lines, list(NUMERIC_COLUMNS)),
    "describe_categorical": lambda lines: profiling.describe_categorical(
        lines.withColumn("date", F.date_format("date", "yyyy-MM-dd")), TEXT_FIELDS
    ),
    "sales_kpis": reports.sales_kpis,
    "monthly_sales": reports.monthly_sales,
    "branch_performance_all": lambda lines: reports.branch_performance(lines, observed=False),
    "branch_sales_share": reports.branch_sales_share,
    "top_product_lines": reports.top_product_lines,
    "top_product_share": reports.top_product_share,
    "product_margin": reports.product_margin,
    "customer_segments_all": reports.customer_segments_all,
    "customer_spend_distribution": reports.customer_spend_distribution,
    "holiday_row_count": reports.holiday_row_count,
    "holiday_summary": reports.holiday_summary,
    "holiday_sales_share": reports.holiday_sales_share,
    "holiday_spend_distribution": reports.holiday_spend_distribution,
    "trading_day_counts": reports.trading_day_counts,
    "holiday_daily_rates": reports.holiday_daily_rates,
    "correlation_matrix": lambda lines: profiling.correlation_matrix(lines, [*NUMERIC_COLUMNS, *TIME_FEATURES]),
    "holiday_comparison": reports.holiday_comparison,
}

# Whole numbers that name a row instead of measuring something.
NUMBERED_KEYS = ("month", "rank")


def figures(report: DataFrame, name: str) -> DataFrame:
    """One row per figure of a report: what it is of, what it measures, and its value."""
    groups = [f.name for f in report.schema if f.dataType.typeName() in ("string", "boolean") or f.name in NUMBERED_KEYS]
    labels = [F.col(c).cast("string") for c in groups] + [F.lit(None).cast("string")] * 2
    measures = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                for c in report.columns if c not in groups]
    return report.select(
        F.lit(name).alias("report"), labels[0].alias("group_1"), labels[1].alias("group_2"),
        F.explode(F.array(*measures)).alias("m"),
    ).select("report", "group_1", "group_2", "m.*")


def run_analysis(tagged: DataFrame, target: str) -> DataFrame:
    """Write all reports on `tagged` lines, and the holidays that had sales, under `target`,
    in place of those of an earlier run; returns all their figures."""
    with staged(reports.sales_time_features(tagged), target) as lines:
        write_table(reports.holiday_dates(lines), table_path(target, ANALYSIS, "holiday_dates"))
        written = {name: write_table(report(lines), table_path(target, ANALYSIS, name)) for name, report in REPORTS.items()}
    return reduce(DataFrame.union, (figures(table, name) for name, table in written.items()))
