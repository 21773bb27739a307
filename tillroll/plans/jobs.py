"""Runnable jobs: each takes a Spark session and the folder of source tables.

A job reads the source tables it needs, builds its plan with the library's lazy
operators, and returns the result as a DataFrame. Jobs whose purpose includes storing
tables write them under a target folder (by default a new one for each run, see
`tillroll.sources.tables.new_target`) and return a read of what was stored.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import profiling
from tillroll.operators.holidays import holiday_lookup, tag_holidays
from tillroll.plans import (
    analysis, built, extend, forecast, normalized, partials, repair, reports, star, stored, versions, warehouse,
)
from tillroll.sources import holidays as holiday_sources
from tillroll.sources.feed import NUMERIC_COLUMNS, SALE_COLUMNS, redelivery_changes as delivery_changes, valid_lines
from tillroll.sources.landed_csv import latest_files, lines_of_files
from tillroll.sources.tables import (
    DWH_DIM_BRANCHES,
    DWH_DIM_CITIES,
    DWH_DIM_CUSTOMERS,
    DWH_DIM_PAYMENT_METHODS,
    DWH_DIM_PRODUCTS,
    DWH_DIM_TIME,
    DWH_FACT_SALES,
    HOLIDAY_CALENDAR,
    HOLIDAY_RESPONSES,
    SALES_CSV_FILES,
    SALES_FEED,
    new_target,
    read_source,
    source_path,
    staged,
    table_path,
    write_table,
)

log = logging.getLogger(__name__)


def sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loadable, typed lines of the landed feed in `source_dir`."""
    return valid_lines(read_source(spark, source_dir, SALES_FEED))


def holiday_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """The saved holiday calendar of `source_dir` as (ord, date, name)."""
    return holiday_sources.read_calendar_table(spark, source_path(source_dir, HOLIDAY_CALENDAR))


def tagged_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loadable lines with `is_holiday` and `holiday_name`."""
    return tag_holidays(sales_lines(spark, source_dir), holiday_lookup(holiday_calendar(spark, source_dir)))


# ---- reports over the landed feed ----


def sales_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_kpis(sales_lines(spark, source_dir))


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_sales(sales_lines(spark, source_dir))


def monthly_branch_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_branch_sales(sales_lines(spark, source_dir))


def incremental_sales_figures(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Headline, monthly, branch, product and customer figures from partial results per file.

    Run it again with the same target folder and only new deliveries are parsed.
    """
    target = target_dir or new_target(spark)
    partials.refresh(read_source(spark, source_dir, SALES_FEED), target)
    return partials.figures(spark, target)


def branch_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.branch_performance(sales_lines(spark, source_dir), observed=True)


def branch_performance_all(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.branch_performance(sales_lines(spark, source_dir), observed=False)


def branch_sales_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.branch_sales_share(sales_lines(spark, source_dir))


def top_product_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_product_lines(sales_lines(spark, source_dir))


def top_product_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_product_share(sales_lines(spark, source_dir))


def product_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_margin(sales_lines(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_segments(sales_lines(spark, source_dir))


def customer_segments_all(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_segments_all(sales_lines(spark, source_dir))


def spend_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.spend_box_stats(sales_lines(spark, source_dir))


def customer_spend_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_spend_distribution(sales_lines(spark, source_dir))


def sales_time_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_time_features(sales_lines(spark, source_dir)).select(
        "batch_id", "line_no", "month", "weekday", "hour"
    )


def late_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.late_line_report(sales_lines(spark, source_dir))


def invoice_date_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.invoice_date_conflicts(sales_lines(spark, source_dir))


def branch_city_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.branch_city_conflicts(sales_lines(spark, source_dir))


def approx_invoice_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_invoice_counts(sales_lines(spark, source_dir))


def approx_spend_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_spend_quantiles(sales_lines(spark, source_dir))


def product_line_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_line_pairs(sales_lines(spark, source_dir))


def branch_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.branch_sales_forecast(sales_lines(spark, source_dir))


# ---- holidays ----


def holiday_lookup_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return holiday_lookup(holiday_calendar(spark, source_dir))


def holiday_tagged_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return tagged_sales_lines(spark, source_dir).select("batch_id", "line_no", "date", "is_holiday", "holiday_name")


def holiday_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.holiday_row_count(tagged_sales_lines(spark, source_dir))


def holiday_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.holiday_dates(tagged_sales_lines(spark, source_dir))


def holiday_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.holiday_summary(tagged_sales_lines(spark, source_dir))


def holiday_sales_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.holiday_sales_share(tagged_sales_lines(spark, source_dir))


def holiday_spend_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.holiday_spend_distribution(tagged_sales_lines(spark, source_dir))


def trading_day_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.trading_day_counts(tagged_sales_lines(spark, source_dir))


def holiday_daily_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.holiday_daily_rates(tagged_sales_lines(spark, source_dir))


def holiday_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.holiday_comparison(tagged_sales_lines(spark, source_dir))


def holiday_sales_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.holiday_sales_uplift(tagged_sales_lines(spark, source_dir))


def redelivery_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_changes(read_source(spark, source_dir, SALES_FEED))


def run_sales_analysis(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Run, store and list all reports on quality, branches, products, customers and holidays."""
    return analysis.run_analysis(tagged_sales_lines(spark, source_dir), _target(spark, target_dir))


# ---- profiles ----

# Numeric sale fields, the text fields profiled as categories, and the category
# fields whose value sets are listed.
NUMERIC_FIELDS = list(NUMERIC_COLUMNS)
TEXT_FIELDS = analysis.TEXT_FIELDS
CATEGORY_FIELDS = ["branch", "city", "customer_type", "gender", "product_line", "payment"]
TIME_FEATURES = analysis.TIME_FEATURES


def column_info(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.column_info(sales_lines(spark, source_dir))


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.null_counts(sales_lines(spark, source_dir))


def describe_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.describe_numeric(sales_lines(spark, source_dir), NUMERIC_FIELDS)


def describe_categorical(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = sales_lines(spark, source_dir).withColumn("date", F.date_format("date", "yyyy-MM-dd"))
    return profiling.describe_categorical(lines, TEXT_FIELDS)


def category_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.category_domains(sales_lines(spark, source_dir), CATEGORY_FIELDS)


def correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    featured = reports.sales_time_features(sales_lines(spark, source_dir))
    return profiling.correlation_matrix(featured, NUMERIC_FIELDS + TIME_FEATURES)


def rating_linear_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    featured = reports.sales_time_features(tagged_sales_lines(spark, source_dir)).withColumn(
        "is_holiday", F.col("is_holiday").cast("int")
    )
    return profiling.linear_fit(featured, "rating", ["unit_price", "quantity", "hour", "weekday", "is_holiday"])


# ---- holiday sources ----


def load_holiday_calendar(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Read the saved calendar, save it as the CSV cache, and return the cache."""
    target = target_dir or new_target(spark)
    cache = table_path(target, "cache", "holiday_calendar")
    holiday_sources.write_calendar_csv(holiday_calendar(spark, source_dir), cache)
    return holiday_sources.read_calendar_csv(spark, cache)


def parse_holiday_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten saved holiday service responses; logs how many bodies are unreadable."""
    responses = read_source(spark, source_dir, HOLIDAY_RESPONSES)
    unreadable = holiday_sources.unreadable_bodies(responses).first()["unreadable"]
    if unreadable:
        log.warning("%d holiday service responses are not valid JSON and were skipped", unreadable)
    return holiday_sources.holiday_entries(responses)


# ---- loads and layers ----


def _target(spark: SparkSession, target_dir: str | None) -> str:
    return target_dir or new_target(spark)


def load_raw_sales(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Validate the landed feed and write the raw and quarantine tables."""
    feed = read_source(spark, source_dir, SALES_FEED)
    return warehouse.load_raw_sales(feed, _target(spark, target_dir), warehouse.run_time())


def sales_csv_load(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load landed CSV files, kept whole with path and modification time, as raw sales."""
    files, target = read_source(spark, source_dir, SALES_CSV_FILES), _target(spark, target_dir)
    # A load reads its lines several times; the files are split only once.
    with staged(lines_of_files(files), target) as lines:
        return warehouse.load_raw_sales(lines, target, warehouse.run_time(), batches=latest_files(files))


def quarantine_feed_lines(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    feed = read_source(spark, source_dir, SALES_FEED)
    return warehouse.write_quarantine(feed, _target(spark, target_dir))


def build_normalized_layer(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load the raw table, then write the ten normalised tables from it."""
    target = _target(spark, target_dir)
    raw = load_raw_sales(spark, source_dir, target)
    return warehouse.build_normalized_layer(raw, target)


def build_star_schema(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load the raw table, then write the six dimensions and the fact from it."""
    target = _target(spark, target_dir)
    loaded_at = warehouse.run_time()
    raw = warehouse.load_raw_sales(read_source(spark, source_dir, SALES_FEED), target, loaded_at)
    return warehouse.build_star_schema(raw, holiday_calendar(spark, source_dir), target, loaded_at)


def build_warehouse(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    feed = read_source(spark, source_dir, SALES_FEED)
    return warehouse.build_warehouse(
        feed, holiday_calendar(spark, source_dir), _target(spark, target_dir)
    )


def resume_warehouse_load(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Finish a stopped warehouse load of this input, or run one if none was started."""
    feed = read_source(spark, source_dir, SALES_FEED)
    return warehouse.build_warehouse(
        feed, holiday_calendar(spark, source_dir), _target(spark, target_dir), resume=True
    )


def publish_warehouse_versions(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Publish the warehouse of the landed feed, then that of the feed and the landed CSV files."""
    target, calendar = _target(spark, target_dir), holiday_calendar(spark, source_dir)
    columns = ["batch_id", "received_at", "line_no", *SALE_COLUMNS]
    feed = read_source(spark, source_dir, SALES_FEED).select(*columns)
    versions.publish_load(feed, calendar, target)
    # A load reads its input several times; the files are split into lines only once.
    with staged(lines_of_files(read_source(spark, source_dir, SALES_CSV_FILES)).select(*columns), target) as tills:
        versions.publish_load(feed.union(tills), calendar, target)
    return versions.describe_versions(spark, target)


def audit_built_layers(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Build the warehouse, then audit the keys of its tables as written."""
    target = _target(spark, target_dir)
    build_warehouse(spark, source_dir, target)
    return built.key_audit(built.built_tables(spark, target))


def publish_warehouse_catalog(
    spark: SparkSession, source_dir: str, target_dir: str | None = None,
    nds_database: str = "sales_nds", dwh_database: str = "sales_dwh",
) -> DataFrame:
    """Build the warehouse and make its tables readable by name in two databases."""
    target = _target(spark, target_dir)
    build_warehouse(spark, source_dir, target)
    return built.publish_tables(spark, target, nds_database, dwh_database)


def _publish(spark: SparkSession, source_dir: str, layer: str, name: str, df: DataFrame) -> DataFrame:
    return write_table(df, table_path(new_target(spark), layer, name))


def nds_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, source_dir, "nds", "cities", normalized.nds_cities(sales_lines(spark, source_dir)))


def nds_customer_types(spark: SparkSession, source_dir: str) -> DataFrame:
    df = normalized.nds_customer_types(sales_lines(spark, source_dir))
    return _publish(spark, source_dir, "nds", "customer_types", df)


def nds_genders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, source_dir, "nds", "genders", normalized.nds_genders(sales_lines(spark, source_dir)))


def nds_product_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    df = normalized.nds_product_lines(sales_lines(spark, source_dir))
    return _publish(spark, source_dir, "nds", "product_lines", df)


def nds_payment_methods(spark: SparkSession, source_dir: str) -> DataFrame:
    df = normalized.nds_payment_methods(sales_lines(spark, source_dir))
    return _publish(spark, source_dir, "nds", "payment_methods", df)


def nds_branches(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, source_dir, "nds", "branches", normalized.nds_branches(sales_lines(spark, source_dir)))


def nds_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, source_dir, "nds", "customers", normalized.nds_customers(sales_lines(spark, source_dir)))


def nds_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, source_dir, "nds", "products", normalized.nds_products(sales_lines(spark, source_dir)))


def nds_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, source_dir, "nds", "invoices", normalized.nds_invoices(sales_lines(spark, source_dir)))


def nds_invoice_items(spark: SparkSession, source_dir: str) -> DataFrame:
    df = normalized.nds_invoice_items(sales_lines(spark, source_dir))
    return _publish(spark, source_dir, "nds", "invoice_items", df)


def denormalize_nds(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Build the normalised layer, then rebuild sales lines from its ten tables."""
    target = _target(spark, target_dir)
    build_normalized_layer(spark, source_dir, target)
    names = [name for name, _ in normalized.NDS_TABLES]
    return normalized.denormalize(warehouse.read_layer(spark, target, warehouse.NDS_LAYER, names))


def dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    lookup = holiday_lookup(holiday_calendar(spark, source_dir))
    return _publish(spark, source_dir, "dds", "dim_time", star.dim_time(sales_lines(spark, source_dir), lookup))


def dim_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, source_dir, "dds", "dim_cities", star.dim_cities(sales_lines(spark, source_dir)))


def dim_branches(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, source_dir, "dds", "dim_branches", star.dim_branches(sales_lines(spark, source_dir)))


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, source_dir, "dds", "dim_customers", star.dim_customers(sales_lines(spark, source_dir)))


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, source_dir, "dds", "dim_products", star.dim_products(sales_lines(spark, source_dir)))


def dim_payment_methods(spark: SparkSession, source_dir: str) -> DataFrame:
    df = star.dim_payment_methods(sales_lines(spark, source_dir))
    return _publish(spark, source_dir, "dds", "dim_payment_methods", df)


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    df = star.fact_sales(sales_lines(spark, source_dir), warehouse.run_time())
    return _publish(spark, source_dir, "dds", "fact_sales", df)


# ---- the stored warehouse ----


def _stored(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {
        "fact_sales": read_source(spark, source_dir, DWH_FACT_SALES),
        "dim_cities": read_source(spark, source_dir, DWH_DIM_CITIES),
        "dim_branches": read_source(spark, source_dir, DWH_DIM_BRANCHES),
        "dim_customers": read_source(spark, source_dir, DWH_DIM_CUSTOMERS),
        "dim_products": read_source(spark, source_dir, DWH_DIM_PRODUCTS),
        "dim_payment_methods": read_source(spark, source_dir, DWH_DIM_PAYMENT_METHODS),
        "dim_time": read_source(spark, source_dir, DWH_DIM_TIME),
    }


def _merged_dimension(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Merge a stored dimension to its current rows and store the merged table."""
    merged = stored.latest_dimension(_stored(spark, source_dir)[name], name)
    return _publish(spark, source_dir, "merged", name, merged)


def latest_dim_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return _merged_dimension(spark, source_dir, "dim_cities")


def latest_dim_branches(spark: SparkSession, source_dir: str) -> DataFrame:
    return _merged_dimension(spark, source_dir, "dim_branches")


def latest_dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _merged_dimension(spark, source_dir, "dim_customers")


def latest_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _merged_dimension(spark, source_dir, "dim_products")


def latest_dim_payment_methods(spark: SparkSession, source_dir: str) -> DataFrame:
    return _merged_dimension(spark, source_dir, "dim_payment_methods")


def latest_dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return _merged_dimension(spark, source_dir, "dim_time")


def repair_stored_warehouse(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write a repaired copy of the stored star schema whose key audits pass."""
    lookup = holiday_lookup(holiday_calendar(spark, source_dir))
    return repair.repair_star_schema(_stored(spark, source_dir), lookup, _target(spark, target_dir))


def extend_stored_warehouse(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Add the landed sales to the stored star schema, in a copy of its tables."""
    return extend.extend_star_schema(
        _stored(spark, source_dir), read_source(spark, source_dir, SALES_FEED), holiday_calendar(spark, source_dir),
        _target(spark, target_dir),
    )


def dedupe_fact_reruns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove rerun copies from the stored fact and store the result."""
    kept = stored.dedupe_fact(read_source(spark, source_dir, DWH_FACT_SALES))
    return _publish(spark, source_dir, "merged", "fact_sales", kept)


def star_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = _stored(spark, source_dir)
    return stored.star_sales(tables["fact_sales"], tables)


def warehouse_branch_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = _stored(spark, source_dir)
    return stored.warehouse_branch_performance(stored.star_sales(stored.dedupe_fact(tables["fact_sales"]), tables))


def warehouse_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored.warehouse_monthly_sales(stored.dedupe_fact(read_source(spark, source_dir, DWH_FACT_SALES)))


def warehouse_holiday_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = stored.dedupe_fact(read_source(spark, source_dir, DWH_FACT_SALES))
    calendar = stored.latest_dimension(read_source(spark, source_dir, DWH_DIM_TIME), "dim_time")
    return stored.warehouse_holiday_summary(fact, calendar)


def audit_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored.primary_key_audit(_stored(spark, source_dir))


def audit_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored.foreign_key_audit(_stored(spark, source_dir))


def audit_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored.not_null_audit(_stored(spark, source_dir))


def _current_star_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored fact rows with rerun copies removed, joined to current dimension rows."""
    tables = _stored(spark, source_dir)
    return stored.star_sales(stored.dedupe_fact(tables["fact_sales"]), tables)


def warehouse_customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer segment figures from the stored warehouse, copies removed."""
    return reports.customer_segments(_current_star_sales(spark, source_dir))


def warehouse_product_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product margin from the stored warehouse, copies removed."""
    return reports.product_margin(_current_star_sales(spark, source_dir))
