"""The normalised layer: ten tables split out of the typed sales lines.

Keys are integer hashes of the natural text (`hash_key`), so every table is built
independently from the lines, with no lookup joins, and a rerun yields the same keys.
The five lookups come from one reduced set of distinct category combinations; branch
and invoice headers pick one deterministic value where the lines disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions.columns import half_up, hash_key, joined_text
from tillroll.operators.ordering import assign_row_ids

# Order that numbers invoice items and fact rows.
LINE_ORDER = ["invoice_id", "date", "batch_id", "line_no"]
LINE_ID = "_line_id"


def _lookup(lines: DataFrame, column: str, id_col: str, name_col: str) -> DataFrame:
    values = lines.select(column).filter(F.col(column).isNotNull()).distinct()
    return values.select(hash_key(column).alias(id_col), F.col(column).alias(name_col))


def nds_cities(lines: DataFrame) -> DataFrame:
    return _lookup(lines, "city", "city_id", "city")


def nds_customer_types(lines: DataFrame) -> DataFrame:
    return _lookup(lines, "customer_type", "customer_type_id", "type_name")


def nds_genders(lines: DataFrame) -> DataFrame:
    return _lookup(lines, "gender", "gender_id", "gender_name")


def nds_product_lines(lines: DataFrame) -> DataFrame:
    return _lookup(lines, "product_line", "product_line_id", "line_name")


def nds_payment_methods(lines: DataFrame) -> DataFrame:
    return _lookup(lines, "payment", "payment_method_id", "method_name")


def branch_cities(lines: DataFrame) -> DataFrame:
    """One row per branch text with the smallest city (code-point order) on its lines."""
    return (
        lines.filter(F.col("branch").isNotNull() & F.col("city").isNotNull())
        .groupBy("branch")
        .agg(F.min("city").alias("city"))
    )


def nds_branches(lines: DataFrame) -> DataFrame:
    """One row per branch with its key and the key of one city, chosen as the
    smallest city the branch reports."""
    return branch_cities(lines).select(
        hash_key("branch").alias("branch_id"), F.col("branch").alias("branch_name"), hash_key("city").alias("city_id")
    )


def nds_customers(lines: DataFrame) -> DataFrame:
    """One row per (customer_type, gender) pair; the segment key hashes the two texts
    joined without a separator, so differently split pairs can share a key."""
    pairs = (
        lines.select("customer_type", "gender")
        .filter(F.col("customer_type").isNotNull() & F.col("gender").isNotNull())
        .distinct()
    )
    return pairs.select(
        hash_key(joined_text("customer_type", "gender")).alias("customer_id"),
        hash_key("customer_type").alias("customer_type_id"),
        hash_key("gender").alias("gender_id"),
    )


def nds_products(lines: DataFrame) -> DataFrame:
    """One row per product line with the mean unit price over its lines, each line
    counting once whatever its quantity, rounded half up to two places."""
    per_line = lines.filter(F.col("product_line").isNotNull()).groupBy("product_line").agg(
        F.sum(F.col("unit_price").cast(DecimalType(18, 4))).alias("_sum"), F.count("unit_price").alias("_n")
    )
    mean = F.col("_sum") / F.col("_n").cast(DecimalType(20, 0))
    return per_line.select(
        hash_key("product_line").alias("product_id"),
        hash_key("product_line").alias("product_line_id"),
        F.round(mean, 2).cast(DecimalType(10, 2)).alias("unit_price"),
    )


def nds_invoices(lines: DataFrame) -> DataFrame:
    """One header per (invoice_id, date), taken from its line with the smallest
    (batch_id, line_no)."""
    first = F.min_by(
        F.struct("branch", "customer_type", "gender", "time", "payment", "rating"),
        F.struct("batch_id", "line_no"),
    )
    headers = lines.groupBy("invoice_id", "date").agg(first.alias("_h"))
    return headers.select(
        "invoice_id",
        hash_key("_h.branch").alias("branch_id"),
        hash_key(F.concat(F.col("_h.customer_type"), F.col("_h.gender"))).alias("customer_id"),
        "date",
        F.col("_h.time").alias("time"),
        hash_key("_h.payment").alias("payment_method_id"),
        half_up(F.col("_h.rating"), 3, 1).alias("rating"),
    )


def nds_invoice_items(lines: DataFrame) -> DataFrame:
    """One item per line, numbered from 0 without gaps in (invoice_id, date,
    batch_id, line_no) order, with product key, quantity and rounded measures."""
    return invoice_items(assign_row_ids(lines, LINE_ORDER, LINE_ID))


def invoice_items(numbered: DataFrame) -> DataFrame:
    """Items of lines that have their number, from 0, in `LINE_ID`."""
    return numbered.select(
        F.col(LINE_ID).alias("item_id"),
        "invoice_id",
        hash_key("product_line").alias("product_id"),
        F.col("quantity").cast("bigint").alias("quantity"),
        half_up("tax_5percent", 10, 2).alias("tax_amount"),
        half_up("total", 10, 2).alias("total"),
        half_up("cogs", 10, 2).alias("cogs"),
        half_up("gross_margin_percent", 5, 2).alias("gross_margin_percentage"),
        half_up("gross_income", 10, 2).alias("gross_income"),
    )


# Table name (as stored) and builder of every normalised table, in load order.
NDS_TABLES = (
    ("cities", nds_cities),
    ("customer_types", nds_customer_types),
    ("genders", nds_genders),
    ("product_lines", nds_product_lines),
    ("payment_methods", nds_payment_methods),
    ("branches", nds_branches),
    ("customers", nds_customers),
    ("products", nds_products),
    ("invoices", nds_invoices),
    ("invoice_items", nds_invoice_items),
)


def _one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key, the smallest by the other columns, so a lookup never
    multiplies the rows it is joined to."""
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(F.min(F.struct(*others)).alias("_r")).select(key, "_r.*")


def denormalize(tables: dict[str, DataFrame]) -> DataFrame:
    """Rebuild sales lines from the normalised tables.

    Items join invoices on invoice_id (an invoice on two dates doubles its items);
    the lookups are joined by key, a missing parent giving nulls. The two large
    tables meet in a shuffle join; the lookups are small and adaptive execution
    broadcasts them at run time.
    """
    items, invoices = tables["invoice_items"], tables["invoices"]
    headers = invoices.select("invoice_id", "date", "time", "branch_id", "customer_id", "payment_method_id", "rating")
    branches = _one_per_key(
        tables["branches"].select("branch_id", "branch_name", F.col("city_id").alias("_branch_city_id")), "branch_id"
    )
    cities = _one_per_key(tables["cities"].select(F.col("city_id").alias("_branch_city_id"), "city"), "_branch_city_id")
    customers = _one_per_key(tables["customers"], "customer_id")
    products = _one_per_key(tables["products"].select("product_id", "product_line_id"), "product_id")
    joined = (
        items.join(headers, "invoice_id")
        .join(branches, "branch_id", "left")
        .join(cities, "_branch_city_id", "left")
        .join(customers, "customer_id", "left")
        .join(_one_per_key(tables["customer_types"], "customer_type_id"), "customer_type_id", "left")
        .join(_one_per_key(tables["genders"], "gender_id"), "gender_id", "left")
        .join(products, "product_id", "left")
        .join(_one_per_key(tables["product_lines"], "product_line_id"), "product_line_id", "left")
        .join(_one_per_key(tables["payment_methods"], "payment_method_id"), "payment_method_id", "left")
    )
    return joined.select(
        "item_id",
        "invoice_id",
        "date",
        "time",
        "branch_name",
        "city",
        "type_name",
        "gender_name",
        "line_name",
        "method_name",
        "quantity",
        "total",
        "rating",
    )
