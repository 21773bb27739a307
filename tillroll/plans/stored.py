"""Work on a star schema as it was stored: version merges, removal of rerun copies,
the fact joined back to its dimensions, key audits and reports.

Stored dimensions may hold several versions of a key; the current row is the newest
version. Stored facts may hold copies appended by repeated load runs; one row per
fact key (the latest load) is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import round2_half_even
from tillroll.operators.relational import latest_by_version

# Key of every stored star table.
DIMENSION_KEYS = {
    "dim_cities": ["city_id"],
    "dim_branches": ["branch_id"],
    "dim_customers": ["customer_id"],
    "dim_products": ["product_id"],
    "dim_payment_methods": ["payment_id"],
    "dim_time": ["date_id"],
}
FACT_KEY = ["sale_id", "date_id", "invoice_id"]

# Fact columns that may be null; every other stored star column is required.
NULLABLE_FACT_COLUMNS = ("gross_margin_percent", "gross_income", "rating")

# (child, parent, column) of every declared foreign key of the star schema.
FOREIGN_KEYS = (
    ("fact_sales", "dim_branches", "branch_id"),
    ("fact_sales", "dim_customers", "customer_id"),
    ("fact_sales", "dim_products", "product_id"),
    ("fact_sales", "dim_payment_methods", "payment_id"),
    ("fact_sales", "dim_time", "date_id"),
    ("dim_branches", "dim_cities", "city_id"),
)


def latest_dimension(dim: DataFrame, name: str) -> DataFrame:
    """The current row of every key of a stored dimension."""
    return latest_by_version(dim, DIMENSION_KEYS[name], as_text=(name != "dim_time"))


def dedupe_fact(fact: DataFrame) -> DataFrame:
    """One row per fact key: the one with the latest `loaded_at`.

    Copies tied on `loaded_at` are equal in every column, so after a semi-join to the
    latest load per key, a distinct over the whole row removes them. The per-key
    aggregate and the distinct both combine map-side, and the distinct reuses the
    join's partitioning on the key.
    """
    latest = fact.groupBy(*FACT_KEY).agg(F.max("loaded_at").alias("loaded_at"))
    kept = fact.join(latest, [*FACT_KEY, "loaded_at"], "left_semi")
    return kept.distinct().select(*FACT_KEY, *[c for c in fact.columns if c not in FACT_KEY])


def star_sales(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows joined to the current dimension rows, under the sales column names.

    Every fact row is kept; a key without a dimension row gives nulls. Dimensions
    are small: the planner broadcasts them when their size is under the session's
    broadcast threshold and shuffles otherwise.
    """
    branches = latest_dimension(dims["dim_branches"], "dim_branches").select(
        "branch_id", F.col("branch_name").alias("branch"), F.col("city_name").alias("city")
    )
    customers = latest_dimension(dims["dim_customers"], "dim_customers").select(
        "customer_id", "customer_type", "gender"
    )
    products = latest_dimension(dims["dim_products"], "dim_products").select("product_id", "product_line")
    payments = latest_dimension(dims["dim_payment_methods"], "dim_payment_methods").select(
        "payment_id", F.col("payment_type").alias("payment")
    )
    joined = (
        fact.join(branches, "branch_id", "left")
        .join(customers, "customer_id", "left")
        .join(products, "product_id", "left")
        .join(payments, "payment_id", "left")
    )
    return joined.select(
        "sale_id",
        "loaded_at",
        "invoice_id",
        "branch",
        "city",
        "customer_type",
        "gender",
        "product_line",
        "unit_price",
        "quantity",
        F.col("tax_amount").alias("tax_5percent"),
        F.col("total_amount").alias("total"),
        F.col("date_id").alias("date"),
        "payment",
        "cogs",
        "gross_margin_percent",
        "gross_income",
        "rating",
    )


def warehouse_branch_performance(sales: DataFrame) -> DataFrame:
    """Branch performance over star sales rows (decimal measures)."""
    figures = (
        sales.filter(F.col("branch").isNotNull() & F.col("city").isNotNull())
        .groupBy("branch", "city")
        .agg(
            F.sum("total").alias("_sum"),
            F.count("total").alias("_n"),
            F.count_distinct("invoice_id").cast("bigint").alias("transactions"),
            F.sum("rating").alias("_rating_sum"),
            F.count("rating").alias("_rating_n"),
        )
    )
    total = F.coalesce(F.col("_sum").cast("double"), F.lit(0.0))
    avg = F.try_divide(F.col("_sum").cast("double"), F.col("_n").cast("double"))
    avg_rating = F.try_divide(F.col("_rating_sum").cast("double"), F.col("_rating_n").cast("double"))
    return figures.select(
        "branch",
        "city",
        round2_half_even(total).alias("total_sales"),
        round2_half_even(avg).alias("avg_transaction"),
        "transactions",
        round2_half_even(avg_rating).alias("avg_rating"),
    )


def warehouse_monthly_sales(fact: DataFrame) -> DataFrame:
    """Exact sales, transactions and quantity per (year, month) of the fact."""
    return (
        fact.withColumns({"year": F.year("date_id"), "month": F.month("date_id")})
        .groupBy("year", "month")
        .agg(
            F.sum("total_amount").cast("decimal(20,2)").alias("total_sales"),
            F.count_distinct("invoice_id").cast("bigint").alias("transactions"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
        )
    )


def warehouse_holiday_summary(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Exact sales, transactions and quantity per holiday flag of the current
    calendar row (null for dates without one)."""
    flags = calendar.select("date_id", "is_holiday")
    return (
        fact.join(flags, "date_id", "left")
        .groupBy("is_holiday")
        .agg(
            F.sum("total_amount").cast("decimal(20,2)").alias("total_sales"),
            F.count_distinct("invoice_id").cast("bigint").alias("transactions"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
        )
    )


# ---- audits ----


def primary_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per stored table: rows with a null key column, key values on more than one
    row, and the rows beyond the first for those values."""
    keys = dict(DIMENSION_KEYS)
    keys["fact_sales"] = FACT_KEY
    parts = []
    for name, key in keys.items():
        df = tables[name]
        any_null = F.lit(False)
        for k in key:
            any_null = any_null | F.col(k).isNull()
        per_key = df.filter(~any_null).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
        repeated = per_key.agg(
            F.count_if(F.col("_n") > 1).cast("bigint").alias("repeated_keys"),
            F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n") - 1)), F.lit(0)).cast("bigint").alias("extra_rows"),
        )
        nulls = df.agg(F.count_if(any_null).cast("bigint").alias("null_keys"))
        parts.append(
            nulls.crossJoin(repeated).select(
                F.lit(f"dwh_{name}").alias("table_name"), "null_keys", "repeated_keys", "extra_rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per declared link: child rows whose non-null key has no parent row of any
    version, and the distinct such keys."""
    parts = []
    for child, parent, column in FOREIGN_KEYS:
        keys = tables[parent].select(column).distinct()
        orphans = tables[child].select(column).filter(F.col(column).isNotNull()).join(keys, column, "left_anti")
        parts.append(
            orphans.agg(
                F.count(F.lit(1)).cast("bigint").alias("orphan_rows"),
                F.count_distinct(column).cast("bigint").alias("orphan_keys"),
            ).select(
                F.lit(f"dwh_{child}").alias("child"),
                F.lit(f"dwh_{parent}").alias("parent"),
                F.lit(column).alias("column_name"),
                "orphan_rows",
                "orphan_keys",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def not_null_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per required column of the stored star schema: rows where it is null."""
    parts = []
    for name in [*DIMENSION_KEYS, "fact_sales"]:
        df = tables[name]
        required = [c for c in df.columns if not (name == "fact_sales" and c in NULLABLE_FACT_COLUMNS)]
        row = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in required])
        stacked = row.selectExpr(
            f"stack({len(required)}, " + ", ".join(f"'{c}', `{c}`" for c in required) + ") as (column_name, nulls)"
        )
        parts.append(stacked.select(F.lit(f"dwh_{name}").alias("table_name"), "column_name", "nulls"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
