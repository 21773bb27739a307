"""Work on the layers that a warehouse load has written: key audits and named tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import normalized, warehouse
from tillroll.sources.tables import table_path, write_table

# (child, parent, column) of every declared foreign key of the two layers.
BUILT_FOREIGN_KEYS = (
    ("branches", "cities", "city_id"),
    ("customers", "customer_types", "customer_type_id"),
    ("customers", "genders", "gender_id"),
    ("products", "product_lines", "product_line_id"),
    ("invoices", "branches", "branch_id"),
    ("invoices", "customers", "customer_id"),
    ("invoices", "payment_methods", "payment_method_id"),
    ("invoice_items", "invoices", "invoice_id"),
    ("invoice_items", "products", "product_id"),
    ("dim_branches", "dim_cities", "city_id"),
    ("fact_sales", "dim_branches", "branch_id"),
    ("fact_sales", "dim_customers", "customer_id"),
    ("fact_sales", "dim_products", "product_id"),
    ("fact_sales", "dim_payment_methods", "payment_id"),
    ("fact_sales", "dim_time", "date_id"),
)


def built_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The 17 tables of both layers as written under `target`."""
    nds = warehouse.read_layer(spark, target, warehouse.NDS_LAYER, [name for name, _ in normalized.NDS_TABLES])
    return nds | warehouse.read_layer(spark, target, warehouse.DDS_LAYER, warehouse.DDS_TABLES)


def key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of every primary key (a table's first column) and foreign key.

    A primary key is violated by each row with a null key and each beyond the first of
    a repeated one, a foreign key by each row whose non-null key has no parent row.
    """
    def row(kind: str, table: str, column: str, parent: str | None, found: DataFrame) -> DataFrame:
        names = {"constraint_type": kind, "table_name": table, "column_name": column, "parent_table": parent}
        return found.select(*(F.lit(v).cast("string").alias(k) for k, v in names.items()), "violations")

    rows = []
    for name, table in tables.items():
        key = table.columns[0]
        extra = table.agg((F.count(F.lit(1)) - F.count_distinct(key)).alias("violations"))
        rows.append(row("primary_key", name, key, None, extra))
    for child, parent, column in BUILT_FOREIGN_KEYS:
        used = tables[child].where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        orphans = used.join(tables[parent].select(column), column, "left_anti")
        rows.append(row("foreign_key", child, column, parent, orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))))
    return reduce(DataFrame.unionByName, rows)


def publish_tables(spark: SparkSession, target: str, nds_database: str, dwh_database: str) -> DataFrame:
    """Make the 18 tables written under `target` readable by name in two databases.

    A table of an earlier publication is pointed at the new files; other tables of the
    databases stay. Returns (layer, table_name, column_names, row_count), read by name.
    """
    raw = table_path(target, "published", warehouse.RAW_TABLE)
    write_table(warehouse.read_raw(spark, target), raw)
    places = [("nds", nds_database, warehouse.RAW_TABLE, raw)]
    places += [("nds", nds_database, n, table_path(target, warehouse.NDS_LAYER, n)) for n, _ in normalized.NDS_TABLES]
    places += [("dwh", dwh_database, n, table_path(target, warehouse.DDS_LAYER, n)) for n in warehouse.DDS_TABLES]
    for database in (nds_database, dwh_database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    rows = []
    for layer, database, name, path in places:
        full = f"`{database}`.`{name}`"
        if spark.catalog.tableExists(full):
            spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
            spark.catalog.refreshTable(full)
        else:
            spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{path}'")
        table = spark.table(full)
        rows.append(table.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
            F.lit(",".join(sorted(table.columns))).alias("column_names"), "row_count",
        ))
    return reduce(DataFrame.unionByName, rows)
