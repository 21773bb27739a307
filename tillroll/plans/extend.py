"""Adding new sales to a stored star schema without building it again.

Stored facts of an invoice and day that the new lines cover give way to the new ones; all
others keep their ids. New facts get ids after the greatest stored one. Dimensions keep
their current rows and gain one for each key they lack. The stored tables are left as found;
the extended ones are written beside them, dimensions first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans import star, stored, warehouse
from tillroll.sources.feed import stored_feed
from tillroll.sources.tables import append_batches, table_path, write_measured

EXTENDED = "extended"
COUNT_SCHEMA = "table_name string, kept_rows long, replaced_rows long, added_rows long, row_count long"
INVOICE_DAY = ["invoice_id", "date_id"]


def _write_parts(kept: DataFrame, added: DataFrame, path: str) -> tuple[int, int]:
    """Write both parts into one table; the number of rows of each."""
    return write_measured(kept, path)[0], write_measured(added.select(*kept.columns), path, "append")[0]


def extend_star_schema(tables: dict[str, DataFrame], feed: DataFrame, calendar: DataFrame, target: str) -> DataFrame:
    """Write the seven tables with the valid lines of `feed` added; what each kept and gained.

    Adding lines that are in the tables already replaces them by themselves, so no table
    grows. Rejected lines go to the quarantine under `target`.
    """
    spark, loaded_at, counts = feed.sparkSession, warehouse.run_time(), []
    with stored_feed(feed, target) as parsed:
        rejected = parsed.where("reject_reason is not null").select(
            "batch_id", "received_at", "line_no", F.col("reject_reason").alias("reason")
        )
        append_batches(rejected, parsed, warehouse.quarantine_path(target))
        with warehouse.numbered_lines(parsed.where("reject_reason is null"), target) as lines:
            for name, build in warehouse.dds_builders(lines, calendar, loaded_at):
                if name == "fact_sales":
                    continue
                key = stored.DIMENSION_KEYS[name]
                kept = stored.latest_dimension(tables[name], name)
                missing = stored.latest_dimension(build().select(*tables[name].columns), name).join(kept, key, "left_anti")
                n_kept, n_added = _write_parts(kept, missing, table_path(target, EXTENDED, name))
                counts.append((f"dwh_{name}", n_kept, 0, n_added, n_kept + n_added))

            fact = tables["fact_sales"]
            last_id = fact.agg(F.max("sale_id")).first()[0] or 0
            current = stored.dedupe_fact(fact)
            covered = lines().select("invoice_id", F.col("date").alias("date_id")).distinct()
            added = star.fact_rows(lines(), loaded_at, first_id=last_id + 1)
            n_kept, n_added = _write_parts(
                current.join(covered, INVOICE_DAY, "left_anti"), added, table_path(target, EXTENDED, "fact_sales")
            )
            replaced = current.join(covered, INVOICE_DAY, "left_semi").count()
            counts.append(("dwh_fact_sales", n_kept, replaced, n_added, n_kept + n_added))
    return spark.createDataFrame(counts, COUNT_SCHEMA)
