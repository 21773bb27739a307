"""Repair of a stored star schema: copies removed, versions merged, missing parents added."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans import star, stored
from tillroll.sources.tables import table_path, write_table

log = logging.getLogger(__name__)

REPAIRED = "repaired"
COUNT_SCHEMA = "table_name string, stored_rows long, kept_rows long, added_rows long, row_count long"


class RepairError(RuntimeError):
    """The repaired tables still have repeated or orphaned keys."""


def missing_parents(child: DataFrame, parent: DataFrame, name: str, key: str, lookup: DataFrame) -> DataFrame:
    """A row of dimension `name` for each key of `child` that `parent` lacks.

    All columns but the key are empty. A city takes the smallest name its branches give, a
    date what the calendar says.
    """
    orphans = child.where(F.col(key).isNotNull()).join(parent.select(key), key, "left_anti")
    if name == "dim_time":
        return star.dim_time(orphans.select(F.col(key).alias("date")), lookup).select(*parent.columns)
    if name == "dim_cities":
        filled = orphans.groupBy(key).agg(F.coalesce(F.min("city_name"), F.lit("")).alias("city_name"))
    else:
        filled = orphans.select(key).distinct()
    filled = filled.withColumn("_version", F.lit(1).cast("long"))
    return filled.select(*(F.col(c) if c in filled.columns else F.lit("").alias(c) for c in parent.columns))


def repair_star_schema(tables: dict[str, DataFrame], lookup: DataFrame, target: str) -> DataFrame:
    """Write the seven repaired tables under `target` and return what each kept and gained.

    `tables` are left as found. Repeated and orphaned keys in the written tables fail the
    repair; nulls that the stored rows had are only logged.
    """
    spark = tables["fact_sales"].sparkSession

    def write(name: str, rows: DataFrame) -> DataFrame:
        return write_table(rows, table_path(target, REPAIRED, name))

    done = {"fact_sales": write("fact_sales", stored.dedupe_fact(tables["fact_sales"]))}
    facts = done["fact_sales"].count()
    counts = [("dwh_fact_sales", tables["fact_sales"].count(), facts, 0, facts)]
    for child, name, key in stored.FOREIGN_KEYS:  # branches come before the cities they name
        kept = stored.latest_dimension(tables[name], name)
        done[name] = write(name, kept.unionByName(missing_parents(done[child], kept, name, key, lookup)))
        n_kept, n = kept.count(), done[name].count()
        counts.append((f"dwh_{name}", tables[name].count(), n_kept, n - n_kept, n))

    repeated = stored.primary_key_audit(done).where("extra_rows > 0").select("table_name")
    orphaned = stored.foreign_key_audit(done).where("orphan_rows > 0").select("child")
    broken = [r[0] for r in repeated.union(orphaned).collect()]
    if broken:
        raise RepairError("keys still repeated or orphaned in " + ", ".join(sorted(set(broken))))
    for r in stored.not_null_audit(done).where("nulls > 0").collect():
        log.warning("%s.%s keeps %d nulls of the stored rows", r.table_name, r.column_name, r.nulls)
    return spark.createDataFrame(counts, COUNT_SCHEMA)
