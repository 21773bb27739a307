"""The warehouse load: landed files to the raw table, the normalised layer and the
star schema, with a load log that lets a stopped load resume.

Layout under a target folder:

    raw/raw_sales            loadable lines, partitioned by batch_id
    raw/quarantine           rejected lines with their reason, a journal of loads
    nds/<table>              the ten normalised tables
    dds/<table>              the six dimensions and fact_sales
    _load_log                one row per finished step of every run

Every table write replaces the table (the raw tables replace only the files present
in the load), so rerunning a load on the same input leaves the same tables. Each
layer is built from the stored raw table, which cuts the lineage back to the feed and
lets a resumed run continue from what was committed.

A run is identified by a fingerprint of its input. A step is logged only after its
table is committed, with a digest of the table's content; a resumed run of the same input
redoes every step without a log entry (including one stopped inside its write) and every
table whose content has changed since, and reuses the others, together with the original
run's `loaded_at`.

Invoice items and facts number the lines in the same order, so the lines are sorted once,
into a folder that the run deletes when it ends. All other tables are built from there too:
unlike the raw table it has few files, however many batches were loaded. Lookups and most
dimensions need only the distinct categories of the lines, which are taken once for all of them.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime, timezone
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tillroll.operators.holidays import holiday_lookup
from tillroll.operators.ordering import store_numbered
from tillroll.plans import normalized, star
from tillroll.sources.feed import LINE_COLUMNS, QUARANTINE_SCHEMA, RAW_SCHEMA, quarantined_lines, stamp_loaded_at, stored_feed
from tillroll.sources.tables import (
    append_batches, exists, measured, measures, read_batches, read_journal, remove_folder, replace_batches, stored_measures, table_path,
    write_measured, write_table,
)

log = logging.getLogger(__name__)

RAW_LAYER, NDS_LAYER, DDS_LAYER = "raw", "nds", "dds"
RAW_TABLE, QUARANTINE_TABLE = "raw_sales", "quarantine"

# Star tables in write order: dimensions first, the fact last.
DDS_TABLES = (
    "dim_time",
    "dim_cities",
    "dim_branches",
    "dim_customers",
    "dim_products",
    "dim_payment_methods",
    "fact_sales",
)

# Columns whose distinct values make up the lookups and most dimensions.
CATEGORY_COLUMNS = ("branch", "city", "customer_type", "gender", "product_line", "payment")

COUNT_SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])
LOG_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("loaded_at", TimestampType()),
        StructField("step", StringType()),
        StructField("row_count", LongType()),
        StructField("content", StringType()),
        StructField("logged_at", TimestampType()),
    ]
)
STARTED = "_started"


NO_LINES = "no loadable sales lines: the star schema is not built from empty input"


class EmptyInputError(ValueError):
    """The star schema was asked to load no lines."""


def run_time() -> datetime:
    """The time that stamps every row of a run, to the microsecond, in UTC."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def raw_path(target: str) -> str:
    return table_path(target, RAW_LAYER, RAW_TABLE)


def quarantine_path(target: str) -> str:
    return table_path(target, RAW_LAYER, QUARANTINE_TABLE)


def read_raw(spark: SparkSession, target: str) -> DataFrame:
    """The stored raw table, columns in table order; without rows if nothing was loadable."""
    return read_batches(spark, raw_path(target), RAW_SCHEMA)


# ---- raw load ----


def store_lines(
    parsed: DataFrame, loaded_at: datetime, raw: str, quarantine: str, batches: DataFrame | None = None
) -> None:
    """Write parsed lines to the raw table or, with their reason, to the quarantine.

    `batches` names the loaded batches where some may have no line at all.
    """
    batches = parsed if batches is None else batches
    loadable = parsed.filter(F.col("reject_reason").isNull()).select(*LINE_COLUMNS)
    replace_batches(stamp_loaded_at(loadable, loaded_at), batches, raw)
    rejected = parsed.filter(F.col("reject_reason").isNotNull()).select(
        "batch_id", "received_at", "line_no", F.col("reject_reason").alias("reason")
    )
    append_batches(rejected, batches, quarantine)


def load_raw_sales(
    feed: DataFrame, target: str, loaded_at: datetime, batches: DataFrame | None = None
) -> DataFrame:
    """Validate the feed, write loadable lines to the raw table, partitioned by batch_id,
    and rejected ones to quarantine, replacing the batches present (or those in `batches`,
    which may have no line). Returns the stored raw table."""
    with stored_feed(feed, target) as parsed:
        store_lines(parsed, loaded_at, raw_path(target), quarantine_path(target), batches)
    return read_raw(feed.sparkSession, target)


def write_quarantine(feed: DataFrame, target: str) -> DataFrame:
    """Write only the rejected lines of the feed to quarantine and return them."""
    append_batches(quarantined_lines(feed), feed, quarantine_path(target))
    return read_quarantine(feed.sparkSession, target)


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    return read_journal(spark, quarantine_path(target), QUARANTINE_SCHEMA)


# ---- layers ----


Measures = tuple[int, str]  # rows of a table and the digest of its content


class NumberedLines:
    """Lines of one load with their number in `LINE_ID`, and their distinct categories.

    Both are stored under `folder` when first asked for, and only once.
    """

    def __init__(self, lines: DataFrame, folder: str):
        self.lines, self.folder = lines, folder
        self.stored, self.seen = False, Observation()

    def __call__(self) -> DataFrame:
        return self._numbered

    @cached_property
    def _numbered(self) -> DataFrame:
        self.stored = True
        lines = self.lines.select(*LINE_COLUMNS)
        return store_numbered(
            lines, normalized.LINE_ORDER, normalized.LINE_ID, f"{self.folder}/lines",
            seen=self.seen, figures=measures(lines),
        )

    @property
    def measures(self) -> Measures:
        """Rows and content digest of the lines, taken while they were stored."""
        self()
        return measured(self.seen.get)

    @cached_property
    def categories(self) -> DataFrame:
        """Each combination of `CATEGORY_COLUMNS` that occurs, once."""
        return write_table(self().select(*CATEGORY_COLUMNS).distinct(), f"{self.folder}/categories")


@contextmanager
def numbered_lines(lines: DataFrame, target: str) -> Iterator[NumberedLines]:
    """Stored lines, numbered for the tables of a run; their folder goes when the run ends."""
    numbered = NumberedLines(lines, f"{target.rstrip('/')}/_numbered_lines-{uuid.uuid4().hex}")
    try:
        yield numbered
    finally:
        if numbered.stored:
            remove_folder(lines.sparkSession, numbered.folder)


def nds_builders(lines: NumberedLines) -> list[tuple[str, Callable[[], DataFrame]]]:
    """(table, builder) of the ten normalised tables over numbered lines."""
    builders = dict(normalized.NDS_TABLES) | {"invoice_items": normalized.invoice_items}
    per_line = ("products", "invoices", "invoice_items")
    return [
        (name, lambda name=name, build=build: build(lines() if name in per_line else lines.categories))
        for name, build in builders.items()
    ]


def dds_builders(
    lines: NumberedLines, calendar: DataFrame, loaded_at: datetime
) -> list[tuple[str, Callable[[], DataFrame]]]:
    """(table, builder) of the star tables over numbered lines, dimensions first."""
    lookup = holiday_lookup(calendar)
    return [
        ("dim_time", lambda: star.dim_time(lines(), lookup)),
        ("dim_cities", lambda: star.dim_cities(lines.categories)),
        ("dim_branches", lambda: star.dim_branches(lines.categories)),
        ("dim_customers", lambda: star.dim_customers(lines.categories)),
        ("dim_products", lambda: star.dim_products(lines())),
        ("dim_payment_methods", lambda: star.dim_payment_methods(lines.categories)),
        ("fact_sales", lambda: star.fact_rows(lines(), loaded_at)),
    ]


def _write_steps(target: str, layer: str, steps, done: dict[str, Measures], record) -> list[tuple[str, int]]:
    counts = []
    for name, build in steps:
        if name not in done:
            done[name] = write_measured(build(), table_path(target, layer, name))
            record(name, *done[name])
        counts.append((name, done[name][0]))
    return counts


def build_normalized_layer(raw: DataFrame, target: str) -> DataFrame:
    """Write the ten normalised tables from `raw` and return (table_name, row_count)."""
    with numbered_lines(raw, target) as lines:
        counts = _write_steps(target, NDS_LAYER, nds_builders(lines), {}, lambda *_: None)
    return raw.sparkSession.createDataFrame(counts, COUNT_SCHEMA)


def require_lines(raw: DataFrame) -> None:
    """Fail when there is no line to load."""
    if raw.isEmpty():
        raise EmptyInputError(NO_LINES)


def build_star_schema(raw: DataFrame, calendar: DataFrame, target: str, loaded_at: datetime) -> DataFrame:
    """Write the six dimensions, then the fact, and return (table_name, row_count).

    Fails on empty input. Dimensions and fact are replaced on every run.
    """
    require_lines(raw)
    with numbered_lines(raw, target) as lines:
        counts = _write_steps(target, DDS_LAYER, dds_builders(lines, calendar, loaded_at), {}, lambda *_: None)
    return raw.sparkSession.createDataFrame(counts, COUNT_SCHEMA)


def read_layer(spark: SparkSession, target: str, layer: str, names) -> dict[str, DataFrame]:
    return {n: spark.read.parquet(table_path(target, layer, n)) for n in names}


# ---- the whole load, with a log for resuming ----


def input_fingerprint(feed: DataFrame, calendar: DataFrame) -> str:
    """A fingerprint of the load's input, independent of row order: row counts and
    order-free hashes of all cells of the feed and of the calendar."""
    cells = F.xxhash64(*sorted(feed.columns))
    f = feed.agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(cells).alias("h"), F.sum(cells % 1000003).alias("s")
    ).first()
    c = calendar.agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("ord", "date", "name")).alias("h")
    ).first()
    return f"feed:{f['n']}:{f['h']}:{f['s']}|calendar:{c['n']}:{c['h']}"


def _log_path(target: str) -> str:
    return f"{target.rstrip('/')}/_load_log"


def _read_log(spark: SparkSession, target: str) -> DataFrame | None:
    path = _log_path(target)
    return spark.read.schema(LOG_SCHEMA).parquet(path) if exists(spark, path) else None


def _append_log(
    spark: SparkSession, target: str, run_id: str, loaded_at: datetime, step: str, rows: int, content: str = ""
) -> None:
    row = [(run_id, loaded_at, step, rows, content, run_time())]
    spark.createDataFrame(row, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(_log_path(target))


def _resume_point(spark: SparkSession, target: str, run_id: str) -> tuple[datetime | None, dict[str, Measures]]:
    """The latest started run of this input and the steps it finished."""
    logged = _read_log(spark, target)
    if logged is None:
        return None, {}
    runs = logged.filter((F.col("run_id") == run_id) & (F.col("step") == STARTED))
    latest = runs.agg(F.max("loaded_at").alias("t")).first()["t"]
    if latest is None:
        return None, {}
    steps = (
        logged.filter((F.col("run_id") == run_id) & (F.col("loaded_at") == F.lit(latest)) & (F.col("step") != STARTED))
        .groupBy("step")
        .agg(F.max_by(F.struct("row_count", "content"), "logged_at").alias("table"))
        .collect()
    )
    return latest, {r["step"]: tuple(r["table"]) for r in steps}


def finished_tables(spark: SparkSession, target: str, run_id: str) -> dict[str, Measures]:
    """Rows and content digest of every table that the latest run of this input has written."""
    return _resume_point(spark, target, run_id)[1]


def _found(spark: SparkSession, target: str, name: str) -> Measures | None:
    """What a logged table holds now, or None if it can't be read any more."""
    try:
        if name == RAW_TABLE:
            return stored_measures(read_raw(spark, target).select(*LINE_COLUMNS))
        layer = DDS_LAYER if name in DDS_TABLES else NDS_LAYER
        return stored_measures(spark.read.parquet(table_path(target, layer, name)))
    except AnalysisException:
        return None


def build_warehouse(
    feed: DataFrame,
    calendar: DataFrame,
    target: str,
    resume: bool = False,
    after_step: Callable[[str], None] | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the whole load and return 18 rows of (table_name, row_count): raw_sales,
    the ten normalised tables and the seven star tables.

    With `resume`, a stopped run of the same input is finished: committed steps are
    kept if their tables still hold what was written, and the rest are redone. `after_step`
    is called with each step's name once its table is committed and logged. `run_id` is the
    input's fingerprint, if it is known already.
    """
    spark = feed.sparkSession
    run_id = run_id or input_fingerprint(feed, calendar)
    loaded_at, done = (_resume_point(spark, target, run_id) if resume else (None, {}))
    if loaded_at is None:
        loaded_at, done = run_time(), {}
        _append_log(spark, target, run_id, loaded_at, STARTED, 0)
    else:
        log.info("resuming load %s from %s; %d steps already committed", run_id, loaded_at, len(done))

    def record(step: str, rows: int, content: str) -> None:
        _append_log(spark, target, run_id, loaded_at, step, rows, content)
        if after_step is not None:
            after_step(step)

    done = {name: table for name, table in done.items() if _found(spark, target, name) == table}
    with ExitStack() as run:
        if RAW_TABLE in done:
            lines = run.enter_context(numbered_lines(read_raw(spark, target), target))
        else:
            parsed = run.enter_context(stored_feed(feed, target))
            store_lines(parsed, loaded_at, raw_path(target), quarantine_path(target))
            lines = run.enter_context(numbered_lines(parsed.where("reject_reason is null"), target))
            done[RAW_TABLE] = lines.measures
            record(RAW_TABLE, *done[RAW_TABLE])
        counts = [(RAW_TABLE, done[RAW_TABLE][0])]
        counts += _write_steps(target, NDS_LAYER, nds_builders(lines), done, record)
        if not done[RAW_TABLE][0]:
            raise EmptyInputError(NO_LINES)
        counts += _write_steps(target, DDS_LAYER, dds_builders(lines, calendar, loaded_at), done, record)
    return spark.createDataFrame(counts, COUNT_SCHEMA)
