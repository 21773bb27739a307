"""The landed sales feed: choose deliveries, remove copies, parse and validate lines.

Each landed CSV file is one `batch_id`. A file can be delivered more than once; only
its latest delivery counts, and rows landed twice within a delivery count once. Every
cell arrives as text. A line is loaded when its required fields are present and its
date and numbers parse; otherwise it is quarantined with the first failing reason.

Plan shape: the latest delivery per file comes from a partial/final aggregate over
just `(batch_id, received_at)`. That is one row per landed file, so it is broadcast and the
feed itself is not shuffled for it. Cells are parsed where they are read, and copies are then
removed on `(batch_id, received_at, line_no)`, combined map-side before the feed's only
shuffle. What travels are typed values, and of those only the ones a report uses.

A load needs every column, so it first counts the hashes of the lines' keys, one number a line.
Lines whose hash is unique have no copy and are stored where they are read; only the others are
sorted and shuffled to remove copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    exact_text,
    is_missing,
    parse_decimal,
    parse_int,
    parse_mdy_date,
)
from tillroll.sources.tables import staged

# The 17 sale fields of a landed line, in file order.
SALE_COLUMNS = (
    "invoice_id",
    "branch",
    "city",
    "customer_type",
    "gender",
    "product_line",
    "unit_price",
    "quantity",
    "tax_5percent",
    "total",
    "date",
    "time",
    "payment",
    "cogs",
    "gross_margin_percent",
    "gross_income",
    "rating",
)

# Fields kept as the cell's exact text.
TEXT_COLUMNS = ("invoice_id", "branch", "city", "customer_type", "gender", "product_line", "time", "payment")
# Fields a line cannot be loaded without.
REQUIRED_TEXT = ("invoice_id", "branch", "city", "product_line", "payment")
# Money and percentage fields, parsed as decimal numbers.
AMOUNT_COLUMNS = ("unit_price", "tax_5percent", "total", "cogs", "gross_margin_percent", "gross_income")
# Numeric sale fields in file order, as typed in the raw table.
NUMERIC_COLUMNS = (
    "unit_price",
    "quantity",
    "tax_5percent",
    "total",
    "cogs",
    "gross_margin_percent",
    "gross_income",
    "rating",
)

# Quarantine reasons, in the order they are checked.
MISSING_FIELD = "missing_field"
BAD_DATE = "bad_date"
BAD_NUMBER = "bad_number"
BAD_RATING = "bad_rating"

# Columns of the raw table, without the load stamp.
LINE_COLUMNS = ("batch_id", "line_no") + SALE_COLUMNS
RAW_COLUMNS = LINE_COLUMNS + ("loaded_at",)
_LINE_TYPES = {"line_no": "int", "quantity": "int", "date": "date", "loaded_at": "timestamp"}
RAW_SCHEMA = ", ".join(
    f"{c} {_LINE_TYPES.get(c) or ('double' if c in NUMERIC_COLUMNS else 'string')}" for c in RAW_COLUMNS
)
QUARANTINE_SCHEMA = "batch_id string, received_at timestamp, line_no int, reason string"


class MissingColumnsError(ValueError):
    """A sales input lacks some of the 17 sale fields."""


def require_columns(df: DataFrame, names=SALE_COLUMNS) -> None:
    """Fail, naming every missing column, unless all `names` are present.

    Extra columns are allowed. Runs no Spark job.
    """
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise MissingColumnsError("sales input lacks columns: " + ", ".join(missing))


def latest_deliveries(feed: DataFrame) -> DataFrame:
    """One row per file: `batch_id` and the `received_at` of its latest delivery."""
    return feed.groupBy("batch_id").agg(F.max("received_at").alias("received_at"))


def latest_lines(feed: DataFrame) -> DataFrame:
    """Lines of the latest delivery of each file, as landed, copies included."""
    require_columns(feed)
    return feed.select("batch_id", "received_at", "line_no", *SALE_COLUMNS).join(
        F.broadcast(latest_deliveries(feed)), ["batch_id", "received_at"], "left_semi"
    )


def without_copies(lines: DataFrame) -> DataFrame:
    """Each line once: rows equal in these three columns are identical copies."""
    # The line number leads, as it tells rows apart soonest when they are sorted.
    return lines.dropDuplicates(["line_no", "received_at", "batch_id"])


def _key_hash() -> F.Column:
    return F.xxhash64("batch_id", "received_at", "line_no").alias("_key")


def repeated_keys(feed: DataFrame) -> DataFrame:
    """Hashes (`_key`) that several landed lines share: those of copies, and of keys that collide."""
    return feed.groupBy(_key_hash()).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_key")


def counted_lines(feed: DataFrame, repeated: DataFrame) -> DataFrame:
    """The lines that count: the latest delivery of each file, copies once.

    `repeated` holds the feed's `repeated_keys`, stored, so that the planner knows their size.
    """
    lines = latest_lines(feed).select("*", _key_hash())
    copied = without_copies(lines.join(repeated, "_key", "left_semi"))
    return lines.join(repeated, "_key", "left_anti").unionByName(copied).drop("_key")


def _reason(bad_rating: str) -> F.Column:
    """The first failing check of a typed line, null for a loadable one."""
    missing_field, bad_number = (
        reduce(or_, (F.col(c).isNull() for c in names)) for names in (REQUIRED_TEXT, ("quantity", *AMOUNT_COLUMNS))
    )
    return (
        F.when(missing_field, MISSING_FIELD)
        .when(F.col("date").isNull(), BAD_DATE)
        .when(bad_number, BAD_NUMBER)
        .when(F.col(bad_rating), BAD_RATING)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Type every field of landed lines and attach `reject_reason`, null when loadable.

    Text fields keep their exact text; a cell that is empty or `NA` after white space
    is stripped is null. Numbers and dates are parsed from the stripped text.
    """
    typed = {c: exact_text(c) for c in TEXT_COLUMNS} | {c: parse_decimal(c) for c in (*AMOUNT_COLUMNS, "rating")}
    typed |= {"quantity": parse_int("quantity"), "date": parse_mdy_date("date")}
    keys = ["batch_id", "received_at", "line_no"]
    # The reason reads the typed columns of a projection of its own, so no cell is parsed twice.
    return lines.select(
        *keys, *[typed[c].alias(c) for c in SALE_COLUMNS],
        (typed["rating"].isNull() & ~is_missing("rating")).alias("_bad_rating"),
    ).select(*keys, *SALE_COLUMNS, _reason("_bad_rating").alias("reject_reason"))


def parsed_feed(feed: DataFrame) -> DataFrame:
    """Counted lines of the feed, typed, with their reject reason (null if loadable)."""
    return without_copies(parse_lines(latest_lines(feed)))


@contextmanager
def stored_feed(feed: DataFrame, target: str) -> Iterator[DataFrame]:
    """The rows of `parsed_feed`, stored under `target` while several steps of a run read them."""
    require_columns(feed)
    with staged(repeated_keys(feed), target) as repeated:
        with staged(parse_lines(counted_lines(feed, repeated)), target) as parsed:
            yield parsed


def valid_lines(feed: DataFrame) -> DataFrame:
    """Loadable lines of the feed, typed, under the raw table's columns (no stamp)."""
    return parsed_feed(feed).filter(F.col("reject_reason").isNull()).select(*LINE_COLUMNS)


def quarantined_lines(feed: DataFrame) -> DataFrame:
    """Counted lines that cannot be loaded, with the first failing reason."""
    return parsed_feed(feed).filter(F.col("reject_reason").isNotNull()).select(
        "batch_id", "received_at", "line_no", F.col("reject_reason").alias("reason")
    )


def stamp_loaded_at(lines: DataFrame, loaded_at) -> DataFrame:
    """Add the run's load time; `loaded_at` is one value for the whole run."""
    return lines.withColumn("loaded_at", F.lit(loaded_at).cast("timestamp"))


def redelivery_changes(feed: DataFrame) -> DataFrame:
    """What each repeated delivery of a file changed against the delivery before it.

    One row per cell whose text differs, and one per line that only one of the two has. Only
    files delivered more than once are compared: their deliveries, a few values each, are
    broadcast, so that lines of other files never move. Every line is sent to the delivery it is new
    in and to the one it is old in, so both meet in one aggregate over single lines, however
    large a file is; rows landed twice are combined before they move.
    """
    require_columns(feed)
    deliveries = feed.select("batch_id", "received_at").distinct()
    in_file = Window.partitionBy("batch_id").orderBy("received_at")
    neighbours = deliveries.select(
        "batch_id", "received_at", F.lag("received_at").over(in_file).alias("earlier"),
        F.lead("received_at").over(in_file).alias("later"),
    ).where("earlier is not null or later is not null")
    cells = F.struct(*SALE_COLUMNS)
    roles = F.array(
        F.struct(F.col("received_at").alias("at"), F.col("earlier").alias("previous_at"), cells.alias("new"),
                 F.lit(None).cast(feed.select(*SALE_COLUMNS).schema).alias("old")),
        F.struct(F.col("later").alias("at"), F.col("received_at").alias("previous_at"),
                 F.lit(None).cast(feed.select(*SALE_COLUMNS).schema).alias("new"), cells.alias("old")),
    )
    lines = feed.join(F.broadcast(neighbours), ["batch_id", "received_at"]).select("batch_id", "line_no", F.explode(roles).alias("r"))
    pairs = lines.select("batch_id", "line_no", "r.*").where("at is not null and previous_at is not null").groupBy(
        "batch_id", "at", "previous_at", "line_no"
    ).agg(F.max("new").alias("new"), F.max("old").alias("old"))

    def row(change: str, name: str | None = None) -> F.Column:
        values = {"old_value": F.col(f"old.{name}") if name else F.lit(None), "new_value": F.col(f"new.{name}") if name else F.lit(None)}
        return F.struct(F.lit(change).alias("change"), F.lit(name).cast("string").alias("column_name"),
                        *(v.cast("string").alias(n) for n, v in values.items()))

    corrected = F.array_compact(F.array(*(
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), row("changed", c)) for c in SALE_COLUMNS
    )))
    changes = F.when(F.col("old").isNull(), F.array(row("added"))).when(
        F.col("new").isNull(), F.array(row("removed"))
    ).otherwise(corrected)
    return pairs.select(
        "batch_id", F.col("at").alias("received_at"), "previous_at", "line_no", F.explode(changes).alias("c")
    ).select("batch_id", "received_at", "previous_at", "line_no", "c.*")
