"""Dropping boilerplate lines by how many pages of their site carry them.

For each site, the pages that contain a line are divided by all pages of the site; lines
above a ratio are boilerplate, such as menus and footers. Pages with equal text count as
one page, so a page copied many times does not turn its own lines into boilerplate. So do
near copies, which are searched for only where they could decide about a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.near_duplicates import similar_components
from tillroll.llm.storage import Scratch

MAX_PAGE_RATIO = 0.08
MIN_PAGES = 5  # pages that must carry a line before its ratio means anything

# A page with more than this share of boilerplate may be a changed copy of others. It loses
# its boilerplate like any page, but near copies among such pages are counted once.
SUSPECT_SHARE = 0.5


def line_hashes(text: Column) -> Column:
    """A hash for each line; null for lines of white space, which are never boilerplate."""
    return F.transform(
        F.split(text, "\n", -1), lambda line: F.when(line.rlike(r"[^\x20\x09-\x0D]"), F.xxhash64(line))
    )


def site_pages(docs: DataFrame, text_column: str, site_column: str) -> DataFrame:
    """(site, page, lines) of each different text of a site, with the hashes of its lines."""
    return (
        docs.where(F.col(site_column).isNotNull() & F.col(text_column).isNotNull())
        .select(F.col(site_column).alias("site"), F.xxhash64(text_column).alias("page"),
                F.array_compact(F.array_distinct(line_hashes(F.col(text_column)))).alias("lines"))
        .groupBy("site", "page").agg(F.any_value("lines").alias("lines"))
    )


def boilerplate(pages: DataFrame, grouped: bool = False) -> DataFrame:
    """Per site the hashes of its boilerplate lines; `grouped` if a page may have many rows.

    A site's list is short: each entry stands on more than MAX_PAGE_RATIO of its pages, so
    there are fewer entries than lines on an average page divided by that ratio.
    """
    # One entry per page, beside those of its lines, counts the site's pages.
    entries = pages.select("site", "page", F.explode(F.concat("lines", F.array(F.lit(None).cast("long")))).alias("line"))
    entries = entries.distinct() if grouped else entries
    counts = entries.groupBy("site", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_PAGES)
    totals = counts.where(F.col("line").isNull()).select("site", F.col("n").alias("pages"))
    return (
        counts.where(F.col("line").isNotNull()).join(totals, "site")
        .where(F.col("n") > MAX_PAGE_RATIO * F.col("pages"))
        .groupBy("site").agg(F.array_sort(F.collect_set("line")).alias("boilerplate"))
    )


def without_lines(text: Column, dropped: Column) -> Column:
    """The text without the lines whose hashes are in `dropped`."""
    return F.array_join(F.filter(F.split(text, "\n", -1), lambda line: ~F.array_contains(dropped, F.xxhash64(line))), "\n")


def known_boilerplate(docs: DataFrame, scratch: Scratch, text_column: str, site_column: str) -> DataFrame:
    """Per site the hashes of its boilerplate lines, near copies of a page counted once."""
    pages = site_pages(docs, text_column, site_column)
    known = scratch.save(boilerplate(pages), "boilerplate")
    texts = docs.select(F.col(site_column).alias("site"), F.col(text_column).alias("text")).join(known, "site")
    left = F.length(without_lines(F.col("text"), F.col("boilerplate")))
    suspects = scratch.save(
        texts.where(F.arrays_overlap(line_hashes(F.col("text")), "boilerplate") & (left < (1 - SUSPECT_SHARE) * F.length("text")))
        .select("site", F.xxhash64("text").alias("page"), "text").dropDuplicates(["site", "page"]), "suspects"
    )
    several = suspects.groupBy("site").count().where("count > 1").select("site")
    if several.isEmpty():
        return known
    # Only sites whose list changes when all their suspects count as one page are in doubt.
    marks = suspects.select("site", "page", F.lit(0).cast("long").alias("group"))
    affected = scratch.save(pages.join(several, "site", "left_semi"), "affected")

    def recount(groups: DataFrame, rows: DataFrame) -> DataFrame:
        placed = rows.join(groups, ["site", "page"], "left")
        return boilerplate(placed.select("site", F.coalesce("group", "page").alias("page"), "lines"), grouped=True)

    own = known.join(several, "site", "left_semi")
    least = recount(marks, affected).withColumnRenamed("boilerplate", "least")
    doubtful = scratch.save(own.join(least, "site", "left").where("NOT boilerplate <=> least").select("site"), "doubtful")
    if doubtful.isEmpty():
        return known
    copies = suspects.join(doubtful, "site", "left_semi")
    found = similar_components(copies.select("page", "text").dropDuplicates(["page"]), scratch, id_column="page")
    groups = copies.select("site", "page").join(found.select("page", F.col("component_id").alias("group")), "page")
    again = recount(groups, affected.join(doubtful, "site", "left_semi"))
    return scratch.save(known.join(doubtful, "site", "left_anti").union(again), "boilerplate-without-copies")


def drop_boilerplate(docs: DataFrame, scratch: Scratch, text_column: str = "text",
                     site_column: str = "source", dropped_column: str | None = None) -> DataFrame:
    """`docs` without the boilerplate lines of each site.

    Columns and rows stay, in any number and with any names; `dropped_column` adds the
    number of lines dropped. Null and empty texts and rows without a site stay as they are.
    Repeated rows are changed alike.
    """
    known = known_boilerplate(docs, scratch, text_column, site_column)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                       F.col(site_column).alias("site"))
    text = F.col("row")[text_column]
    # The stored table's size decides whether it is broadcast or joined by site.
    found = rows.join(known, "site", "left").select(
        "row",
        F.when(F.size("boilerplate") > 0,
               F.array_intersect(line_hashes(text), F.col("boilerplate"))).alias("found"),
    )
    marked = F.array_compact("found")
    result = found.select("row", F.when(F.size(marked) > 0, marked).alias("found")).select(
        "row", F.when(F.col("found").isNotNull(), without_lines(text, F.col("found"))).alias("cut")
    )
    columns = [
        (F.coalesce("cut", text) if c == text_column else F.col("row")[c]).alias(c) for c in docs.columns
    ]
    if dropped_column:
        count = F.size(F.split(text, "\n", -1)) - F.when(F.col("cut") == "", 0).otherwise(F.size(F.split("cut", "\n", -1)))
        columns.append(F.coalesce(count, F.lit(0)).cast("long").alias(dropped_column))
    return result.select(*columns)
