"""Relational building blocks the reports share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def share_pct(amount: str, total: Column) -> Column:
    """100 * amount / total, null when the total is 0."""
    return F.try_divide(F.lit(100.0) * F.col(amount), total)


def share_of_total(agg: DataFrame, amount: str, exact_amount: str, out: str = "share_pct") -> DataFrame:
    """Add each row's percentage of the column total.

    `agg` is already aggregated. The total is a scalar subquery over the exact
    (decimal) column, so no window gathers the rows into one partition and the shares
    of all rows add up to 100.
    """
    grand = agg.select(F.sum(exact_amount).cast("double")).scalar()
    return agg.withColumn(out, share_pct(amount, grand))


def complete_grid(observed: DataFrame, domains: list[DataFrame], keys: list[str], fills: dict) -> DataFrame:
    """Every combination of the key domains, with the observed figures or `fills`.

    The output is the product of the domains by definition; the domains are distinct
    value lists, and adaptive execution broadcasts the smaller one when it is small.
    """
    grid = domains[0]
    for d in domains[1:]:
        grid = grid.crossJoin(d)
    joined = grid.join(observed, keys, "left")
    return joined.fillna(fills)


def top_k(df: DataFrame, value: str, k: int, tiebreak: str, rank_col: str = "rank") -> DataFrame:
    """The k rows with the greatest `value`; ties go to the smaller `tiebreak`.

    Planned as a take-ordered (each task keeps its own k best); the rank is then
    numbered over at most k rows.
    """
    order = [F.col(value).desc_nulls_last(), F.col(tiebreak).asc()]
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def latest_by_version(df: DataFrame, key: list[str], version: str = "_version", as_text: bool = True) -> DataFrame:
    """One row per key: the greatest version; ties go to the row whose other columns,
    compared in table order (as text when `as_text`), are smallest.

    A single aggregate with `min_by` over a sortable struct; it combines map-side, so a
    key with many stored copies is reduced before the shuffle.
    """
    others = [c for c in df.columns if c not in key and c != version]
    order = F.struct(
        (-F.col(version)).alias("_newest_first"),
        *[(F.col(c).cast("string") if as_text else F.col(c)).alias(f"_o{i}") for i, c in enumerate(others)],
    )
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.groupBy(*key).agg(F.min_by(row, order).alias("_row")).select("_row.*")
