"""Exact quantiles and box statistics, distributed.

Spark's `percentile` keeps every distinct value of a group in one in-memory map and
merges it in one task. Here a group's values are first reduced to (value, count)
pairs by a partial/final aggregate, the running count of each value is taken with the
range-partitioned prefix sum of `tillroll.operators.ordering`, and only the few rows
that hold the wanted ranks are kept. A group with a third of all rows is spread over
many tasks.

Quantile p of n values is interpolated linearly at position p * (n - 1) of the sorted
values (0-based), as in pandas and `percentile`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordering import running_weight_before
from tillroll.session import ensure_checkpoint_dir


def value_counts(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(keys, _v, _w): each distinct non-null value of a group and how many rows hold it.

    The reduced table is checkpointed, so the ranking, the group sizes and the
    whiskers all read it instead of recomputing the input.
    """
    ensure_checkpoint_dir(df.sparkSession)
    counts = (
        df.select(*keys, F.col(value).cast("double").alias("_v"))
        .filter(F.col("_v").isNotNull())
        .groupBy(*keys, "_v")
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    return counts.checkpoint(eager=True)


def quantiles_from_counts(counts: DataFrame, keys: list[str], probs: dict[str, float]) -> DataFrame:
    """Quantiles per group from a checkpointed (keys, _v, _w) table; see `exact_quantiles`."""
    ranked = running_weight_before(counts, keys, "_v", "_w", stored=True)
    sizes = counts.groupBy(*keys).agg(F.sum("_w").alias("n"))
    with_n = ranked.join(sizes, keys) if keys else ranked.crossJoin(F.broadcast(sizes))
    positions = {}
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("n") - 1)
        positions[name] = (pos, F.floor(pos), F.ceil(pos))

    def holds(rank: Column) -> Column:
        return (F.col("_before") <= rank) & (rank < F.col("_before") + F.col("_w"))

    wanted = F.lit(False)
    for _, lo, hi in positions.values():
        wanted = wanted | holds(lo) | holds(hi)
    picked = with_n.filter(wanted)
    aggs = [F.first("n").alias("n")]
    for name, (pos, lo, hi) in positions.items():
        aggs.append(F.max(F.when(holds(lo), F.col("_v"))).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when(holds(hi), F.col("_v"))).alias(f"_{name}_hi"))
        aggs.append(F.first(pos - lo).alias(f"_{name}_frac"))
    grouped = picked.groupBy(*keys).agg(*aggs)
    out = [*keys, F.col("n").cast("bigint").alias("n")]
    for name in probs:
        lo_v, hi_v, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        out.append((lo_v + (hi_v - lo_v) * frac).alias(name))
    return grouped.select(*out)


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """One row per group of `keys`: `n` (non-null values) and one column per quantile.

    `probs` maps output column names to probabilities in [0, 1].
    """
    return quantiles_from_counts(value_counts(df, keys, value), keys, probs)


def box_stats(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Box-plot statistics of `value` per group of `keys`.

    q1, median, q3 are exact interpolated quartiles; the whiskers are the furthest
    values within 1.5 IQR of the box, never inside it; outliers are rows beyond the
    whiskers. Everything comes from the (value, count) table, so the input is read
    once. Columns: keys, n, q1, median, q3, whisker_low, whisker_high, outliers.
    """
    counts = value_counts(df, keys, value)
    quartiles = quantiles_from_counts(counts, keys, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    fenced = quartiles.select(
        *keys,
        "n",
        "q1",
        "median",
        "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_low_fence"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_high_fence"),
    )
    # One row per group: joined by key (adaptive execution broadcasts it when small),
    # or, with no keys, a single row broadcast to every task.
    joined = counts.join(fenced, keys) if keys else counts.crossJoin(F.broadcast(fenced))
    outside = (F.col("_v") < F.col("_low_fence")) | (F.col("_v") > F.col("_high_fence"))
    stats = joined.groupBy(*keys).agg(
        F.min(F.when(F.col("_v") >= F.col("_low_fence"), F.col("_v"))).alias("_lowest_inside"),
        F.max(F.when(F.col("_v") <= F.col("_high_fence"), F.col("_v"))).alias("_highest_inside"),
        F.coalesce(F.sum(F.when(outside, F.col("_w"))), F.lit(0)).alias("outliers"),
    )
    result = fenced.join(stats, keys) if keys else fenced.crossJoin(F.broadcast(stats))
    return result.select(
        *keys,
        "n",
        "q1",
        "median",
        "q3",
        F.least(F.col("_lowest_inside"), F.col("q1")).alias("whisker_low"),
        F.greatest(F.col("_highest_inside"), F.col("q3")).alias("whisker_high"),
        F.col("outliers").cast("bigint").alias("outliers"),
    )
