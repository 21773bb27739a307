"""Data profiles: column facts, missing values, descriptive statistics, value
domains, pairwise correlation and a least-squares fit.

Each profile is a single pass (one wide aggregate or one reshaping aggregate) whose
partial results combine map-side; the per-column layout is produced from the one-row
result with `stack`, so no per-column job is started.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType, StructField, StructType

from tillroll.operators.quantiles import quantiles_from_counts, value_counts


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _stack(row: DataFrame, entries: list[tuple[str, list[str]]], names: list[str]) -> DataFrame:
    """Turn one wide row into one row per entry: (label, *values of the entry)."""
    parts = []
    for label, cols in entries:
        parts.append("'" + label.replace("'", "\\'") + "'")
        parts.extend(_q(c) for c in cols)
    expr = f"stack({len(entries)}, {', '.join(parts)}) as ({', '.join(names)})"
    return row.selectExpr(expr)


def column_info(df: DataFrame) -> DataFrame:
    """One row per column: column_name, data_type (Spark type name), non_null."""
    row = df.agg(*[F.count(F.col(_q(c))).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    types = dict(df.dtypes)
    entries = [(c, [f"_n{i}"]) for i, c in enumerate(df.columns)]
    stacked = _stack(row, entries, ["column_name", "non_null"])
    type_map = F.create_map(*[x for c in df.columns for x in (F.lit(c), F.lit(types[c]))])
    return stacked.select("column_name", type_map[F.col("column_name")].alias("data_type"), "non_null")


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: number of rows where it is null (or NaN for floats)."""
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}

    def missing(c: str) -> Column:
        col = F.col(_q(c))
        return F.count_if(col.isNull() | F.isnan(col)) if c in floats else F.count_if(col.isNull())

    row = df.agg(*[missing(c).cast("bigint").alias(f"_m{i}") for i, c in enumerate(df.columns)])
    return _stack(row, [(c, [f"_m{i}"]) for i, c in enumerate(df.columns)], ["column_name", "nulls"])


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns (not booleans, dates or text)."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def _long_values(df: DataFrame, columns: list[str], value_type: str) -> DataFrame:
    """(column_name, value) for every non-null cell of `columns`."""
    entries = [(c, [c]) for c in columns]
    cast = df.select(*[F.col(_q(c)).cast(value_type).alias(c) for c in columns])
    return _stack(cast, entries, ["column_name", "value"]).filter(F.col("value").isNotNull())


def describe_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column (by default every numeric one): count, mean, std (sample; null
    below 2 values), min, exact quartiles q25, q50, q75 and max, over the non-null values.

    The rows are read once and reduced to the number of rows per column and value; all
    figures come from that table.
    """
    columns = numeric_columns(df) if columns is None else columns
    counts = value_counts(_long_values(df, columns, "double"), ["column_name"], "value")
    v, w = F.col("_v"), F.col("_w")
    totals = counts.groupBy("column_name").agg(
        F.sum(w).alias("count"), F.min(v).alias("min"), F.max(v).alias("max"), (F.sum(v * w) / F.sum(w)).alias("_mean"),
    ).withColumn("mean", F.when(F.col("min") == F.col("max"), F.col("min")).otherwise(F.col("_mean")))
    # One row per column, so the broadcast is bounded by the table's width.
    squares = counts.join(F.broadcast(totals.select("column_name", "mean")), "column_name").groupBy("column_name").agg(
        F.sum(w * (v - F.col("mean")) * (v - F.col("mean"))).alias("_squares")
    )
    quartiles = quantiles_from_counts(counts, ["column_name"], {"q25": 0.25, "q50": 0.5, "q75": 0.75}).drop("n")
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    found = names.join(totals, "column_name", "left").join(squares, "column_name", "left")
    std = F.when(F.col("count") >= 2, F.sqrt(F.col("_squares") / (F.col("count") - 1)))
    return found.join(quartiles, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", std.alias("std"),
        "min", "q25", "q50", "q75", "max",
    )


def describe_categorical(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per text column: count, unique, top (most frequent; ties to the
    smallest text) and freq, over non-null values."""
    longv = _long_values(df, columns, "string")
    counts = longv.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy("column_name").agg(
        F.sum("_n").cast("bigint").alias("count"),
        F.count(F.lit(1)).cast("bigint").alias("unique"),
        F.min_by("value", F.struct((-F.col("_n")).alias("_neg"), F.col("value"))).alias("top"),
        F.max("_n").cast("bigint").alias("freq"),
    )


def category_domains(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) for every distinct non-null value of each column."""
    return _long_values(df, columns, "string").distinct()


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every ordered pair of `columns`, each pair over the rows where
    both are non-null; null with fewer than two such rows or a constant column.

    Rows are first grouped by which of the columns they lack. Within a group all pairs are
    over the same rows, so they share one count and one mean per column, and each pair adds
    a single co-moment. The groups, at most one per set of missing columns, are then merged
    pair by pair.
    """
    cols = [F.col(_q(c)).cast("double") for c in columns]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    numbers = df.select(*[c.alias(f"_x{i}") for i, c in enumerate(cols)])
    groups = numbers.groupBy(F.array(*[c.isNull() for c in numbers]).alias("_missing")).agg(
        F.count(F.lit(1)).cast("double").alias("_n"),
        *[F.avg(f"_x{i}").alias(f"_mean{i}") for i in range(len(columns))],
        *[F.min(f"_x{i}").alias(f"_min{i}") for i in range(len(columns))],
        *[F.max(f"_x{i}").alias(f"_max{i}") for i in range(len(columns))],
        *[F.covar_pop(f"_x{i}", f"_x{j}").alias(f"_c{i}_{j}") for i, j in pairs],
    )

    # Means and moments of equal values may be off by a rounding error, which would make a
    # constant column look varied. Such columns are told by their range.
    def constant(i: int) -> Column:
        return F.col(f"_min{i}") == F.col(f"_max{i}")

    def mean(i: int) -> Column:
        return F.when(constant(i), F.col(f"_max{i}")).otherwise(F.col(f"_mean{i}"))

    def moment(i: int, j: int) -> Column:
        return F.when(constant(i) | constant(j), 0.0).otherwise(F.col(f"_c{i}_{j}") * F.col("_n"))

    moments = groups.select(F.explode(F.array(*(
        F.struct(
            F.lit(i).alias("i"), F.lit(j).alias("j"), F.col("_n").alias("n"), mean(i).alias("x"), mean(j).alias("y"),
            moment(i, i).alias("xx"), moment(j, j).alias("yy"), moment(i, j).alias("xy"),
        ) for i, j in pairs
    ))).alias("m")).select("m.*")
    state = ("n", "x", "y", "xx", "yy", "xy")

    def merge(s: Column, m: Column) -> Column:
        n, dx, dy = s["n"] + m["n"], m["x"] - s["x"], m["y"] - s["y"]
        weight = s["n"] * m["n"] / n
        merged = (n, s["x"] + dx * m["n"] / n, s["y"] + dy * m["n"] / n, s["xx"] + m["xx"] + dx * dx * weight,
                  s["yy"] + m["yy"] + dy * dy * weight, s["xy"] + m["xy"] + dx * dy * weight)
        return F.struct(*(v.alias(name) for v, name in zip(merged, state)))

    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    parts = moments.groupBy("i", "j").agg(F.sort_array(F.collect_list(F.when(both, F.struct(*state)))).alias("parts"))
    rest = F.slice("parts", 2, F.greatest(F.size("parts") - 1, F.lit(0)))
    merged = parts.select("i", "j", F.aggregate(rest, F.get("parts", F.lit(0)), merge).alias("s"))
    varied = (F.col("s.n") >= 2) & (F.col("s.xx") > 0) & (F.col("s.yy") > 0)
    r = F.when(varied, F.col("s.xy") / (F.sqrt("s.xx") * F.sqrt("s.yy")))
    names = F.array(*map(F.lit, columns))
    both_ways = F.array_distinct(F.array(F.struct("i", "j"), F.struct(F.col("j").alias("i"), F.col("i").alias("j"))))
    return merged.select(r.alias("r"), F.explode(both_ways).alias("p")).select(
        F.get(names, F.col("p.i")).alias("col_a"), F.get(names, F.col("p.j")).alias("col_b"), "r"
    )


FIT_SCHEMA = StructType([StructField("term", StringType()), StructField("coefficient", DoubleType())])


def linear_fit(df: DataFrame, target: str, features: list[str]) -> DataFrame:
    """Ordinary least squares of `target` on `features` with an intercept.

    Three aggregates over the rows with no null input: the means; the co-moment
    matrix of the centred features and target, whose size depends only on the number
    of features; and the root mean squared training error. Only the small normal
    equations are solved on the driver; centring keeps them well conditioned.
    Returns (term, coefficient) rows: intercept, each feature, and rmse.
    """
    spark = df.sparkSession
    cond = F.col(_q(target)).isNotNull()
    for f in features:
        cond = cond & F.col(_q(f)).isNotNull()
    xs = [f"_x{k}" for k in range(len(features))]
    rows = df.filter(cond).select(
        *[F.col(_q(f)).cast("double").alias(x) for f, x in zip(features, xs)],
        F.col(_q(target)).cast("double").alias("_y"),
    )
    means_row = rows.agg(F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(c) for c in [*xs, "_y"]]).first()
    n = means_row["_n"]
    names = ["intercept", *features]
    if not n:
        return spark.createDataFrame([(t, None) for t in [*names, "rmse"]], FIT_SCHEMA)
    means = {c: float(means_row[c]) for c in [*xs, "_y"]}
    centred = {c: F.col(c) - F.lit(means[c]) for c in [*xs, "_y"]}
    sums = []
    for a in range(len(xs)):
        for b in range(a, len(xs)):
            sums.append(F.sum(centred[xs[a]] * centred[xs[b]]).alias(f"xx_{a}_{b}"))
        sums.append(F.sum(centred[xs[a]] * centred["_y"]).alias(f"xy_{a}"))
    stats = rows.agg(*sums).first()
    k = len(xs)
    sxx = np.zeros((k, k))
    sxy = np.zeros(k)
    for a in range(k):
        for b in range(a, k):
            sxx[a, b] = sxx[b, a] = stats[f"xx_{a}_{b}"]
        sxy[a] = stats[f"xy_{a}"]
    slopes = np.linalg.lstsq(sxx, sxy, rcond=None)[0]
    intercept = means["_y"] - float(np.dot(slopes, [means[x] for x in xs]))
    pred = F.lit(intercept)
    for b, x in zip(slopes.tolist(), xs):
        pred = pred + F.lit(float(b)) * F.col(x)
    rmse = rows.agg(F.sqrt(F.avg(F.pow(F.col("_y") - pred, 2)))).first()[0]
    out = [("intercept", intercept)] + [(f, float(b)) for f, b in zip(features, slopes.tolist())]
    out.append(("rmse", float(rmse)))
    return spark.createDataFrame(out, FIT_SCHEMA)
