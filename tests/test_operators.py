"""Operators checked against brute-force computations on small rows built here."""

from __future__ import annotations

import math
import random
from datetime import date

import numpy as np
import pytest

from tillroll.operators.holidays import holiday_lookup, tag_holidays
from tillroll.operators.ordering import assign_row_ids
from tillroll.operators.profiling import correlation_matrix, describe_numeric, linear_fit
from tillroll.operators.quantiles import box_stats, exact_quantiles
from tillroll.operators.relational import latest_by_version


def test_row_ids_are_gap_free_and_follow_the_order(spark):
    rng = random.Random(7)
    rows = [(f"inv-{rng.randrange(50):03d}", rng.randrange(5), i) for i in range(500)]
    df = spark.createDataFrame(rows, "invoice string, day int, line int").repartition(5)
    numbered = assign_row_ids(df, ["invoice", "day", "line"], "row_id", start=1).collect()
    expected = {r: i + 1 for i, r in enumerate(sorted(rows))}
    assert sorted(r.row_id for r in numbered) == list(range(1, 501))
    assert all(expected[(r.invoice, r.day, r.line)] == r.row_id for r in numbered)


def test_row_ids_of_an_empty_frame(spark):
    df = spark.createDataFrame([], "k string")
    assert assign_row_ids(df, ["k"], "row_id").count() == 0


def _numpy_quantile(values, p):
    return float(np.quantile(np.array(values, dtype=float), p, method="linear"))


def test_exact_quantiles_match_linear_interpolation(spark):
    rng = random.Random(3)
    rows = [("hot", float(rng.randrange(1000)) / 10) for _ in range(3000)]  # a third-heavy group
    rows += [("small", float(x)) for x in (5, 1, 3)]
    rows += [("single", 42.0), ("with_null", None), ("with_null", 2.0), ("with_null", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", {"q1": 0.25, "q2": 0.5, "q3": 0.75}).collect()}
    for g in ("hot", "small", "single", "with_null"):
        values = [v for k, v in rows if k == g and v is not None]
        assert got[g].n == len(values)
        for name, p in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
            assert math.isclose(got[g][name], _numpy_quantile(values, p), rel_tol=1e-12), (g, name)


def test_box_stats_whiskers_and_outliers(spark):
    totals = [21.0, 42.0, 63.0, 31.5, 42.0, 420.0, 26.25]
    df = spark.createDataFrame([(t,) for t in totals], "total double")
    r = box_stats(df, [], "total").first()
    assert (r.n, r.q1, r.median, r.q3) == (7, 28.875, 42.0, 52.5)
    assert (r.whisker_low, r.whisker_high, r.outliers) == (21.0, 63.0, 1)


def test_latest_by_version_breaks_ties_on_the_other_columns(spark):
    rows = [("k1", "b", 1), ("k1", "a", 2), ("k1", "z", 2), ("k2", "x", 1), ("k2", "x", 1)]
    df = spark.createDataFrame(rows, "key string, name string, _version bigint")
    got = sorted(tuple(r) for r in latest_by_version(df, ["key"]).collect())
    assert got == [("k1", "a", 2), ("k2", "x", 1)]


def test_linear_fit_matches_least_squares(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 3))
    y = 1.5 + x @ np.array([0.5, -2.0, 3.0]) + rng.normal(scale=0.1, size=400)
    rows = [(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)]
    rows.append((None, 1.0, 1.0, 5.0))  # a row with a missing input is left out
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    got = {r.term: r.coefficient for r in linear_fit(df, "y", ["a", "b", "c"]).collect()}
    design = np.column_stack([np.ones(400), x])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    rmse = math.sqrt(float(np.mean((y - design @ coef) ** 2)))
    for name, value in zip(["intercept", "a", "b", "c"], coef):
        assert math.isclose(got[name], value, rel_tol=1e-9, abs_tol=1e-12)
    assert math.isclose(got["rmse"], rmse, rel_tol=1e-9)


def test_correlation_pairs_drop_nulls_and_constant_columns_give_null(spark):
    rows = [(1.0, 2.0, 4.75, None), (2.0, 4.1, 4.75, 1.0), (3.0, 5.9, 4.75, 2.0), (4.0, 8.2, 4.75, 2.5)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = {(r.col_a, r.col_b): r.r for r in correlation_matrix(df, ["a", "b", "c", "d"]).collect()}
    assert len(got) == 16
    assert math.isclose(got[("a", "b")], float(np.corrcoef([1, 2, 3, 4], [2.0, 4.1, 5.9, 8.2])[0, 1]), rel_tol=1e-12)
    assert got[("a", "b")] == got[("b", "a")]
    assert got[("a", "c")] is None and got[("c", "c")] is None
    assert math.isclose(got[("a", "d")], float(np.corrcoef([2, 3, 4], [1.0, 2.0, 2.5])[0, 1]), rel_tol=1e-12)


def test_correlations_over_groups_of_missing_values(spark):
    rng = random.Random(11)
    rows = [tuple(None if rng.random() < 0.2 else x for x in (v, 3 * v + rng.gauss(0, 9), 4.761904762, 1e6 + rng.random()))
            for v in (rng.gauss(50, 20) for _ in range(900))]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(7)
    got = {(r.col_a, r.col_b): r.r for r in correlation_matrix(df, ["a", "b", "c", "d"]).collect()}
    for i, a in enumerate("abcd"):
        for j, b in enumerate("abcd"):
            both = np.array([(r[i], r[j]) for r in rows if r[i] is not None and r[j] is not None])
            if "c" in (a, b):
                assert got[a, b] is None
            else:
                assert math.isclose(got[a, b], np.corrcoef(both.T)[0, 1], rel_tol=1e-9, abs_tol=1e-12)


def test_numeric_description_of_single_equal_and_missing_values(spark):
    rows = [("x", 1.5, None, 7, 0.1), ("y", -4.0, None, None, 0.1), ("z", 10.25, None, None, 0.1)]
    df = spark.createDataFrame(rows, "t string, a double, b double, c int, d double")
    got = {r.column_name: tuple(r)[1:] for r in describe_numeric(df).collect()}
    a = [1.5, -4.0, 10.25]
    assert got["a"] == pytest.approx((3, np.mean(a), np.std(a, ddof=1), -4.0, -1.25, 1.5, 5.875, 10.25))
    assert got["b"] == (0, *[None] * 7) and got["c"] == (1, 7.0, None, *[7.0] * 5)
    assert got["d"] == (3, 0.1, 0.0, *[0.1] * 5) and set(got) == set("abcd")


@pytest.fixture()
def calendar(spark):
    rows = [
        (0, date(2024, 1, 4), "Holiday A"),
        (1, date(2024, 2, 12), "Holiday C"),
        (2, date(2024, 2, 12), "Holiday B"),
        (3, date(2024, 2, 29), "Leap Holiday"),
        (4, date(2024, 12, 25), "Holiday D"),
    ]
    return spark.createDataFrame(rows, "ord bigint, date date, name string")


def test_holiday_lookup_keeps_the_last_name_in_the_file(calendar):
    got = {r.month_day: r.holiday_name for r in holiday_lookup(calendar).collect()}
    assert got == {"01-04": "Holiday A", "02-12": "Holiday B", "02-29": "Leap Holiday", "12-25": "Holiday D"}


def test_tagging_matches_month_and_day_of_any_year(spark, calendar):
    days = [date(2019, 1, 4), date(2019, 1, 5), date(2019, 2, 12), date(2020, 2, 29), date(2019, 3, 1), None]
    lines = spark.createDataFrame([(d,) for d in days], "date date")
    got = sorted(
        (tuple(r) for r in tag_holidays(lines, holiday_lookup(calendar)).select("date", "is_holiday", "holiday_name").collect()),
        key=str,
    )
    assert got == sorted(
        [
            (date(2019, 1, 4), True, "Holiday A"),
            (date(2019, 1, 5), False, None),
            (date(2019, 2, 12), True, "Holiday B"),
            (date(2020, 2, 29), True, "Leap Holiday"),
            (date(2019, 3, 1), False, None),
            (None, False, None),
        ],
        key=str,
    )


def test_empty_calendar_flags_nothing(spark):
    empty = spark.createDataFrame([], "ord bigint, date date, name string")
    lines = spark.createDataFrame([(date(2019, 1, 4),)], "date date")
    assert [tuple(r) for r in tag_holidays(lines, holiday_lookup(empty)).select("is_holiday", "holiday_name").collect()] == [
        (False, None)
    ]
