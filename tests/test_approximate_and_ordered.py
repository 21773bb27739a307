"""Approximate reports stay within their error bounds, and ordered reports keep their order."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tillroll.plans import jobs


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    return jobs.sales_lines(spark, f"{data_dir}/sf0.01").select("branch", "date", "invoice_id", "total").collect()


def test_invoice_estimates_are_within_five_percent(spark, data_dir, lines):
    exact = defaultdict(set)
    for r in lines:
        exact[r.date.year, r.date.month, r.branch].add(r.invoice_id)
    got = {tuple(r)[:3]: r.transactions_estimate for r in jobs.approx_invoice_counts(spark, f"{data_dir}/sf0.01").collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())


def test_spend_quantiles_are_within_one_percent_of_their_rank(spark, data_dir, lines):
    totals = defaultdict(list)
    for r in sorted(lines, key=lambda r: r.total):
        totals[r.branch].append(r.total)
    rows = jobs.approx_spend_quantiles(spark, f"{data_dir}/sf0.01").collect()
    assert {r.branch: r.n for r in rows} == {b: len(t) for b, t in totals.items()}
    for r in rows:
        own = totals[r.branch]
        for share, value in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            below, upto = bisect_left(own, value), bisect_right(own, value)
            assert upto > below and below - 0.01 * r.n <= share * r.n <= upto + 0.01 * r.n


@pytest.mark.parametrize("job, word", [(jobs.product_margin, "margin"), (jobs.holiday_comparison, "total")])
def test_highest_figures_come_first(spark, data_dir, job, word):
    df = job(spark, f"{data_dir}/sf0.01")
    column = next(c for c in df.columns if word in c)
    values = [r[column] for r in df.collect()]
    assert len(values) > 2 and values == sorted(values, reverse=True)
