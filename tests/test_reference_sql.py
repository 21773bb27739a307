"""Every query with reference SQL returns the same rows as that SQL run by DuckDB over
the same source tables, on the smallest scale and on the table copy with nulls,
repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from tests.conftest import duckdb_over
from tests.helpers import assert_same_rows
from tillroll.plans import jobs, reference_sql
from tillroll.streaming import jobs as streaming_jobs

# Query names whose job function is named differently.
_JOB_NAMES = {"holiday_lookup": "holiday_lookup_table"}


def job(name: str):
    attr = _JOB_NAMES.get(name, name)
    return getattr(jobs, attr, None) or getattr(streaming_jobs, attr)


@pytest.fixture(scope="module")
def connections(data_dir):
    return {}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql.names())
def test_query_matches_reference_sql(spark, data_dir, connections, folder, name):
    source = f"{data_dir.rstrip('/')}/{folder}"
    if source not in connections:
        connections[source] = duckdb_over(source)
    expected = connections[source].execute(reference_sql.query_sql(name)).fetchall()
    mine = job(name)(spark, source).collect()
    assert_same_rows(mine, expected)
