"""Reference SQL for the queries whose result SQL can state, for DuckDB over the
source tables registered as views under their own names.

`sql/<query>.sql` holds the SQL of one query. Files starting with `_` define shared
relations (`feed_lines`, `sales_lines`, `calendar_lookup`, `tagged_lines`); a query
that names one gets it, and whatever it depends on, as a common table expression.
"""

from __future__ import annotations

import re
from importlib import resources

# Shared relations in dependency order.
_SHARED = ("feed_lines", "sales_lines", "calendar_lookup", "tagged_lines")


def _read(name: str) -> str:
    return resources.files("tillroll.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def _mentions(sql: str, relation: str) -> bool:
    return re.search(rf"\b{relation}\b", sql) is not None


def query_sql(name: str) -> str:
    """Standalone SQL of query `name`, with the shared relations it uses inlined."""
    body = _read(name).strip().rstrip(";")
    needed: list[str] = []
    pending = body
    for relation in reversed(_SHARED):
        text = _read("_" + relation)
        if _mentions(pending, relation):
            needed.append(relation)
            pending += "\n" + text
    if not needed:
        return body
    ctes = ",\n".join(f"{r} AS (\n{_read('_' + r).strip().rstrip(';')}\n)" for r in _SHARED if r in needed)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"


def names() -> list[str]:
    folder = resources.files("tillroll.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))


def all_queries() -> dict[str, str]:
    return {n: query_sql(n) for n in names()}
