"""Reference DuckDB SQL that defines the expected result of each query.

The statements are stored next to the query code, as `PACKAGE/sql/NAME.sql`. They favor clarity over scalability, and
the tests compare the Spark jobs against them. A statement may reference another by name.

They detect NaN by string comparison, because Parquet statistics exclude NaN and DuckDB optimizes other checks away.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def list_statement_names() -> list[str]:
    return list(_load_statements())


def _find_dependencies(sql: str) -> list[str]:
    return [
        name
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql)
        if name in _load_statements()
    ]


def inline_dependencies(sql: str) -> str:
    """Inline a statement's dependencies as CTEs, so that it reads only the input tables."""
    graph, pending = {}, _find_dependencies(sql)
    while pending:
        name = pending.pop()
        if name not in graph:
            graph[name] = _find_dependencies(_load_statements()[name])
            pending += graph[name]
    ctes = [
        f"{name} AS MATERIALIZED (\n{_load_statements()[name]})"
        for name in TopologicalSorter(graph).static_order()
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql


def statement(name: str) -> str:
    """Return the named query's SQL with its dependencies inlined."""
    return inline_dependencies(_load_statements()[name])
