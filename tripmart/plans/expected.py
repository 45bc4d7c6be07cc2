"""DuckDB reference SQL that defines the expected results of the named queries.

``sql/<query>.sql`` is written for clarity rather than scale, over views named after the input
tables. It may reference the other files, including those in ``sql/shared``, as tables.
Surrogate keys are assigned in natural key order.
"""

from __future__ import annotations

import re
from importlib.resources import files
from importlib.resources.abc import Traversable


def expected_sql() -> dict[str, str]:
    """Return a self-contained statement for each query whose result can be expressed in SQL."""
    folder = files(__package__) / "sql"
    queries = _load_statements(folder)
    shared = queries | _load_statements(folder / "shared")
    return {name: _prepend_shared_ctes(sql, shared) for name, sql in queries.items()}


def _load_statements(folder: Traversable) -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sorted(folder.iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql")
    }


def _prepend_shared_ctes(statement: str, shared: dict[str, str]) -> str:
    """Prepend the shared queries that a statement references as CTEs, in dependency order."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in shared and name not in ctes:
                collect_dependencies(shared[name])
                ctes[name] = f"{name} AS (\n{shared[name]})"

    collect_dependencies(statement)
    cte_sql = ",\n".join(ctes.values())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})" if ctes else statement
