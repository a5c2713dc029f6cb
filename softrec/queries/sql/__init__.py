"""Reference implementations of the queries in plain DuckDB SQL. The tests compare each query with its reference.

The statements are deliberately brute-force: they score every pair and sort every list. A file can reference another
by name as a table, which becomes a CTE. A ``$name`` reference is inlined instead, so that it can use the including
file's own CTEs.
"""

from __future__ import annotations

import re
from importlib import resources


def load_statement(name: str) -> str:
    """Load a SQL file and resolve its includes into a statement that depends only on the input tables."""
    ctes: dict[str, str] = {}
    sql = _resolve_includes(name, ctes)
    definitions = ",\n".join(
        f"{table} AS MATERIALIZED (\n{body})" for table, body in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_includes(name: str, ctes: dict[str, str]) -> str:
    sql_dir = resources.files(__name__)
    sql = (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
    for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        if table not in ctes and (sql_dir / f"{table}.sql").is_file():
            ctes[table] = _resolve_includes(table, ctes)
    return re.sub(r"\$(\w+)", lambda match: load_statement(match[1]), sql)
