"""Reference DuckDB queries that compute each job's expected output from the input tables.

`<job>.sql` favours clear correctness over performance, and the tests compare the job against it. A
query can reference another query, or one of the `views`, by file name. `$name(column)` expands to
the expression in `macros/name.sql`, applied to that column.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


def names() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(_read_sql_files("."))


def build_statement(name: str) -> str:
    """Build the SQL statement for a job or view, including its dependencies as CTEs."""
    queries = _read_sql_files(".") | _read_sql_files("views")
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", queries[cte_name]):
            if dependency in queries and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{_expand_macros(queries[cte_name])})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


def _expand_macros(sql: str) -> str:
    def expand_match(match: re.Match[str]) -> str:
        return _expand_macros(
            _read_sql_files("macros")[match[1]].strip().replace("{column}", match[2])
        )

    return re.sub(r"\$(\w+)\(([\w.]+)\)", expand_match, sql)


@cache
def _read_sql_files(folder: str) -> dict[str, str]:
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in files(__name__).joinpath(folder).iterdir()
        if entry.name.endswith(".sql")
    }
