"""DuckDB reference queries that independently define each job's expected output.

The queries live in the ``sql`` directories next to the jobs. Each file holds one query, and
its ``-- uses:`` directive lists the other queries it reads as tables.
"""

from __future__ import annotations

from functools import cache
from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


@cache
def _load_sql_sources() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in ("reqsift.plans", "reqsift.streaming")
        for file in (files(package) / "sql").iterdir()
    }


def list_statement_names() -> set[str]:
    """Return all query names. A job's reference query has the same name as the job."""
    return set(_load_sql_sources())


def _resolve_dependencies(name: str) -> list[str]:
    directives = (
        line
        for line in _load_sql_sources()[name].splitlines()
        if line.startswith(_USES_DIRECTIVE)
    )
    direct_deps = [
        dep.strip()
        for line in directives
        for dep in line.removeprefix(_USES_DIRECTIVE).split(",")
    ]
    return list(
        dict.fromkeys(
            cte for dep in direct_deps for cte in (*_resolve_dependencies(dep), dep)
        )
    )


def build_statement(name: str) -> str:
    """Build the named query as one statement over the input tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_sources()[cte]})"
        for cte in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
