"""Reference DuckDB SQL that the tests use to verify query results.

The statements use straightforward row-level joins and window functions, and share no code with the
Spark plans. Each reads the input tables through views of the same names.
"""

from __future__ import annotations

from importlib.resources import files

# CTEs in `shared/`, in dependency order: each may reference those listed before it.
_SHARED_CTES = (
    "merged_installs",
    "all_events",
    "player_events",
    "install_events",
    "install_outcomes",
    "first_week_log",
    "built_report",
    "usable_rows",
    "latest_models",
    "node_visits",
    "scored_by_all",
    "scored_rows",
    "scored_build",
    "node_rows",
    "input_values",
)


def expected_sql(query: str) -> str:
    """Return the complete reference SQL for the named query."""
    return with_shared_subqueries((files(__name__) / f"{query}.sql").read_text())


def with_shared_subqueries(statement: str) -> str:
    """Prepend the shared CTEs that the statement depends on."""
    sql_dir = files(__name__)
    ctes: list[str] = []
    for name in reversed(_SHARED_CTES):
        if any(name in sql for sql in (statement, *ctes)):
            ctes.insert(
                0, f"{name} AS (\n{(sql_dir / 'shared' / f'{name}.sql').read_text()})"
            )
    if not ctes:
        return statement
    return "WITH RECURSIVE " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"
