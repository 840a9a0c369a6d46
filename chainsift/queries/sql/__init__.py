"""DuckDB SQL reference implementations of the deterministic queries.

Each ``<name>.sql`` defines the expected result of the query with that name, favouring clarity over
scalability; the tests compare the two. A statement may reference another by name.
"""

import re
from importlib.resources import files


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements, including helpers."""
    entries = files(__package__).iterdir()
    return sorted(
        item.name.removesuffix(".sql") for item in entries if item.name.endswith(".sql")
    )


def _collect_dependencies(name: str, sql_by_name: dict[str, str]) -> None:
    sql = files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()
    for table_name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        if table_name in list_statement_names() and table_name not in sql_by_name:
            _collect_dependencies(table_name, sql_by_name)
    sql_by_name[name] = sql


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement over the base tables, with its dependencies as CTEs."""
    sql_by_name: dict[str, str] = {}
    _collect_dependencies(name, sql_by_name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql}\n)"
        for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
