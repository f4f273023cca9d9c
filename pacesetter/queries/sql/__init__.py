"""Reference implementations of the queries in DuckDB SQL, over views named after the input tables.

They favor readability over scalability and share no logic with the Spark code, so tests can cross-check the two.
A SQL file can select from any other by its file name.
"""

from __future__ import annotations

import re
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build the named SQL statement with its dependencies included as CTEs."""
    statement_names = set(names())
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (files(__name__) / f"{cte_name}.sql").read_text(encoding="utf-8")
        for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if source in statement_names and source not in ctes:
                add_cte(source)
        ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
