"""Reference DuckDB SQL implementations of the queries, used to cross-check results on a second engine.

Each package keeps these statements in its ``sql`` folder, one file per result. A statement references
raw tables by their exported names and other results by their file names.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text().strip()
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def names() -> list[str]:
    """Return the names of all results that have a SQL definition."""
    return list(_load_sql_files())


def _resolve_dependencies(name: str) -> list[str]:
    inputs = [
        table
        for table in re.findall(r"(?:FROM|JOIN) (\w+)", _load_sql_files()[name])
        if table in _load_sql_files()
    ]
    return [
        *(
            dependency
            for table in inputs
            for dependency in _resolve_dependencies(table)
        ),
        name,
    ]


def build_sql_statement(name: str) -> str:
    """Build a self-contained SQL statement for a result, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]}\n)"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
