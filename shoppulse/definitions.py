"""Reference DuckDB SQL that defines the expected result of each query.

Each statement is named after its query and stored in the adjacent ``sql`` directory. The statements
favor obvious correctness over performance, and the tests compare query results against them.
"""

import re
from functools import cache
from pathlib import Path


def list_statement_names() -> set[str]:
    """Return the names of all reference SQL statements."""
    return set(_find_sql_files())


def definition(name: str) -> str:
    """Return the SQL statement ``name`` with its dependencies prepended as CTEs."""
    statement = _find_sql_files()[name].read_text(encoding="utf-8")
    dependencies = sorted(
        set(re.findall(r"FROM (\w+)", statement)) & list_statement_names()
    )
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{dependency} AS (\n{definition(dependency)})" for dependency in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})\n"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}
