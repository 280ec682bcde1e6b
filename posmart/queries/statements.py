"""DuckDB SQL equivalents of the named queries, run against an extract's tables."""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FOLDER = Path(__file__).parent / "sql"
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_statements() -> dict[str, str]:
    """Load executable SQL statements, keyed by query name."""
    return {
        file.stem: prepend_shared_ctes(file.read_text())
        for file in sorted(_SQL_FOLDER.glob("*.sql"))
    }


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the CTEs from ``sql/shared`` that a statement references, directly or transitively."""
    shared_sql = {
        file.stem: file.read_text() for file in (_SQL_FOLDER / "shared").glob("*.sql")
    }
    required_ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if name in shared_sql and name not in required_ctes:
                collect_dependencies(shared_sql[name])
                required_ctes[name] = f"{name} AS (\n{shared_sql[name]})"

    collect_dependencies(statement)
    if not required_ctes:
        return statement
    return (
        "WITH "
        + ",\n".join(required_ctes.values())
        + f"\nSELECT * FROM (\n{statement})"
    )
