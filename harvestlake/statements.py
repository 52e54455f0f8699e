"""Reference SQL for validating query results in DuckDB.

Each statement is stored as ``sql/<name>.sql`` in its query's package. It references input tables
by name, and can depend on other statements by listing them in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_statement_files() -> dict[str, Path]:
    """Return the path of every SQL file, keyed by statement name."""
    return {path.stem: path for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))}


def load_statement(name: str) -> str:
    """Load a statement as a single query, with its transitive dependencies inlined as CTEs."""
    files, ctes = find_statement_files(), {}
    sql = files[name].read_text()

    def resolve_dependencies(statement: str) -> None:
        for dependency in re.findall(
            r"\w+", " ".join(_USES_PATTERN.findall(statement))
        ):
            if dependency not in ctes:
                body = files[dependency].read_text()
                resolve_dependencies(body)
                ctes[dependency] = f"{dependency} AS (\n{body})"

    resolve_dependencies(sql)
    if not ctes:
        return sql
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{sql})"
