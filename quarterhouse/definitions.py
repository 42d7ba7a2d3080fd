"""Reference SQL definitions of the tables and reports, in the DuckDB dialect.

Each package's `sql` directory has one file per result. The queries favour clear correctness over
performance, and the tests validate the Spark plans against them. A query reads the bronze extracts
or references other queries by file name.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def find_sql_files(*extra_dirs: Path) -> dict[str, Path]:
    """Map each query name to its SQL file."""
    sql_dirs = [*sorted(Path(__file__).parent.glob("*/sql")), *extra_dirs]
    return {
        file.stem: file
        for sql_dir in sql_dirs
        for file in sorted(sql_dir.glob("*.sql"))
    }


def build_standalone_sql(name: str, *extra_dirs: Path) -> str:
    """Return the named query with its dependencies prepended as common table expressions."""
    files = find_sql_files(*extra_dirs)
    sql_by_name: dict[str, str] = {}
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        query = pending.pop()
        sql_by_name[query] = files[query].read_text(encoding="utf-8")
        dependencies[query] = sorted(
            files.keys() & set(_TABLE_REFERENCE_PATTERN.findall(sql_by_name[query]))
        )
        pending += [dep for dep in dependencies[query] if dep not in sql_by_name]
    ctes = [
        f"{query} AS (\n{sql_by_name[query]})"
        for query in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
