"""Reference implementations in DuckDB SQL that define the expected query results.

``sql/<query>.sql`` reads the export's tables as views with the same names, in a UTC session. Each
``{{name}}`` placeholder is replaced with the contents of ``sql/shared/<name>.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL reference implementation."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_expected_sql(name: str) -> str:
    """Load a query's reference SQL, recursively expanding shared fragments."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: load_expected_sql(f"shared/{match[1]}"),
        template,
    )
