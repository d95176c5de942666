"""Reference DuckDB SQL defining a query's expected result over the exports, independently of the Spark code.

Surrogate keys are excluded because their values are arbitrary. ``$name`` in a file expands to ``sql/name.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files

SQL_FOLDER = files(__package__) / "sql"


def has_expected_sql(name: str) -> bool:
    return (SQL_FOLDER / f"{name}.sql").is_file()


def load_expected_sql(name: str) -> str:
    """Read ``sql/<name>.sql`` and recursively expand its includes."""
    sql = (SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: load_expected_sql(match[1]), sql)
