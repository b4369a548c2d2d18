"""DuckDB reference implementations of the queries, run against views named after the tables.

They are written for clarity rather than scale, and the tests compare the Spark jobs against them. In a statement,
``$name`` expands to the named statement in parentheses. Files under ``steps`` are shared fragments that
read relations defined by the including statement.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """Load the named SQL statement and recursively expand its ``$name`` includes."""
    sql_dir = files(__name__)
    sql_file = sql_dir / f"{name}.sql"
    sql = (
        sql_file if sql_file.is_file() else sql_dir / "steps" / f"{name}.sql"
    ).read_text(encoding="utf-8")
    return re.sub(r"\$(\w+)", lambda match: f"(\n{load_sql(match[1])})", sql)
