"""Helpers for building column expressions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

Expression = Column | str


def as_column(expression: Expression) -> Column:
    """Convert a column name or SQL expression to a Column. A Column is returned unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def alias_columns(**expressions: Expression) -> list[Column]:
    """Alias each expression to its keyword name, for use in ``select`` and ``agg``."""
    return [
        (
            F.expr(f"{expression} AS `{name}`")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would convert from the local to the session time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
