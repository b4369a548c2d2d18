"""Rounding functions used by the uncorrected report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from platequant.functions.columns import Expression, as_column


def round4(value: Expression) -> Column:
    """Round to four decimal places by scaling up, rounding half to even and scaling back.

    ``bround`` uses the decimal string representation of a double instead, and gives a different result for 0.00015.
    """
    return F.rint(as_column(value) * 1e4) / 1e4


def truncate_copies(value: Expression) -> Column:
    """Truncate a copy count toward zero; null on bigint overflow. The cast alone would clamp 2**63 to the max bigint."""
    value = as_column(value)
    return F.when(value < 2.0**63, value.try_cast("bigint"))


def round_copies(value: Expression) -> Column:
    """Round a copy count to an integer, half to even; null on bigint overflow."""
    return truncate_copies(F.rint(as_column(value)))
