"""Target-to-reference signal ratios and scale conversions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from platequant.config import DEFAULT_ASSAY
from platequant.functions.columns import Expression, as_column


def finite(value: Expression) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def well_ratio(target: Expression, reference: Expression) -> Column:
    """Return target / reference, or 0 if either is null or the quotient is not finite."""
    return F.coalesce(
        finite(F.try_divide(as_column(target), as_column(reference))), F.lit(0.0)
    )


def percent(ratio: Expression) -> Column:
    """Convert a ratio to a percentage."""
    return as_column(ratio) * 100.0


def to_is(pct: Expression, factor: float | Column = DEFAULT_ASSAY.is_factor) -> Column:
    """Convert a percent ratio to the International Scale."""
    return as_column(pct) * factor


def clamp_positive(value: Expression) -> Column:
    """Clamp values below 0 to 0. Nulls are preserved so that an unknown result is never reported as a negative test."""
    value = as_column(value)
    return F.when(value <= 0, 0.0).otherwise(value)


def ratio_status(numerator: Expression, denominator: Expression) -> Column:
    """Return ``OK`` for a nonzero denominator, ``UNDEFINED`` for 0/0, and ``ND`` (not determinable) for nonzero/0."""
    return (
        F.when(as_column(denominator) != 0, "OK")
        .when(as_column(numerator) == 0, "UNDEFINED")
        .otherwise("ND")
    )
