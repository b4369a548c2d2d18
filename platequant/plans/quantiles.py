"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. These functions instead
pre-aggregate value counts before the shuffle and rank the distinct values across range partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platequant.functions.columns import Expression, alias_columns
from platequant.plans.sequences import group_total, sum_before, with_running_aggregates


def _ranked_values(
    rows: DataFrame, keys: Sequence[str], value: Expression
) -> DataFrame:
    """Return each group's distinct non-null values, with the count of smaller values and the group's total count."""
    counts = (
        rows.select(*keys, *alias_columns(_value=value))
        .where("_value IS NOT NULL")
        .groupBy(*keys, "_value")
        .count()
    )
    return with_running_aggregates(
        counts,
        keys,
        ["_value"],
        _below=sum_before("count"),
        n_values=group_total("count"),
    )


def _value_at(index: Column) -> Column:
    """Return an aggregate expression that selects a group's ranked value at the 0-based sorted ``index``."""
    return F.max(F.when(F.col("_below") <= index, F.col("_value")))


def interpolated_quantiles(
    rows: DataFrame, keys: Sequence[str], value: Expression, **levels: float
) -> DataFrame:
    """Return each group's ``n_values`` and one quantile column per level, interpolated at index ``level * (n - 1)``."""

    def quantile(level: float) -> Column:
        index = F.expr("n_values - 1") * level
        low = _value_at(F.floor(index))
        high = _value_at(F.ceil(index))
        weight = index - F.floor(index)
        return F.when(low == high, low).otherwise((1 - weight) * low + weight * high)

    grouped = _ranked_values(rows, keys, value).groupBy(*keys, "n_values")
    return grouped.agg(
        *alias_columns(**{name: quantile(level) for name, level in levels.items()})
    )


def discrete_quantiles(
    rows: DataFrame, keys: Sequence[str], value: Expression, **levels: float
) -> DataFrame:
    """Return each group's ``n_values`` and one column per level: the smallest value with empirical CDF >= level."""

    def quantile(level: float) -> Column:
        # Use integer arithmetic, because 0.55 * 100 is slightly greater than 55 in floating point.
        fraction = Fraction(level).limit_denominator()
        return _value_at(
            F.expr(
                f"greatest(n_values * {fraction.numerator} - 1, 0) div {fraction.denominator}"
            )
        )

    grouped = _ranked_values(rows, keys, value).groupBy(*keys, "n_values")
    return grouped.agg(
        *alias_columns(**{name: quantile(level) for name, level in levels.items()})
    )
