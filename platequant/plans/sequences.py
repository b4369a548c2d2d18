"""Ordered window calculations over groups of any size.

A standard window sends a whole group to one task, which fails on skewed keys such as the busiest instrument or the
walk-in patient. Here the rows are range-partitioned into slices of similar size. Each slice evaluates the window
independently, and groups that span a partition boundary are corrected using one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from platequant.functions.columns import Expression, as_column, alias_columns
from platequant.plans.workspace import checkpoint

BLOCK_ROWS = 4096


@dataclass(frozen=True)
class RunningAggregate:
    """A window calculation over an ordered group that can be computed per slice and then combined.

    Attributes:
        value: The input expression for each row.
        scan: The window function, applied first to the rows of a slice and then to the slice summaries.
        summarise: Aggregates a slice's input values, given each row's sort key.
        combine: Merges a row's slice-local result with the carry from the other slices.
    """

    value: Column
    scan: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _full_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def sum_before(value: Expression, start: int = 0) -> RunningAggregate:
    """Return an aggregate for ``start`` plus the sum over all preceding rows."""
    return RunningAggregate(
        as_column(value),
        scan=lambda column, window: F.sum(column).over(_preceding_frame(window)),
        summarise=lambda column, _: F.sum(column),
        combine=lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry) + start,
    )


def place() -> RunningAggregate:
    """Return an aggregate for the 1-based row number within a group."""
    return sum_before("1", start=1)


def group_total(value: Expression) -> RunningAggregate:
    """Return an aggregate for the sum over the whole group."""
    return RunningAggregate(
        as_column(value),
        scan=lambda column, window: F.sum(column).over(_full_frame(window)),
        summarise=lambda column, _: F.sum(column),
        combine=lambda local, carry: F.coalesce(carry, local),
    )


def min_before(value: Expression) -> RunningAggregate:
    """Return an aggregate for the minimum over all preceding rows (null for the first row)."""
    return RunningAggregate(
        as_column(value),
        scan=lambda column, window: F.min(column).over(_preceding_frame(window)),
        summarise=lambda column, _: F.min(column),
        combine=F.least,
    )


def latest_before(value: Expression) -> RunningAggregate:
    """Return an aggregate for the last preceding non-null value. Over a union of two tables, this is an as-of join."""
    return RunningAggregate(
        as_column(value),
        scan=lambda column, window: F.last(column, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summarise=lambda column, sort_key: F.max_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
    )


def previous_row(*columns: str) -> RunningAggregate:
    """Return an aggregate for a struct of ``columns`` from the previous row (null for the first row)."""
    return RunningAggregate(
        F.struct(*columns),
        lambda column, window: F.lag(column).over(window),
        F.max_by,
        F.coalesce,
    )


def next_row(*columns: str) -> RunningAggregate:
    """Return an aggregate for a struct of ``columns`` from the next row (null for the last row)."""
    return RunningAggregate(
        F.struct(*columns),
        lambda column, window: F.lead(column).over(window),
        F.min_by,
        F.coalesce,
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates within each group of ``keys``, regardless of group size.

    Keys must not be null. ``order_by`` sorts ascending with nulls first and must be unique within a group.
    Sampling the range boundaries runs the last stage of ``rows`` an extra time, so checkpoint the input first
    if that stage is expensive.
    """
    # Range boundaries come from a random sample, so checkpoint to give both downstream plans the same partitions.
    sliced = checkpoint(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    n_slices = sliced.rdd.getNumPartitions()
    slice_keys = ["_slice", *keys]
    if n_slices > 1:
        # Only a slice's first and last groups can span a boundary, so there are at most two carry rows per slice.
        carries = F.broadcast(_compute_slice_carries(sliced, keys, order_by, columns))
        with_carries = sliced.repartitionById(n_slices, "_slice").join(
            carries, slice_keys, "left"
        )
    else:
        with_carries = sliced.withColumns(
            {f"_carry_{name}": F.lit(None) for name in columns}
        )

    local_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    result_columns = {
        name: agg.combine(
            agg.scan(agg.value, local_window), as_column(f"_carry_{name}")
        )
        for name, agg in columns.items()
    }
    return with_carries.select(*rows.columns, *alias_columns(**result_columns))


def _compute_slice_carries(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: dict[str, RunningAggregate],
) -> DataFrame:
    """Compute each aggregate's carry into each slice, for groups that span multiple slices."""
    sort_key = F.struct(*order_by)
    summaries = sliced.groupBy("_slice", *keys).agg(
        *alias_columns(
            **{
                name: agg.summarise(agg.value, sort_key)
                for name, agg in columns.items()
            }
        )
    )
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    carry_columns = {
        f"_carry_{name}": agg.scan(as_column(name), group_window)
        for name, agg in columns.items()
    }
    n_slices = F.count("*").over(_full_frame(group_window))
    return summaries.select(
        "_slice", *keys, *alias_columns(_n_slices=n_slices, **carry_columns)
    ).where("_n_slices > 1")


def overlapping_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    overlap: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Split each ordered group into blocks that also include copies of the preceding ``overlap`` rows.

    Adds ``place`` (the row number), ``block`` and ``is_lead_in``, which flags the copies. A calculation with a lookback
    of at most ``overlap`` rows can then run per block, on no more than ``block_rows + overlap`` rows.
    """
    primary_block = f"(place - 1) div {block_rows:d}"
    last_block = f"(least(place + {overlap:d}, _n_rows) - 1) div {block_rows:d}"
    return (
        with_running_aggregates(
            rows, keys, order_by, place=place(), _n_rows=group_total("1")
        )
        .selectExpr("*", f"explode(sequence({primary_block}, {last_block})) AS block")
        .selectExpr("*", f"block > {primary_block} AS is_lead_in")
        .drop("_n_rows")
    )
