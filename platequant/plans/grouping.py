"""Window-based and distributed strategies for adding group-level values to rows. Both produce the same values."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platequant.functions.columns import Expression, as_column, alias_columns
from platequant.plans.keys import N_SALTS
from platequant.plans.quantiles import interpolated_quantiles
from platequant.plans.sequences import place, with_running_aggregates
from platequant.plans.workspace import checkpoint


class Grouping(Protocol):
    """Group-level operations required by the per-plate operators."""

    def attach(
        self, rows: DataFrame, keys: Sequence[str], **aggregates: Expression
    ) -> DataFrame:
        """Add each group's aggregates to its rows. Null is a valid grouping key."""

    def attach_median(
        self, rows: DataFrame, keys: Sequence[str], value: Expression, name: str
    ) -> DataFrame:
        """Add the exact median of each group's non-null values to its rows. Keys must not be null."""

    def rank(
        self, rows: DataFrame, keys: Sequence[str], order_by: str, name: str
    ) -> DataFrame:
        """Dense-rank each group's rows from 1. Only duplicates may tie; they share a rank and may be deduplicated."""

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Drop duplicate rows, keeping one per ``plate_id`` and ``row_no``."""


class WindowGrouping:
    """Strategy for small groups. Uses window functions, which need no shuffle once rows are partitioned by plate."""

    def attach(
        self, rows: DataFrame, keys: Sequence[str], **aggregates: Expression
    ) -> DataFrame:
        window = Window.partitionBy(*keys)
        return rows.withColumns(
            {
                name: as_column(aggregate).over(window)
                for name, aggregate in aggregates.items()
            }
        )

    def attach_median(
        self, rows: DataFrame, keys: Sequence[str], value: Expression, name: str
    ) -> DataFrame:
        return self.attach(rows, keys, **{name: F.median(as_column(value))})

    def rank(
        self, rows: DataFrame, keys: Sequence[str], order_by: str, name: str
    ) -> DataFrame:
        return rows.withColumn(
            name,
            F.dense_rank()
            .over(Window.partitionBy(*keys).orderBy(order_by))
            .cast("bigint"),
        )

    def distinct(self, rows: DataFrame) -> DataFrame:
        # Rows arrive nearly in sheet order, so sorting them is much cheaper than hashing all their columns.
        prev_row_no = F.lag("row_no").over(
            Window.partitionBy("plate_id").orderBy("row_no")
        )
        return (
            rows.withColumn("_before", prev_row_no)
            .where("_before IS DISTINCT FROM row_no")
            .drop("_before")
        )


class DistributedGrouping:
    """Strategy for groups of any size.

    Uses partial aggregation, salted joins and range-partitioned ranking, so no task has to hold a whole group.
    """

    def attach(
        self, rows: DataFrame, keys: Sequence[str], **aggregates: Expression
    ) -> DataFrame:
        salted = self._salted(rows, keys)
        return self._join_back(
            salted,
            salted.groupBy("_group").agg(
                *alias_columns(_salts="collect_set(_salt)", **aggregates)
            ),
        )

    def attach_median(
        self, rows: DataFrame, keys: Sequence[str], value: Expression, name: str
    ) -> DataFrame:
        salted = self._salted(rows, keys)
        medians = interpolated_quantiles(salted, ["_group"], value, **{name: 0.5}).drop(
            "n_values"
        )
        group_salts = salted.groupBy("_group").agg(
            *alias_columns(_salts="collect_set(_salt)")
        )
        return self._join_back(salted, group_salts.join(medians, "_group", "left"))

    def rank(
        self, rows: DataFrame, keys: Sequence[str], order_by: str, name: str
    ) -> DataFrame:
        return with_running_aggregates(
            rows.distinct(), keys, [order_by], **{name: place()}
        )

    def distinct(self, rows: DataFrame) -> DataFrame:
        return rows.distinct()

    @staticmethod
    def _salted(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add a group key and a random salt, then checkpoint so that both sides of the join see the same salts."""
        salt = F.floor(F.rand(seed=0) * N_SALTS)
        return checkpoint(rows.withColumns({"_group": F.struct(*keys), "_salt": salt}))

    @staticmethod
    def _join_back(salted: DataFrame, group_stats: DataFrame) -> DataFrame:
        """Join aggregates back to their rows, exploding only the salts in use to limit replication for small groups."""
        # Combine group and salt into a single join key so that Spark cannot partition by the group alone.
        join_key = F.struct("_group", "_salt")
        replicated = group_stats.withColumn("_salt", F.explode("_salts")).withColumn(
            "_key", join_key
        )
        return (
            salted.withColumn("_key", join_key)
            .join(replicated, "_key")
            .drop("_key", "_group", "_salt", "_salts")
        )


WINDOW_GROUPING: Grouping = WindowGrouping()
DISTRIBUTED_GROUPING: Grouping = DistributedGrouping()
