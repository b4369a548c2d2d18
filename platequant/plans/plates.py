"""Run per-plate transformations in a single shuffle, with skew handling for oversized plates.

A real plate has a few hundred readings, so partitioning by ``plate_id`` once covers every window and
aggregate in the analysis. However, a reused ID or a faulty loader can put any number of rows under one ID.
These plates are detected by a row count and go through the same steps, distributed across the cluster.

The same count determines the number of partitions. Spark would size them by compressed shuffle bytes, whereas a
task holds its rows uncompressed, with one copy for each sort in the analysis.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from platequant.plans.grouping import DISTRIBUTED_GROUPING, WINDOW_GROUPING, Grouping
from platequant.plans.keys import KeySet
from platequant.plans.workspace import cached

MAX_PLATE_ROWS_SETTING = "spark.platequant.maxPlateRowsPerTask"
DEFAULT_MAX_PLATE_ROWS = 50_000
TASK_READINGS_SETTING = "spark.platequant.readingsPerTask"
DEFAULT_TASK_READINGS = 400_000

Step = Callable[[DataFrame, Grouping], DataFrame]


def max_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum row count for processing a plate, or a group within one, in a single task."""
    return int(spark.conf.get(MAX_PLATE_ROWS_SETTING, str(DEFAULT_MAX_PLATE_ROWS)))


def count_rows(df: DataFrame) -> tuple[int, int]:
    """Return the total row count and the row count of the largest plate."""
    n_rows, max_plate_rows = (
        df.groupBy("plate_id").count().selectExpr("sum(count)", "max(count)").first()
    )
    return n_rows or 0, max_plate_rows or 0


def repartition_by_size(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with ``n_rows`` in multiples of the core count."""
    spark = df.sparkSession
    n_tasks = math.ceil(
        n_rows / int(spark.conf.get(TASK_READINGS_SETTING, str(DEFAULT_TASK_READINGS)))
    )
    if n_tasks <= 1:
        return df.repartition(*keys)
    n_cores = spark.sparkContext.defaultParallelism
    return df.repartition(math.ceil(n_tasks / n_cores) * n_cores, *keys)


def partition_by_plate(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition by ``plate_id``, scaling the partition count with ``n_rows`` in multiples of the core count."""
    return repartition_by_size(df, n_rows, "plate_id")


@dataclass(frozen=True)
class Plates:
    """Plate data split into DataFrames of whole plates, each paired with a suitable grouping strategy.

    Attributes:
        largest: The row count of the largest plate in the original input.
    """

    parts: tuple[tuple[DataFrame, Grouping], ...]
    largest: int

    @classmethod
    def of(cls, df: DataFrame) -> Plates:
        """Separate oversized plates from regular ones. Runs one job, which counts rows per plate before shuffling."""
        limit = max_rows_per_task(df.sparkSession)
        n_rows, max_plate_rows = count_rows(df)
        if max_plate_rows <= limit:
            return cls(
                ((partition_by_plate(df, n_rows), WINDOW_GROUPING),), max_plate_rows
            )
        oversized_ids = KeySet(
            df.groupBy("plate_id").count().where(f"count > {limit}").select("plate_id")
        )
        regular_plates = partition_by_plate(oversized_ids.drop(df), n_rows)
        return cls(
            (
                (regular_plates, WINDOW_GROUPING),
                (oversized_ids.keep(df), DISTRIBUTED_GROUPING),
            ),
            max_plate_rows,
        )

    def map(self, step: Step) -> Plates:
        """Apply a transformation that processes each plate independently."""
        return Plates(
            tuple((step(df, grouping), grouping) for df, grouping in self.parts),
            self.largest,
        )

    def rows(self) -> DataFrame:
        """Union all parts into one DataFrame."""
        return reduce(DataFrame.unionByName, (df for df, _ in self.parts))

    def cached(self) -> AbstractContextManager[None]:
        """Cache all parts, preserving their partitioning, for the duration of a ``with`` block."""
        return cached(*(df for df, _ in self.parts))


def apply_per_plate(df: DataFrame, step: Step) -> DataFrame:
    """Apply a transformation to every plate and return the combined result."""
    return Plates.of(df).map(step).rows()


def distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows, leaving each regular-sized plate in one partition for a downstream join, aggregate or write."""
    return apply_per_plate(df, lambda part, grouping: grouping.distinct(part))
