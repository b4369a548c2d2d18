"""A merge-on-read Parquet table that supports atomic upserts by key.

Each write adds a layer containing only the affected keys, and a key's rows come from its latest layer. A layer
becomes visible once a numbered commit log entry lists it, so an aborted job leaves the table unchanged, and a job
can read the table it is writing. Files are never deleted. Only one writer at a time is supported.

    <path>/layers/<name>/bucket=3/   rows sorted by key, plus tombstones (``is_marker``) for possibly deleted keys
    <path>/log/17.json               the active layers after the 17th commit, oldest first

A layer is compacted with the newer ones once they hold seven times as many rows, so read and write amplification
grow only logarithmically with table size. Within each layer, a lookup scans only the buckets of its keys, and
Parquet skips the row groups that contain none of them.
"""

from __future__ import annotations

import bisect
import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from platequant.plans.keys import KeySet, broadcast_if_small
from platequant.schemas import PLATE_KEY, column_names
from platequant.sources.paths import exists, literal_path, read_text, write_text

MERGE_RATIO = 7
_SINGLE_BUCKET_ROWS = 4096
_ROW_GROUP_ROWS = 8192
_ROWS_PER_TASK = 4_000_000


class Layer(NamedTuple):
    """Layer metadata: folder name, row count (including tombstones) and number of hash buckets."""

    name: str
    n_rows: int
    n_buckets: int


def _compute_bucket_count(n_rows: int) -> int:
    """Return a power of two that scales with the square root of ``n_rows``, balancing bucket count and size."""
    return 1 << math.isqrt(n_rows // _SINGLE_BUCKET_ROWS).bit_length()


@dataclass(frozen=True)
class KeyedTable:
    """A handle to the table at ``path``.

    Attributes:
        schema: The table's flat DDL schema. Extra columns are dropped on write.
        keys: Non-null key columns. Rows sharing a key are replaced together. Lookups use the first column.
        partition_by: Partition columns within each layer.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = PLATE_KEY
    partition_by: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return exists(self.spark, self._log_entry(1))

    def n_writes(self) -> int:
        """Return the number of commits. Versions are contiguous, so a binary search avoids listing the log."""
        upper_bound = 1
        while exists(self.spark, self._log_entry(upper_bound)):
            upper_bound *= 2
        return bisect.bisect(
            range(1, upper_bound),
            False,
            key=lambda version: not exists(self.spark, self._log_entry(version)),
        )

    def layers(self) -> list[Layer]:
        """Return the active layers, oldest first. All others are no longer read and can be archived."""
        version = self.n_writes()
        layer_entries = (
            json.loads(read_text(self.spark, self._log_entry(version)))
            if version
            else []
        )
        # If an entry has no bucket count, derive it from the row count.
        return [
            Layer(name, n_rows, *n_buckets or [_compute_bucket_count(n_rows)])
            for name, n_rows, *n_buckets in layer_entries
        ]

    def read(self, key_filter: KeySet | None = None) -> DataFrame:
        """Return a snapshot of the table, optionally limited to ``key_filter``. Later writes do not affect it."""
        return (
            self._newest(self.layers(), key_filter)
            .where("NOT is_marker")
            .select(*column_names(self.schema))
        )

    def overwrite(self, df: DataFrame, about: int | None = None) -> None:
        """Overwrite the table with ``df``. Pass an estimated row count as ``about`` to skip caching and counting."""
        self._commit(self._write(self._stored(df), about))

    def overwrite_distinct(self, df: DataFrame, dedup_col: str, about: int) -> None:
        """Like ``overwrite``, but deduplicate on the key and ``dedup_col``, still in a single shuffle.

        All rows for a key go to one task, so the caller must ensure that each key has few rows.
        """
        n_buckets = _compute_bucket_count(about)
        n_tasks = n_buckets * (1 + about // (n_buckets * _ROWS_PER_TASK))
        bucketed_df = self._stored(df).withColumns(
            {"bucket": self._bucket(n_buckets), "_task": self._bucket(n_tasks)}
        )
        prev_value = F.lag(dedup_col).over(
            Window.partitionBy("bucket", *self.keys, "_task").orderBy(dedup_col)
        )
        flagged_df = bucketed_df.repartitionById(n_tasks, "_task").withColumn(
            "_is_copy", prev_value.eqNullSafe(F.col(dedup_col))
        )
        self._commit(
            self._save(
                flagged_df.where("NOT _is_copy").drop("_task", "_is_copy"), n_buckets
            )
        )

    def replace(
        self, df: DataFrame, keys: DataFrame | None = None, about: int | None = None
    ) -> None:
        """Upsert ``df``, replacing all existing rows for its keys.

        Any ``keys`` that are absent from ``df`` are deleted. ``about`` is the estimated row count.
        """
        layers, updates_df = self.layers(), self._stored(df)
        if layers and keys is not None:
            tombstones_df = keys.select(*self.keys, F.lit(True).alias("is_marker"))
            updates_df = updates_df.unionByName(tombstones_df, allowMissingColumns=True)
        layers += self._write(updates_df, about)
        for index, layer in enumerate(layers):
            if (
                n_newer_rows := sum(
                    newer_layer.n_rows for newer_layer in layers[index + 1 :]
                )
            ) >= MERGE_RATIO * layer.n_rows:
                merged_df = self._newest(layers[index:])
                layers[index:] = self._write(
                    merged_df if index else merged_df.where("NOT is_marker"),
                    layer.n_rows + n_newer_rows,
                )
                break
        self._commit(layers)

    def compact(self) -> None:
        """Rewrite the current rows as a single layer."""
        self.overwrite(self.read(), self.n_stored())

    def n_stored(self) -> int:
        """Return the row count across active layers, including superseded rows and tombstones."""
        return sum(layer.n_rows for layer in self.layers())

    def _stored(self, df: DataFrame) -> DataFrame:
        return df.select(*column_names(self.schema), F.lit(False).alias("is_marker"))

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(n_buckets)).cast("int")

    def _newest(
        self, layers: list[Layer], key_filter: KeySet | None = None
    ) -> DataFrame:
        """Return each key's rows and tombstones from the latest of ``layers`` that contains the key."""
        scans = [
            scan
            for layer in layers
            if (scan := self._scan(layer, key_filter)) is not None
        ]
        base_df, *newer_scans = scans or [
            self._stored(self.spark.createDataFrame([], self.schema).limit(0))
        ]
        if not newer_scans:
            return base_df
        updates_df = reduce(
            DataFrame.unionByName,
            (
                scan.withColumn("age", F.lit(-index))
                for index, scan in enumerate(newer_scans)
            ),
        )
        latest_df = updates_df.groupBy(*self.keys).agg(F.min("age").alias("age"))
        if len(newer_scans) > 1:
            updates_df = updates_df.join(latest_df, [*self.keys, "age"], "left_semi")
        unchanged_df = base_df.join(
            latest_df if key_filter else broadcast_if_small(latest_df),
            list(self.keys),
            "left_anti",
        )
        return unchanged_df.unionByName(updates_df.drop("age"))

    def _scan(self, layer: Layer, key_filter: KeySet | None) -> DataFrame | None:
        root = f"{self.path}/layers/{layer.name}"
        scan_paths = [root]
        if key_filter and key_filter.hashes is not None:
            bucket_paths = {
                f"{root}/bucket={key_hash % layer.n_buckets}"
                for key_hash in key_filter.hashes
            }
            if len(bucket_paths) < layer.n_buckets:
                scan_paths = [path for path in bucket_paths if exists(self.spark, path)]
        if not scan_paths:
            return None
        reader = self.spark.read.schema(f"{self.schema}, is_marker boolean").option(
            "basePath", root
        )
        df = reader.parquet(*map(literal_path, scan_paths)).drop("bucket")
        return key_filter.keep(df) if key_filter else df

    def _write(self, df: DataFrame, about: int | None) -> list[Layer]:
        """Write ``df`` as a new layer. Return a list with that layer, or an empty list if there are no rows."""
        if about is None:
            try:
                n_rows = df.persist().count()
                return self._write(df, n_rows) if n_rows else []
            finally:
                df.unpersist()
        n_buckets = _compute_bucket_count(about)
        # Unlike repartition, the rebalance hint coalesces small buckets into fewer tasks and splits skewed ones.
        bucketed_df = df.withColumn("bucket", self._bucket(n_buckets)).hint(
            "rebalance", "bucket", *self.partition_by
        )
        return self._save(bucketed_df, n_buckets)

    def _save(self, bucketed_df: DataFrame, n_buckets: int) -> list[Layer]:
        layer_name = uuid.uuid4().hex
        partition_cols = ["bucket", *self.partition_by]
        observation = Observation()
        sorted_df = bucketed_df.sortWithinPartitions(
            *dict.fromkeys([*partition_cols, *self.keys])
        )
        writer = sorted_df.observe(
            observation, F.count("*").alias("n_rows")
        ).write.partitionBy(*partition_cols)
        writer.option("parquet.block.row.count.limit", _ROW_GROUP_ROWS).parquet(
            f"{self.path}/layers/{layer_name}"
        )
        return (
            [Layer(layer_name, n_rows, n_buckets)]
            if (n_rows := observation.get["n_rows"])
            else []
        )

    def _log_entry(self, version: int) -> str:
        return f"{self.path}/log/{version}.json"

    def _commit(self, layers: list[Layer]) -> None:
        write_text(self.spark, self._log_entry(self.n_writes() + 1), json.dumps(layers))
