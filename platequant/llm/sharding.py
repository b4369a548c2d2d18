"""Assign documents to shards balanced by bytes, tokens and row count, using vector bin packing.

Each group of documents is a vector of three loads, normalized by the target load per shard. Groups are assigned
largest first, each to the shard whose residual capacity has the highest dot product with it (Panigrahy,
Talwar, Uyeda and Wieder, 2011), among the shards with enough byte capacity. Token-heavy groups therefore go to
shards that are low on tokens, and bytes take priority when the three loads cannot all be balanced.

The few groups heavy enough to cause skew are packed first, on the driver. The rest are hashed into buckets
(lanes) of bounded size, and each bucket packs its groups into its own share of the remaining capacity.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platequant.functions.columns import Expression, as_column, alias_columns
from platequant.plans.sequences import sum_before, with_running_aggregates
from platequant.plans.workspace import scratch_table

N_SHARDS = 40
ROW_OVERHEAD = 16
GROUPS_PER_PARTITION = 25_000
HEAVY_GROUPS_PER_SHARD = 256

TEXT_BYTES = f"coalesce(octet_length(text), 0) + {ROW_OVERHEAD}"
TEXT_WORDS = r"coalesce(regexp_count(text, '\\S+'), 0)"

_LOAD_COLUMNS = ["n_bytes", "n_tokens", "n_rows"]
_EPSILON = 1e-12


def assign_shards(
    docs: DataFrame,
    n_shards: int = N_SHARDS,
    group: Expression = "text",
    n_bytes: Expression = TEXT_BYTES,
    n_tokens: Expression = TEXT_WORDS,
    lane_groups: int = GROUPS_PER_PARTITION,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a consecutive index within the shard ordered by ``doc_id``.

    Rows with the same ``group`` value (null is treated as empty) are co-located as far as byte balance allows:
    a group spans at most ceil(group bytes / target shard bytes) shards. Token counts default to word counts
    unless ``n_tokens`` is given, and null loads count as 0. Duplicate rows and rows with a null id each get a slot.
    Existing ``shard`` and ``slot`` columns are replaced; all other columns are preserved.
    """
    input_columns = [docs[f"`{name}`"] for name in docs.drop("shard", "slot").columns]
    with_loads = docs.select(
        *alias_columns(
            row=F.struct(*input_columns),
            number=F.monotonically_increasing_id(),
            group=F.unhex(
                F.md5(F.coalesce(as_column(group).cast("string"), F.lit("")))
            ),
            n_bytes=F.zeroifnull(as_column(n_bytes)).cast("bigint"),
            n_tokens=F.zeroifnull(as_column(n_tokens)).cast("bigint"),
            n_rows="1L",
        )
    )
    # Materialize so that the generated row ids are stable and bin packing can read the loads without the text.
    materialized = scratch_table(with_loads)
    row_loads = materialized.select("number", "row.doc_id", "group", *_LOAD_COLUMNS)
    totals = np.array(
        [total or 1 for total in row_loads.agg(*map(F.sum, _LOAD_COLUMNS)).first()],
        float,
    )
    target_loads = totals / n_shards

    row_loads = _split_oversized_groups(row_loads, float(target_loads[0]))
    shards = _assign_groups(
        row_loads, target_loads, n_shards, math.ceil(totals[-1] / lane_groups)
    )
    slots = with_running_aggregates(
        scratch_table(shards),
        ["shard"],
        ["doc_id", "group", "number"],
        slot=sum_before("1"),
    )
    return (
        materialized.select("number", "row")
        .join(slots, "number")
        .select("row.*", "shard", "slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the rows to a new Parquet directory, partitioned by ``shard`` and sorted by ``slot``.

    Rows are written unchanged, including nulls and duplicates. Empty input produces no partition directories.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def place_by_dot_product(
    loads: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard assigned to each row of ``loads`` and the residual ``capacity`` of each shard.

    The first column is bytes. A group that fits in no shard goes to the one with the most free bytes. Both dot
    product operands are normalized by the total remaining capacity, so no dimension is exhausted before the others.
    """
    order = np.argsort(-loads.sum(axis=1), kind="stable")
    sorted_loads = loads[order]
    total_remaining = np.maximum(
        capacity.sum(axis=0) - np.cumsum(sorted_loads, axis=0) + sorted_loads, _EPSILON
    )
    residual = capacity.copy()
    shards = np.empty(len(loads), np.int32)
    free_bytes = residual[:, 0]
    for row, load, weighted_load in zip(
        order, sorted_loads, sorted_loads / total_remaining**2, strict=True
    ):
        shard = np.where(
            free_bytes >= load[0], residual @ weighted_load, -np.inf
        ).argmax()
        if free_bytes[shard] < load[0]:
            shard = free_bytes.argmax()
        shards[row] = shard
        residual[shard] -= load
    return shards, residual


def _split_oversized_groups(row_loads: DataFrame, shard_bytes: float) -> DataFrame:
    """Split each group larger than a shard into shard-sized chunks and a remainder, in ``doc_id`` order.

    There are fewer oversized groups than shards. Each row goes to the chunk that contains its byte midpoint.
    """
    group_sizes = row_loads.groupBy("group").agg(*alias_columns(n_bytes="sum(n_bytes)"))
    oversized = [
        row.group for row in group_sizes.where(F.col("n_bytes") > shard_bytes).collect()
    ]
    if not oversized:
        return row_loads
    is_oversized = F.col("group").isin(oversized)
    with_offsets = with_running_aggregates(
        row_loads.where(is_oversized),
        ["group"],
        ["doc_id", "number"],
        before=sum_before("n_bytes"),
    )
    chunk_id = (
        F.floor((F.col("before") + F.col("n_bytes") / 2) / shard_bytes)
        .cast("string")
        .cast("binary")
    )
    return row_loads.where(~is_oversized).unionByName(
        with_offsets.withColumn("group", F.concat("group", chunk_id)).drop("before")
    )


def _assign_groups(
    row_loads: DataFrame, target_loads: np.ndarray, n_shards: int, n_buckets: int
) -> DataFrame:
    """Assign groups to shards and return each row's ``number``, ``doc_id``, ``group`` and ``shard``."""
    normalized_loads = {
        name: F.sum(name) / float(target)
        for name, target in zip(_LOAD_COLUMNS, target_loads, strict=True)
    }
    groups = scratch_table(
        row_loads.groupBy("group").agg(*alias_columns(**normalized_loads))
    )
    # Each load sums to 1 per shard, so the driver collects at most ``HEAVY_GROUPS_PER_SHARD`` groups per shard and load.
    is_heavy = F.greatest(*_LOAD_COLUMNS) > 1 / min(
        4 * n_buckets, HEAVY_GROUPS_PER_SHARD
    )
    heavy_groups = groups.where(is_heavy).toArrow().sort_by("group")
    heavy_shards, residual = place_by_dot_product(
        _to_load_matrix(heavy_groups), np.ones((n_shards, len(_LOAD_COLUMNS)))
    )
    free_capacity = np.maximum(residual, 0)
    capacity_fractions = free_capacity / np.maximum(free_capacity.sum(axis=0), _EPSILON)

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("group")
        loads = _to_load_matrix(bucket)
        shards, _ = place_by_dot_product(loads, capacity_fractions * loads.sum(axis=0))
        return pa.table({"group": bucket["group"], "shard": shards})

    light_groups = groups.where(~is_heavy).withColumn(
        "lane", F.pmod(F.xxhash64("group"), F.lit(n_buckets))
    )
    light_assignments = light_groups.groupBy("lane").applyInArrow(
        pack_bucket, "group binary, shard int"
    )
    heavy_assignments = row_loads.sparkSession.createDataFrame(
        pa.table({"group": heavy_groups["group"], "shard": heavy_shards})
    )
    joined = row_loads.select("number", "doc_id", "group").join(
        F.broadcast(heavy_assignments), "group", "left"
    )
    light_rows = (
        joined.where("shard IS NULL").drop("shard").join(light_assignments, "group")
    )
    return joined.where("shard IS NOT NULL").unionByName(light_rows)


def _to_load_matrix(groups: pa.Table) -> np.ndarray:
    return np.column_stack([groups[name].to_numpy() for name in _LOAD_COLUMNS])
