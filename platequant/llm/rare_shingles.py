"""Split oversized candidate blocks by their members' rarest shingles, without losing any similar pair.

A set's *excess* is its size minus its share of the differences that the threshold allows. Two sets are similar
if and only if twice their overlap is at least the sum of their excesses. As in prefix filtering, elements are ranked
by document frequency, and two sets are grouped by their rarest shared element. A set's *reach* in a group is the
largest partner excess that it could cover with that element and its more frequent ones. In any similar pair, at least
one set has ``reach >= excess`` and is called a *host*, so members that cannot match any host are pruned. Boilerplate
ranks last, so it only groups documents that contain little else. Excess and reach are scaled to integers.

Shingle counts are pre-aggregated within each chunk of a block and the totals are sent back, so a shingle that
appears in every member is shuffled only once per chunk.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platequant.llm.blocks import (
    RaggedArray,
    parcels,
    mix64,
    get_num_shuffle_partitions,
    is_run_start,
)
from platequant.llm.jaccard_tiles import CHUNK_ID_EXPR
from platequant.llm.partenum import PartEnum
from platequant.plans.components import connected_components
from platequant.plans.grouping import DISTRIBUTED_GROUPING
from platequant.plans.workspace import scratch_table

MAX_COUNTS_IN_MEMORY = 1_000_000
MEMBER_COLUMNS = ["doc_id", "set_id", "weight"]
# Shingles with the same count and first document mostly come from one passage, so they share a group.
# Elements below this value always get their own group.
SINGLETON_ELEMENTS = 1 << 48

_SHINGLE_COUNT_DTYPE = np.dtype(
    [("shingle", "<u8"), ("n_holders", "<i8"), ("first_holder", "<i8")]
)


def shingle_groups(members_df: DataFrame, scheme: PartEnum) -> DataFrame:
    """Run ``find_candidate_groups`` on complete shingle sets."""
    size, (numerator, denominator) = (
        F.col("n_shingles"),
        scheme.threshold.as_integer_ratio(),
    )
    with_excess_df = members_df.withColumn("excess", scheme.excess(size, size))
    return find_candidate_groups(
        with_excess_df.selectExpr(
            "*", f"excess * {numerator} div {denominator} AS least_excess"
        ),
        scheme,
    )


def split_blocks(groups_df: DataFrame) -> DataFrame:
    """Assign each member that may have a match to a smaller ``block``: its connected component across the groups."""
    blocks_df = connected_components(
        groups_df.selectExpr("doc_id AS a", "first_host AS b")
    ).toDF("doc_id", "block")
    return groups_df.select(MEMBER_COLUMNS).distinct().join(blocks_df, "doc_id")


def find_candidate_groups(members_df: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return a row per member and ``group`` where it could match a host, with ``is_host`` and the group's ``first_host``.

    The input needs ``shingles`` (the elements), ``excess`` and ``least_excess`` (the minimum excess of a similar set).
    """
    (n_shingles,) = members_df.agg(F.sum("n_shingles")).first()
    n_buckets = max(
        math.ceil((n_shingles or 0) / MAX_COUNTS_IN_MEMORY),
        get_num_shuffle_partitions(members_df),
    )
    chunks = members_df.selectExpr(
        "*", f"xxhash64(block, {CHUNK_ID_EXPR}) AS chunk"
    ).groupBy("chunk")
    partial_counts_df = chunks.applyInArrow(
        lambda rows: _count_shingles(rows, n_buckets),
        "bucket bigint, chunk bigint, tallies binary",
    )
    totals_df = partial_counts_df.groupBy("bucket").applyInArrow(
        _shared_shingle_counts, "chunk bigint, tallies binary"
    )
    schema = f"{members_df.select(*MEMBER_COLUMNS, 'excess').schema.toDDL()}, group bigint, reach bigint"
    cogrouped = chunks.cogroup(totals_df.groupBy("chunk"))
    memberships_df = cogrouped.applyInArrow(
        lambda rows, shared_counts: _assign_candidate_groups(
            rows, shared_counts, scheme
        ),
        schema,
    )

    host_aggregates = {
        "first_host": "min(doc_id)",
        "host_reach": "max(reach)",
        "host_excess": "min(excess)",
    }
    with_host_stats_df = DISTRIBUTED_GROUPING.attach(
        memberships_df.selectExpr("*", "reach >= excess AS is_host"),
        ["group"],
        **{
            name: f"{aggregate} FILTER (WHERE is_host)"
            for name, aggregate in host_aggregates.items()
        },
    )
    candidates_df = with_host_stats_df.where(
        "excess <= host_reach AND reach >= host_excess"
    )
    return scratch_table(
        candidates_df.select(*MEMBER_COLUMNS, "group", "is_host", "first_host")
    )


def _unpack_column(rows: pa.Table, column: str, dtype: np.dtype | type) -> RaggedArray:
    return RaggedArray.of_bytes(rows[column].combine_chunks(), dtype)


def _merge_counts(counts: np.ndarray) -> np.ndarray:
    """Merge partial counts into one record per shingle, sorted by shingle."""
    counts = counts.take(np.argsort(counts["shingle"]))
    run_starts = np.flatnonzero(is_run_start(counts["shingle"]))
    totals = counts.take(run_starts)
    totals["n_holders"] = np.add.reduceat(counts["n_holders"], run_starts)
    totals["first_holder"] = np.minimum.reduceat(counts["first_holder"], run_starts)
    return totals


def _count_shingles(rows: pa.Table, n_buckets: int) -> pa.Table:
    sets = _unpack_column(rows, "shingles", np.uint64)
    doc_ids = rows["doc_id"].to_numpy()[sets.owners]
    counts = _merge_counts(
        np.rec.fromarrays(
            [sets.values, np.ones_like(doc_ids), doc_ids], _SHINGLE_COUNT_DTYPE
        )
    )
    bucket_ids = (counts["shingle"] % n_buckets).view(np.int64)
    buckets = np.unique(bucket_ids)
    chunk = pa.repeat(rows["chunk"][0], len(buckets))
    return pa.table(
        {
            "bucket": buckets,
            "chunk": chunk,
            "tallies": parcels(counts, bucket_ids, buckets),
        }
    )


def _shared_shingle_counts(rows: pa.Table) -> pa.Table:
    """Return, for each chunk, the total counts of its shingles that appear in more than one document."""
    partial_counts = _unpack_column(rows, "tallies", _SHINGLE_COUNT_DTYPE)
    totals = _merge_counts(partial_counts.values)
    matched_totals = totals.take(
        np.searchsorted(totals["shingle"], partial_counts.values["shingle"])
    )
    is_shared = matched_totals["n_holders"] > 1
    serialized = RaggedArray.of_lengths(
        matched_totals[is_shared], partial_counts.sums(is_shared)
    ).to_binary()
    return pa.table({"chunk": rows["chunk"], "tallies": serialized})


def _assign_candidate_groups(
    rows: pa.Table, shared_counts: pa.Table, scheme: PartEnum
) -> pa.Table:
    """Return one row per member and ``group`` where its ``reach`` is at least its ``least_excess``."""
    sets = _unpack_column(rows, "shingles", np.uint64)
    totals = _merge_counts(
        _unpack_column(shared_counts, "tallies", _SHINGLE_COUNT_DTYPE).values
    )
    is_shared = np.isin(sets.values, totals["shingle"])
    shared = totals.take(np.searchsorted(totals["shingle"], sets.values[is_shared]))
    row_indices = sets.owners[is_shared]

    passage_keys = mix64(
        mix64(shared["first_holder"]) + shared["n_holders"].view(np.uint64)
    )
    groups = np.where(
        shared["shingle"] < SINGLETON_ELEMENTS, shared["shingle"], passage_keys
    ).view(np.int64)
    groups = groups[np.lexsort([groups, shared["n_holders"], row_indices])]
    suffix_lengths = np.cumsum(sets.sums(is_shared))[row_indices] - np.arange(
        len(row_indices)
    )
    reach = (
        scheme.excess(2 * suffix_lengths, 0) - rows["excess"].to_numpy()[row_indices]
    )
    is_candidate = (is_run_start(groups) | is_run_start(row_indices)) & (
        reach >= rows["least_excess"].to_numpy()[row_indices]
    )
    memberships = rows.select([*MEMBER_COLUMNS, "excess"]).take(
        row_indices[is_candidate]
    )
    return memberships.append_column(
        "group", pa.array(groups[is_candidate])
    ).append_column("reach", pa.array(reach[is_candidate]))
