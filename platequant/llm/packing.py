"""Pack document pieces into training sequences with little padding.

Only the length histogram is collected to the driver. Recipes that fill a window are fitted to it by non-negative
least squares, and the n-th piece of each length is assigned to the plan's n-th slot for that length. The
remaining pieces are split into lanes (buckets of bounded size) and packed with best-fit decreasing.
"""

from __future__ import annotations

import bisect
import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platequant.functions.columns import alias_columns
from platequant.llm.packing_plan import Recipe, plan_recipes
from platequant.llm.token_ids import ID_TYPE, WINDOW
from platequant.plans.sequences import sum_before, with_running_aggregates
from platequant.plans.workspace import scratch_table

DEPTH = 4
LENGTH_CLASSES = 256
PIECES_PER_PARTITION = 2000

_SLOT_TYPE = pa.struct(
    dict.fromkeys(
        ["place_units", "first_rank", "n_places", "first_sequence", "position"],
        pa.int64(),
    )
)
_PLACEMENT_SCHEMA = "piece bigint, length bigint, sequence_id bigint, position bigint"


def pack_pieces(
    pieces_df: DataFrame,
    window: int = WINDOW,
    max_depth: int = DEPTH,
    lane_pieces: int = PIECES_PER_PARTITION,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a gapless ``offset`` within that sequence, keeping all other columns.

    The input needs ``doc_id``, ``start`` and a ``length`` from 1 to ``window``. Duplicate rows are all packed.
    Existing ``sequence_id`` and ``offset`` columns are replaced. Sequence ids are unique but not consecutive.
    Recipes contain at most ``max_depth`` pieces, with lengths rounded up to units of 1/256 of the window.
    """
    input_df = pieces_df.drop("sequence_id", "offset")
    # Materialize to make the piece ids stable and to let planning read the lengths without the token ids.
    staged_df = scratch_table(
        input_df.select(
            *alias_columns(piece=F.monotonically_increasing_id(), row=F.struct("*"))
        )
    )
    unit_size = math.ceil(window / LENGTH_CLASSES)
    lengths_df = staged_df.selectExpr(
        "piece",
        "row.doc_id",
        "row.start",
        "bigint(row.length) AS length",
        f"if(row.length BETWEEN 1 AND {window}, least((row.length - 1) div {unit_size} + 1, {window // unit_size}), 0) AS units",
    )
    histogram = np.zeros(window // unit_size + 1, np.int64)
    for units, count in lengths_df.groupBy("units").count().collect():
        histogram[units] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {window}")

    plan = plan_recipes(histogram, max_depth)
    slots_df = pieces_df.sparkSession.createDataFrame(_build_slot_table(plan))
    ranked_df = with_running_aggregates(
        lengths_df,
        ["units"],
        ["doc_id", "start", "length", "piece"],
        rank=sum_before("1"),
    )
    join_condition = F.expr(
        "units = place_units AND rank - first_rank BETWEEN 0 AND n_places - 1"
    )
    # The slot table is small enough to broadcast: at most ``max_depth`` rows per length class.
    joined_df = ranked_df.join(F.broadcast(slots_df), join_condition, "left")
    planned_df = joined_df.where("position IS NOT NULL").selectExpr(
        "piece",
        "length",
        "first_sequence + rank - first_rank AS sequence_id",
        "position",
    )

    n_planned = sum(count for _, count in plan)
    n_lanes = max(
        1,
        math.ceil(
            (histogram.sum() - sum(len(recipe) * count for recipe, count in plan))
            / lane_pieces
        ),
    )
    unmatched_df = joined_df.where("position IS NULL").selectExpr(
        "piece", "length", "rank", f"pmod(rank + units, {n_lanes}) AS lane"
    )
    best_fit_df = unmatched_df.groupBy("lane").applyInArrow(
        lambda lane: _pack_best_fit(lane, window, n_planned, n_lanes), _PLACEMENT_SCHEMA
    )

    offset_expr = "sum(length) OVER (PARTITION BY sequence_id ORDER BY position) - length AS offset"
    placements_df = planned_df.unionByName(best_fit_df).selectExpr(
        "piece", "sequence_id", offset_expr
    )
    return staged_df.join(placements_df, "piece").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed_df: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Concatenate the packed pieces' ``ids`` into one row per ``sequence_id``, with ``n_tokens`` and padded ``ids``.

    ``pieces`` lists the ``offset``, ``doc_id`` and ``start`` of each piece in order, for building attention masks.
    Pieces from duplicate rows and rows with a null id are included. Empty input produces no sequences.
    """
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    padded_ids = F.rpad(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)"),
        window * ID_TYPE.itemsize,
        padding,
    )
    pieces_expr = "sort_array(collect_list(struct(offset, doc_id, start)))"
    return packed_df.groupBy("sequence_id").agg(
        *alias_columns(n_tokens="sum(length)", ids=padded_ids, pieces=pieces_expr)
    )


def _build_slot_table(plan: list[tuple[Recipe, int]]) -> pa.Table:
    """Build one row per recipe position, with the range of piece ranks assigned to it and its first sequence id."""
    slots = []
    n_assigned = Counter()
    first_sequence = 0
    for recipe, count in plan:
        for position, units in enumerate(recipe):
            slots.append((units, n_assigned[units], count, first_sequence, position))
            n_assigned[units] += count
        first_sequence += count
    return pa.Table.from_struct_array(pa.array(slots, _SLOT_TYPE))


def _pack_best_fit(
    lane: pa.Table, window: int, n_planned: int, n_lanes: int
) -> pa.Table:
    """Pack a lane with best-fit decreasing: each piece, longest first, goes into the fullest sequence it fits."""
    lane = lane.sort_by([("length", "descending"), ("rank", "ascending")])
    free_capacities: list[int] = []
    sequences_by_capacity: dict[int, list[int]] = defaultdict(list)
    assignments, n_sequences = [], 0
    for length in lane["length"].to_pylist():
        idx = bisect.bisect_left(free_capacities, length)
        if idx == len(free_capacities):
            capacity, sequence = window, n_sequences
            n_sequences += 1
        else:
            capacity = free_capacities[idx]
            sequence = sequences_by_capacity[free_capacities[idx]].pop()
            if not sequences_by_capacity[capacity]:
                del free_capacities[idx]
        if not sequences_by_capacity[capacity - length]:
            bisect.insort(free_capacities, capacity - length)
        sequences_by_capacity[capacity - length].append(sequence)
        assignments.append(sequence)
    sequence_ids = n_planned + lane["lane"].to_numpy() + n_lanes * np.array(assignments)
    placements = lane.select(["piece", "length"]).append_column(
        "sequence_id", pa.array(sequence_ids)
    )
    return placements.append_column("position", pa.array(np.arange(len(lane))))
