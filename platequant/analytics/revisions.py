"""Result version history (SCD Type 2), built by replaying the change log through the analysis.

Deleting one row can shift the pairing of a whole plate, so each historical snapshot of a plate is analyzed as a
separate plate. All snapshots are processed in a single batch, regardless of the length of the history.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platequant.analysis import analyze_corrected
from platequant.config import DEFAULT_ASSAY, AssayConfig
from platequant.functions.columns import alias_columns, timestamp_literal
from platequant.operators.changes import valid_changes
from platequant.operators.channels import clean_readings
from platequant.plans.keys import KeySet, salted_lookup
from platequant.plans.plates import repartition_by_size
from platequant.plans.sequences import (
    next_row,
    place,
    previous_row,
    sum_before,
    with_running_aggregates,
)
from platequant.plans.workspace import scratch_table
from platequant.schemas import PLATE_KEY, READING_COLUMNS, ROW_KEY, SAMPLE_KEY

RELATIVE_TOLERANCE = 1e-9

_RESULT_COLUMNS = ("n_kept", "corr_pct_is", "status")
_IS_UNCHANGED = f"""
    before.state_no = state_no - 1 AND before.status = status AND before.n_kept = n_kept AND (
        before.corr_pct_is <=> corr_pct_is
        OR abs(before.corr_pct_is - corr_pct_is) <= {RELATIVE_TOLERANCE} * greatest(before.corr_pct_is, corr_pct_is)
    )"""


def build_result_history(
    readings: DataFrame, changes: DataFrame, config: AssayConfig = DEFAULT_ASSAY
) -> DataFrame:
    """Return each sample's result versions, numbered from 1, with their validity intervals and initial values.

    A version is closed by an edit that changes its status, retained well count or percent, or removes the result.
    ``valid_from`` is null for versions that predate all edits, and ``valid_to`` is null for current versions. Edits
    with the same timestamp are applied together. Out-of-order and duplicate edits do not affect the output.
    """
    edits = valid_changes(changes)
    change_times = edits.select("plate_id", "changed_at").distinct()
    states = scratch_table(
        with_running_aggregates(
            change_times, PLATE_KEY, ["changed_at"], state_no=place()
        )
    )
    state_counts = scratch_table(
        states.groupBy("plate_id").agg(*alias_columns(n_states="count(*) + 1"))
    )
    edited_plates = KeySet(state_counts.select("plate_id"))

    snapshots = _build_plate_snapshots(
        edited_plates.keep(readings), edits, states, state_counts
    )
    results = analyze_corrected(snapshots, config).summary.selectExpr(
        "bigint(substring_index(plate_id, ':', 1)) AS state_no",
        "substring(plate_id, instr(plate_id, ':') + 1) AS plate_id",
        "sample",
        *_RESULT_COLUMNS,
    )
    revised = (
        _collapse_into_versions(scratch_table(results))
        .join(
            states.toDF("plate_id", "valid_from", "first_state"),
            ["plate_id", "first_state"],
            "left",
        )
        .join(
            states.toDF("plate_id", "valid_to", "next_state"),
            ["plate_id", "next_state"],
            "left",
        )
        .select(*SAMPLE_KEY, "version_no", "valid_from", "valid_to", *_RESULT_COLUMNS)
    )
    unedited = analyze_corrected(edited_plates.drop(readings), config).summary
    return revised.unionByName(
        unedited.selectExpr(*SAMPLE_KEY, "1L AS version_no", *_RESULT_COLUMNS),
        allowMissingColumns=True,
    )


def get_results_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the versions valid at ``as_of``, including the effect of edits made at exactly that time."""
    as_of_ts = timestamp_literal(as_of)
    has_started = F.col("valid_from") <= as_of_ts
    has_not_expired = F.col("valid_to") > as_of_ts
    return history.where(
        F.coalesce(has_started, F.lit(True)) & F.coalesce(has_not_expired, F.lit(True))
    )


def _build_plate_snapshots(
    readings: DataFrame, edits: DataFrame, states: DataFrame, state_counts: DataFrame
) -> DataFrame:
    """Build a snapshot of each plate state under the plate ID ``<state_no>:<plate_id>``. State 0 is the unedited plate."""
    join_key = F.struct("plate_id", "changed_at").alias("instant")
    edits_with_state = salted_lookup(
        edits.select("*", join_key),
        states.select(join_key, "state_no"),
        "instant",
        "row_no",
    )
    originals = clean_readings(readings).selectExpr(
        *READING_COLUMNS, "'upsert' AS op", "0L AS state_no"
    )
    events = edits_with_state.select(*originals.columns, "change_id").unionByName(
        originals, allowMissingColumns=True
    )
    with_successor = with_running_aggregates(
        events.distinct(),
        ROW_KEY,
        ["state_no", "change_id"],
        successor=next_row("state_no"),
    )
    row_versions = with_successor.where(
        "op = 'upsert' AND successor.state_no IS DISTINCT FROM state_no"
    )
    return _explode_into_snapshots(
        scratch_table(salted_lookup(row_versions, state_counts, "plate_id", "row_no"))
    )


def _explode_into_snapshots(row_versions: DataFrame) -> DataFrame:
    """Explode each row version into one row per snapshot in which it is valid.

    A task may have to sort all its exploded rows for the next shuffle, so partitions are sized by output row count.
    """
    end_state = "coalesce(successor.state_no, n_states)"
    (n_output_rows,) = row_versions.selectExpr(f"sum({end_state} - state_no)").first()
    return (
        repartition_by_size(row_versions, n_output_rows or 0, *ROW_KEY)
        .withColumn("state_no", F.expr(f"explode(sequence(state_no, {end_state} - 1))"))
        .withColumn("plate_id", F.concat_ws(":", "state_no", "plate_id"))
        .select(*READING_COLUMNS)
    )


def _collapse_into_versions(results: DataFrame) -> DataFrame:
    """Collapse consecutive snapshots in which a sample's result is unchanged into a single version."""
    with_previous = with_running_aggregates(
        results,
        SAMPLE_KEY,
        ["state_no"],
        before=previous_row("state_no", *_RESULT_COLUMNS),
    )
    with_change_flag = with_previous.selectExpr(
        *results.columns, f"if({_IS_UNCHANGED}, 0, 1) AS opens"
    )
    first_values = {name: f"min_by({name}, state_no)" for name in _RESULT_COLUMNS}
    return (
        with_running_aggregates(
            with_change_flag, SAMPLE_KEY, ["state_no"], n_earlier=sum_before("opens")
        )
        .groupBy(*SAMPLE_KEY, *alias_columns(version_no="n_earlier + opens"))
        .agg(
            *alias_columns(
                first_state="min(state_no)",
                next_state="max(state_no) + 1",
                **first_values,
            )
        )
    )
