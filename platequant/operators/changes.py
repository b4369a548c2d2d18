"""Process the change log for sheet rows: resolve each row's latest version and build its version history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platequant.functions.ratios import finite
from platequant.operators.channels import clean_readings
from platequant.plans.sequences import next_row, sum_before, with_running_aggregates
from platequant.schemas import ROW_KEY

# Changes are applied in this order. Unedited rows have nulls in these columns, so they sort before any change.
EDIT_ORDER = ("changed_at", "change_id")

_IS_VALID = "coalesce(op IN ('upsert', 'delete'), false)"


def valid_changes(changes: DataFrame) -> DataFrame:
    """Return upserts and deletes, with NaN and infinite concentrations set to null. Does not deduplicate."""
    return changes.where(_IS_VALID).withColumn("conc", finite("conc"))


def invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct changes whose ``op`` is neither ``upsert`` nor ``delete``."""
    return changes.where(f"NOT {_IS_VALID}").distinct()


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each sheet row. Using ``max`` makes this independent of duplicates and arrival order."""
    value_cols = [
        name for name in versions.columns if name not in (*ROW_KEY, *EDIT_ORDER)
    ]
    return (
        versions.groupBy(*ROW_KEY)
        .agg(F.max(F.struct(*EDIT_ORDER, *value_cols)).alias("last"))
        .select(*ROW_KEY, "last.*")
    )


def reading_history(readings: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of edited rows, with each version's validity interval and the operation that ended it."""
    value_cols = ("sample", "conc", "droplets")
    edits = valid_changes(changes).select(*ROW_KEY, *EDIT_ORDER, "op", *value_cols)
    edited_keys = edits.select(*ROW_KEY).distinct()
    originals = (
        clean_readings(readings)
        .join(edited_keys, list(ROW_KEY), "left_semi")
        .select(*ROW_KEY, *value_cols)
    )
    events = with_running_aggregates(
        edits.unionByName(originals, allowMissingColumns=True).distinct(),
        ROW_KEY,
        EDIT_ORDER,
        version_no=sum_before("IF(op = 'delete', 0, 1)", start=1),
        successor=next_row("changed_at", "op"),
    )
    return events.where("op IS DISTINCT FROM 'delete'").selectExpr(
        *ROW_KEY,
        "version_no",
        "change_id",
        "changed_at AS valid_from",
        "successor.changed_at AS valid_to",
        "successor.op AS ended_by",
        *value_cols,
    )
