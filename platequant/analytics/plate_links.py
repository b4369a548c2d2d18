"""Detection of related plates: duplicate exports and plates connected by shared specimens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platequant.analytics.common import filter_registered_specimens
from platequant.functions.columns import alias_columns
from platequant.operators.channels import clean_readings
from platequant.plans.components import connected_components
from platequant.plans.grouping import DISTRIBUTED_GROUPING
from platequant.plans.plates import distinct_rows
from platequant.plans.workspace import checkpoint
from platequant.schemas import READING_VALUES, SAMPLE_KEY

_FINGERPRINT_WORDS = 3


def find_duplicate_exports(readings: DataFrame) -> DataFrame:
    """Find plates with identical sheet rows and label each with the lowest plate ID in its duplicate group.

    Plates are grouped by row count and an order-independent 192-bit fingerprint to avoid pairwise comparison.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each value column.
    hash_inputs = ", ".join(
        ["row_no", *READING_VALUES, *(f"{name} IS NULL" for name in READING_VALUES)]
    )
    hashes = {
        f"word_{seed}": f"bit_xor(xxhash64({seed}, {hash_inputs}))"
        for seed in range(_FINGERPRINT_WORDS)
    }
    fingerprints = (
        distinct_rows(clean_readings(readings))
        .groupBy("plate_id")
        .agg(*alias_columns(n_rows="count(*)", **hashes))
    )
    grouped = DISTRIBUTED_GROUPING.attach(
        fingerprints,
        ["n_rows", *hashes],
        first_plate_id="min(plate_id)",
        n_plates="count(*)",
    )
    return grouped.where("n_plates > 1").select(
        "plate_id", "first_plate_id", "n_plates", "n_rows"
    )


def find_plate_components(readings: DataFrame, specimens: DataFrame) -> DataFrame:
    """Assign every plate to a connected component, where plates that share a registered specimen are linked."""
    plate_samples = checkpoint(readings.select(*SAMPLE_KEY).distinct())
    # Linking each of a specimen's plates to its lowest plate ID gives the same components as linking all pairs.
    links = DISTRIBUTED_GROUPING.attach(
        filter_registered_specimens(plate_samples, specimens),
        ["sample"],
        first_plate_id="min(plate_id)",
    )
    components = connected_components(
        links.selectExpr("plate_id AS a", "first_plate_id AS b")
    )

    first_occurrences = links.where("plate_id = first_plate_id").selectExpr(
        "plate_id", "1 AS n_first_uses"
    )
    plates = (
        plate_samples.selectExpr("plate_id", "0 AS n_first_uses")
        .unionByName(first_occurrences)
        .groupBy("plate_id")
        .agg(*alias_columns(n_first_uses="sum(n_first_uses)"))
        .join(components.toDF("plate_id", "component"), "plate_id", "left")
        .withColumn("component", F.coalesce("component", "plate_id"))
    )
    grouped = DISTRIBUTED_GROUPING.attach(
        plates,
        ["component"],
        group_plate_id="min(plate_id)",
        n_plates="count(*)",
        n_specimens="sum(n_first_uses)",
    )
    return grouped.select("plate_id", "group_plate_id", "n_plates", "n_specimens")
