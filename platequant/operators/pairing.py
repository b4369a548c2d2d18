"""Pair reference and target readings into wells.

A well takes its row number, name, sample and droplet count from its reference reading.
Readings that were loaded more than once are deduplicated.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platequant.config import DEFAULT_ASSAY, AssayConfig
from platequant.functions.columns import alias_columns
from platequant.functions.ratios import percent, to_is, well_ratio
from platequant.operators.channels import ChannelSource, tag_channels
from platequant.plans.grouping import WINDOW_GROUPING, Grouping
from platequant.schemas import WELL_KEY

Pairing = Literal["position", "well"]

_WELL_COLUMNS = (
    "plate_id",
    "row_no",
    "well",
    "sample",
    "target_conc",
    "ref_conc",
    "droplets",
)


def channel_ordinal(
    tagged: DataFrame, grouping: Grouping = WINDOW_GROUPING
) -> DataFrame:
    """Add ``ordinal``, the rank of each reading by ``row_no`` within its plate and channel."""
    return grouping.rank(tagged, ["plate_id", "is_ref"], "row_no", "ordinal")


def pair_by_position(
    tagged: DataFrame, grouping: Grouping = WINDOW_GROUPING
) -> DataFrame:
    """Pair each plate's n-th reference reading with its n-th target reading, regardless of well name.

    ``partner_row_no`` and ``partner_well`` identify the matched target reading. Other columns pass through.
    """
    # The target sorts first within an ordinal, so it directly precedes the reference reading and any duplicates of it.
    pair_window = Window.partitionBy("plate_id", "ordinal").orderBy("is_ref")
    partner_columns = {
        "partner_row_no": "row_no",
        "partner_well": "well",
        "target_conc": "conc",
    }
    return (
        channel_ordinal(tagged, grouping)
        .withColumns(
            {
                name: F.lag(column).over(pair_window)
                for name, column in partner_columns.items()
            }
        )
        .where(
            "is_ref AND partner_row_no IS DISTINCT FROM row_no AND sample IS NOT NULL"
        )
        .withColumnRenamed("conc", "ref_conc")
    )


def first_readings(tagged: DataFrame) -> DataFrame:
    """Return each named well's first reading per channel by ``row_no``, as nullable ``ref`` and ``target`` structs.

    ``min`` is unaffected by duplicates and arrival order, so this also works on a streaming DataFrame.
    """
    return (
        tagged.where("well IS NOT NULL")
        .groupBy(*WELL_KEY)
        .agg(
            *alias_columns(
                ref="min(IF(is_ref, struct(row_no, conc, sample, droplets), NULL))",
                target="min(IF(is_ref, NULL, struct(row_no, conc)))",
            )
        )
    )


def pair_by_well(tagged: DataFrame) -> DataFrame:
    """Pair readings by well name, so that a missing row does not affect other wells."""
    return (
        first_readings(tagged)
        .where("ref.sample IS NOT NULL")
        .selectExpr(
            *WELL_KEY,
            "ref.row_no",
            "ref.sample",
            "ref.droplets",
            "ref.conc AS ref_conc",
            "target.conc AS target_conc",
        )
    )


def with_ratios(wells: DataFrame, config: AssayConfig = DEFAULT_ASSAY) -> DataFrame:
    """Add each well's ``ratio``, ``pct_ratio`` and ``pct_is``."""
    ratio = well_ratio("target_conc", "ref_conc")
    pct = percent(ratio)
    return wells.withColumns(
        {"ratio": ratio, "pct_ratio": pct, "pct_is": to_is(pct, config.is_factor)}
    )


def pair_channels(
    readings: DataFrame,
    grouping: Grouping = WINDOW_GROUPING,
    *,
    by: ChannelSource = "dye",
    pairing: Pairing = "position",
    config: AssayConfig = DEFAULT_ASSAY,
) -> DataFrame:
    """Return one row per well that has a sample name, with both concentrations and its ratios."""
    tagged = tag_channels(readings, by, config)
    if pairing == "position":
        wells = pair_by_position(tagged, grouping)
    elif pairing == "well":
        wells = pair_by_well(tagged)
    else:
        raise ValueError(
            f"channels are paired by 'position' or by 'well', not by {pairing!r}"
        )
    return with_ratios(wells.select(*_WELL_COLUMNS), config)


def unpaired_readings(
    tagged: DataFrame, grouping: Grouping = WINDOW_GROUPING
) -> DataFrame:
    """Return the readings ``pair_by_well`` drops, with a ``reason`` of ``UNNAMED``, ``READ_TWICE`` or ``NO_PARTNER``.

    A reading is ``UNNAMED`` if its well is null, or if its well's reference reading has a null sample.
    """
    with_first_rows = grouping.attach(
        tagged,
        WELL_KEY,
        first_ref="min(IF(is_ref, row_no, NULL))",
        first_target="min(IF(is_ref, NULL, row_no))",
        well_sample="min_by(sample, IF(is_ref, row_no, NULL))",
    )
    reason = """CASE WHEN well IS NULL THEN 'UNNAMED'
                     WHEN row_no > IF(is_ref, first_ref, first_target) THEN 'READ_TWICE'
                     WHEN first_ref IS NULL THEN 'NO_PARTNER'
                     WHEN well_sample IS NULL THEN 'UNNAMED' END"""
    return (
        with_first_rows.select(*tagged.columns, *alias_columns(reason=reason))
        .where("reason IS NOT NULL")
        .distinct()
    )


def pair_both_ways(
    tagged: DataFrame, grouping: Grouping = WINDOW_GROUPING
) -> DataFrame:
    """Pair by position, adding ``own_target_conc`` (the target matched by well name) and ``is_mispaired``."""
    own_target = "min_by(conc, IF(NOT is_ref AND well IS NOT NULL, row_no, NULL))"
    wells = pair_by_position(
        grouping.attach(tagged, WELL_KEY, own_target_conc=own_target), grouping
    )
    return wells.withColumn(
        "is_mispaired",
        F.expr("partner_row_no IS NULL OR partner_well IS DISTINCT FROM well"),
    )


def mispaired_wells(
    tagged: DataFrame, grouping: Grouping = WINDOW_GROUPING
) -> DataFrame:
    """Return wells whose positional target is missing or from another well, with their own target for comparison."""
    wells = pair_both_ways(tagged, grouping)
    return wells.where("is_mispaired").selectExpr(
        "plate_id",
        "row_no",
        "well",
        "sample",
        "IF(partner_row_no IS NULL, 'NO_PARTNER', 'OTHER_WELL') AS fault",
        "partner_row_no",
        "partner_well",
        "target_conc",
        "own_target_conc",
    )
