"""Contamination detection based on target signal in controls and blanks, over time and within a plate."""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platequant.analytics.common import (
    INSTRUMENT_KEY,
    IS_VALID_WELL,
    RUN_ORDER,
    compute_plate_backgrounds,
    get_target_readings,
    join_run_log,
)
from platequant.config import DEFAULT_ASSAY, AssayConfig
from platequant.functions.columns import alias_columns
from platequant.operators.channels import split_channels
from platequant.plans.grouping import Grouping
from platequant.plans.plates import apply_per_plate
from platequant.plans.sequences import (
    next_row,
    group_total,
    overlapping_blocks,
    previous_row,
    sum_before,
    with_running_aggregates,
)
from platequant.schemas import WELL_KEY

N_PRIOR_PLATES = 20
MIN_PRIOR_PLATES = 5
STRONG_SIGNAL_THRESHOLD = 100.0
SMOOTHING_WEIGHT = 0.2


def build_control_chart(
    readings: DataFrame,
    plates: DataFrame,
    config: AssayConfig = DEFAULT_ASSAY,
    n_prior: int = N_PRIOR_PLATES,
) -> DataFrame:
    """Compare each plate's background with a rolling window of preceding plates on the same instrument.

    The state is HIGH above the window mean + 3 SD, WARN above mean + 2 SD, and NEW if there are too few prior plates.
    """
    runs = join_run_log(compute_plate_backgrounds(readings, config), plates)
    prior_window = (
        Window.partitionBy(*INSTRUMENT_KEY, "block")
        .orderBy("place")
        .rowsBetween(-n_prior, -1)
    )
    agg_funcs = {
        "n_prior": F.count,
        "mean": F.avg,
        "sd": F.stddev_samp,
        "low": F.min,
        "high": F.max,
    }
    state = """CASE WHEN prior_mean IS NULL THEN 'NEW'
                    WHEN background > prior_mean + 3 * prior_sd THEN 'HIGH'
                    WHEN background > prior_mean + 2 * prior_sd THEN 'WARN'
                    ELSE 'OK' END"""
    return (
        overlapping_blocks(runs, INSTRUMENT_KEY, RUN_ORDER, overlap=n_prior)
        .withColumns(
            {
                name: agg_func("background").over(prior_window)
                for name, agg_func in agg_funcs.items()
            }
        )
        .where("NOT is_lead_in")
        .selectExpr(
            "plate_id",
            "instrument_id",
            "run_at",
            "background",
            "n_prior",
            # Floating-point error can put the mean of identical values slightly below them, causing a false HIGH.
            f"IF(n_prior < {MIN_PRIOR_PLATES}, NULL, IF(low = high, low, mean)) AS prior_mean",
            f"IF(n_prior < {MIN_PRIOR_PLATES}, NULL, sd) AS prior_sd",
        )
        .withColumn("state", F.expr(state))
    )


def smooth_backgrounds(
    runs: DataFrame, weight: float = SMOOTHING_WEIGHT, per: Sequence[str] = ()
) -> DataFrame:
    """Return the latest and peak exponentially weighted moving average (EWMA) of ``background`` per instrument.

    Plates are smoothed in run order. ``per`` lists period columns to group by; the EWMA does not reset between periods.

    The recurrence is sequential, but the initial value's weight eventually decays below the smallest double.
    Using that many plates as warm-up overlap lets each block of a long history be smoothed independently.
    """
    if not 0 < weight < 1:
        raise ValueError(f"the smoothing weight must lie between 0 and 1, not {weight}")
    n_warmup = math.ceil(math.log(sys.float_info.min) / math.log(1 - weight))

    def compute_ewma(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        return block.assign(
            smoothed=block["background"].ewm(alpha=weight, adjust=False).mean()
        )[~block["is_lead_in"]]

    blocks = overlapping_blocks(runs, INSTRUMENT_KEY, RUN_ORDER, overlap=n_warmup).drop(
        "run_at"
    )
    return (
        blocks.groupBy(*INSTRUMENT_KEY, "block")
        .applyInPandas(
            compute_ewma, f"{blocks.schema.toNullable().toDDL()}, smoothed double"
        )
        .groupBy(*INSTRUMENT_KEY, *per)
        .agg(
            *alias_columns(
                n_plates="count(*)",
                last_plate_id="max_by(plate_id, place)",
                last_background="max_by(background, place)",
                smoothed="max_by(smoothed, place)",
                peak_smoothed="max(smoothed)",
            )
        )
    )


def find_contamination_episodes(
    readings: DataFrame, plates: DataFrame, config: AssayConfig = DEFAULT_ASSAY
) -> DataFrame:
    """Find episodes of two or more consecutive plates on one instrument with target signal in their blanks.

    Plates without blanks are ignored and do not end an episode.
    """
    levels = _compute_blank_levels(readings, plates, config)
    # Gaps and islands: plates in the same episode have the same number of preceding clean plates.
    is_clean = "int(level <= 0)"
    runs = with_running_aggregates(
        levels,
        INSTRUMENT_KEY,
        RUN_ORDER,
        clean_before=sum_before(is_clean),
        n_clean=group_total(is_clean),
    )
    return (
        runs.where("level > 0")
        .groupBy(*INSTRUMENT_KEY, "clean_before")
        .agg(
            *alias_columns(
                first_plate_id="min(struct(run_at, plate_id)).plate_id",
                last_plate_id="max(struct(run_at, plate_id)).plate_id",
                started_at="min(run_at)",
                ended_at="max(run_at)",
                n_plates="count(*)",
                peak_conc="max(level)",
                is_open="max(n_clean) = clean_before",
            )
        )
        .where("n_plates >= 2")
        .drop("clean_before")
    )


def find_plates_in_episodes(
    readings: DataFrame, plates: DataFrame, config: AssayConfig = DEFAULT_ASSAY
) -> DataFrame:
    """Return the ``plate_id`` of every plate counted by ``find_contamination_episodes``."""
    levels = _compute_blank_levels(readings, plates, config)
    runs = with_running_aggregates(
        levels,
        INSTRUMENT_KEY,
        RUN_ORDER,
        before=previous_row("level"),
        after=next_row("level"),
    )
    return runs.where("level > 0 AND greatest(before.level, after.level) > 0").select(
        "plate_id"
    )


def _compute_blank_levels(
    readings: DataFrame, plates: DataFrame, config: AssayConfig
) -> DataFrame:
    blanks = get_target_readings(readings, config.blank_name, config)
    return join_run_log(
        blanks.groupBy("plate_id").agg(*alias_columns(level="max(conc)")), plates
    )


def detect_neighbour_carryover(
    readings: DataFrame,
    config: AssayConfig = DEFAULT_ASSAY,
    signal_threshold: float = STRONG_SIGNAL_THRESHOLD,
) -> DataFrame:
    """Return target-positive controls and blanks next to a strongly positive well, with the strongest such well."""
    is_source = F.col("conc") >= signal_threshold
    is_suspect = F.col("sample").isin(config.control_name, config.blank_name) & F.expr(
        "conc > 0"
    )
    # Plate rows are 100 apart in `spot`, so offsets past the plate edge match no well. Each source is exploded to its
    # four adjacent positions and each suspect to its own, so one aggregation matches them without a self-join.
    offsets = F.array(
        F.when(is_suspect, 0),
        *(F.when(is_source, offset) for offset in (-100, -1, 1, 100)),
    )

    def match_neighbours(df: DataFrame, _: Grouping) -> DataFrame:
        _, targets = split_channels(df, "either", config)
        return (
            targets.where(f"conc IS NOT NULL AND {IS_VALID_WELL}")
            .groupBy(*WELL_KEY)
            .agg(
                *alias_columns(
                    sample="min_by(sample, row_no)", conc="min_by(conc, row_no)"
                )
            )
            .withColumn("step", F.explode(offsets))
            .where("step IS NOT NULL")
            .groupBy(
                "plate_id",
                *alias_columns(spot="100 * ascii(well) + int(right(well, 2)) + step"),
            )
            .agg(
                *alias_columns(
                    suspect="max(IF(step = 0, struct(well, sample, conc), NULL))",
                    source="min(IF(step = 0, NULL, struct(-conc, well, sample, conc)))",
                    n_sources="count_if(step != 0)",
                )
            )
        )

    return (
        apply_per_plate(readings, match_neighbours)
        .where("suspect IS NOT NULL AND n_sources > 0")
        .select(
            "plate_id",
            "suspect.*",
            "n_sources",
            *alias_columns(
                source_well="source.well",
                source_sample="source.sample",
                source_conc="source.conc",
            ),
        )
    )
