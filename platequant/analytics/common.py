"""Filters and lookups shared by the analytics modules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platequant.config import DEFAULT_ASSAY, AssayConfig
from platequant.functions.columns import alias_columns
from platequant.operators.channels import split_channels
from platequant.plans.keys import salted_lookup
from platequant.schemas import ROW_KEY

IS_USABLE = "status = 'OK' AND ref_sum > 0"

WELL_POSITIONS = tuple(
    f"{row}{column:02d}" for row in "ABCDEFGH" for column in range(1, 13)
)
IS_VALID_WELL = f"well IN {WELL_POSITIONS}"

INSTRUMENT_KEY = ("instrument_id",)
RUN_ORDER = ("run_at", "plate_id")

Z_95 = 1.96


def usable_results(summary: DataFrame) -> DataFrame:
    """Filter a corrected summary to reportable results, i.e. rows that have a control and reference signal."""
    return summary.where(IS_USABLE)


def filter_registered_specimens(df: DataFrame, specimens: DataFrame) -> DataFrame:
    """Keep rows whose sample is in ``specimens``. Salts the join by plate to spread skewed keys such as controls."""
    return salted_lookup(df, specimens.select("sample"), "sample", "plate_id")


def with_site(plates: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add each plate's ``site`` to the run log, defaulting to ``unknown`` for unlisted instruments."""
    sites = instruments.select("instrument_id", "site")
    return plates.join(sites, "instrument_id", "left").fillna({"site": "unknown"})


def get_target_readings(
    readings: DataFrame, sample: str, config: AssayConfig = DEFAULT_ASSAY
) -> DataFrame:
    """Return the plate, row and concentration of a sample's non-null target readings, from either export format."""
    _, targets = split_channels(readings, "either", config)
    return (
        targets.where(F.col("sample") == sample)
        .where("conc IS NOT NULL")
        .select(*ROW_KEY, "conc")
    )


def compute_plate_backgrounds(
    readings: DataFrame, config: AssayConfig = DEFAULT_ASSAY
) -> DataFrame:
    """Compute each plate's ``background``, the mean target signal in its control wells. Supports streaming input."""
    controls = get_target_readings(readings, config.control_name, config).distinct()
    return controls.groupBy("plate_id").agg(*alias_columns(background="avg(conc)"))


def join_run_log(df: DataFrame, plates: DataFrame) -> DataFrame:
    """Add each plate's instrument and run start time, dropping plates missing from the run log."""
    return df.join(plates.select("plate_id", "instrument_id", "run_at"), "plate_id")
