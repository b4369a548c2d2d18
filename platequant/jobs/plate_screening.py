"""Quarantine plates with data quality issues that would silently corrupt channel pairing or correction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platequant.config import DEFAULT_ASSAY, AssayConfig
from platequant.functions.columns import alias_columns
from platequant.functions.ratios import finite
from platequant.operators.channels import channel_column
from platequant.plans.keys import KeySet
from platequant.plans.plates import distinct_rows
from platequant.plans.workspace import cached
from platequant.schemas import WELL_KEY
from platequant.sources.tables import write_table

_STATUS_EXPR = """CASE WHEN n_hex = 0 OR n_hex != n_fam OR n_unpaired > 0 THEN 'REJECT'
                  WHEN NOT has_control OR n_other + n_unnamed + n_bad_conc > 0 THEN 'WARN'
                  ELSE 'OK' END"""


def compute_plate_findings(
    deduplicated: DataFrame, raw_readings: DataFrame, config: AssayConfig
) -> DataFrame:
    """Compute data quality metrics and a status for each plate from its deduplicated and raw readings."""
    channel = channel_column("either")
    derived_columns = {
        "is_fam": channel.eqNullSafe(config.target_channel),
        "is_hex": channel.eqNullSafe(config.reference_channel),
        "is_control": F.col("sample").eqNullSafe(config.control_name),
        "conc": finite("conc"),
    }
    count_exprs = {
        "n_rows": "count(*)",
        "n_fam": "count_if(is_fam)",
        "n_hex": "count_if(is_hex)",
        "n_other": "count_if(NOT (is_fam OR is_hex))",
        "n_unnamed": "count_if((is_fam OR is_hex) AND (well IS NULL OR sample IS NULL))",
        "n_bad_conc": "count_if((is_fam OR is_hex) AND (conc IS NULL OR conc < 0))",
    }
    wells = (
        deduplicated.withColumns(derived_columns)
        .groupBy(*WELL_KEY)
        .agg(*alias_columns(**count_exprs, has_control="any(is_hex AND is_control)"))
    )
    plates = wells.groupBy("plate_id").agg(
        *alias_columns(
            **{name: f"sum({name})" for name in count_exprs},
            n_unpaired="count_if(well IS NOT NULL AND n_fam + n_hex > 0 AND (n_fam != 1 OR n_hex != 1))",
            has_control="any(has_control)",
        )
    )
    return plates.join(raw_readings.groupBy("plate_id").count(), "plate_id").select(
        "plate_id",
        "n_rows",
        *alias_columns(n_repeats="count - n_rows"),
        *plates.columns[2:],
        *alias_columns(status=_STATUS_EXPR),
    )


def screen_plates(
    readings: DataFrame, folder: str, config: AssayConfig = DEFAULT_ASSAY
) -> DataFrame:
    """Write and return per-plate ``findings``, and split the deduplicated readings into ``clean`` and ``quarantine``.

    A plate is rejected if its channels cannot be paired one-to-one. A missing control, unexpected channels,
    missing names and invalid concentrations only produce a warning.
    """
    deduplicated = distinct_rows(readings)
    with cached(deduplicated):
        findings = write_table(
            compute_plate_findings(deduplicated, readings, config), f"{folder}/findings"
        )
        rejected_plates = KeySet(findings.where("status = 'REJECT'").select("plate_id"))
        write_table(rejected_plates.keep(deduplicated), f"{folder}/quarantine")
        write_table(rejected_plates.drop(deduplicated), f"{folder}/clean")
    return findings
