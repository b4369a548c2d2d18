"""Backfill a results table, partitioned by month, from archived exports in both legacy and current formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platequant.analysis import analyze_corrected
from platequant.config import DEFAULT_ASSAY, AssayConfig
from platequant.functions.columns import alias_columns
from platequant.functions.labels import month_label
from platequant.plans.keys import KeySet
from platequant.plans.workspace import checkpoint
from platequant.sources.keyed_table import KeyedTable

UNKNOWN_MONTH = "unknown"

_RESULT_SCHEMA = (
    "plate_id string, sample string, run_month string, export_form string, n_kept bigint, corr_target double, "
    "ref_sum double, corr_pct_is double, status string"
)


def monthly_results(spark: SparkSession, path: str) -> KeyedTable:
    """Return the ``backfill`` output table, which is partitioned by month and overwritten per partition."""
    return KeyedTable(
        spark, path, _RESULT_SCHEMA, keys=["run_month"], partition_by=["run_month"]
    )


def backfill(
    readings: DataFrame,
    plates: DataFrame,
    path: str,
    months: tuple[str, str] | None = None,
    config: AssayConfig = DEFAULT_ASSAY,
) -> DataFrame:
    """Recompute the given months with the corrected method, overwrite their partitions, and return the table.

    ``months`` is an inclusive range such as ``("2024-01", "2024-06")``; by default all months are processed.
    Plates missing from the run log are assigned the month ``unknown``, which sorts after all others.
    """
    table = monthly_results(readings.sparkSession, path)
    plate_months = plates.select(
        "plate_id", *alias_columns(run_month=month_label("run_at"))
    )
    if months is None:
        table.overwrite(_compute_results(readings, plate_months, config))
        return table.read()

    start_month, end_month = months
    in_range = F.col("run_month").between(start_month, end_month)
    if start_month <= UNKNOWN_MONTH <= end_month:
        selected = KeySet(plate_months.where(~in_range).select("plate_id")).drop(
            readings
        )
    else:
        selected = KeySet(plate_months.where(in_range).select("plate_id")).keep(
            readings
        )
    table.replace(
        _compute_results(selected, plate_months, config),
        keys=table.read().where(in_range).select("run_month").distinct(),
    )
    return table.read()


def _compute_results(
    readings: DataFrame, plate_months: DataFrame, config: AssayConfig
) -> DataFrame:
    export_formats = readings.groupBy("plate_id").agg(
        *alias_columns(export_form="IF(count(dye) = 0, 'old', 'current')")
    )
    plates = checkpoint(
        export_formats.join(plate_months, "plate_id", "left").fillna(
            {"run_month": UNKNOWN_MONTH}
        )
    )
    results = analyze_corrected(readings, config, by="either").summary.join(
        plates, "plate_id"
    )
    # Unlike repartition, rebalance coalesces small partitions into few files and still splits skewed ones.
    return results.hint("rebalance", "run_month")
