"""End-to-end release job: derive each registered specimen's state from archived readings, changes and new exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platequant.analytics.common import usable_results
from platequant.analytics.site_settings import summarize_with_site_settings
from platequant.analytics.specimens import classify_response_level, with_run_time
from platequant.config import DEFAULT_ASSAY, AssayConfig
from platequant.functions.columns import alias_columns
from platequant.jobs.plate_screening import compute_plate_findings
from platequant.jobs.reading_store import ReadingStore
from platequant.jobs.workbook_intake import load_workbooks
from platequant.operators.channels import channel_column
from platequant.plans.keys import KeySet
from platequant.plans.workspace import cached, checkpoint
from platequant.schemas import READING_COLUMNS, SAMPLE_KEY
from platequant.sources.keyed_table import KeyedTable
from platequant.sources.tables import read_table, read_tables
from platequant.sources.workbooks import decode_workbooks

_STATE = """CASE WHEN n_usable > 0 THEN 'RELEASED' WHEN n_held > 0 THEN 'HELD'
                 WHEN n_attempts > 0 THEN 'RERUN' ELSE 'NOT_RUN' END"""


def release_results(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    config: AssayConfig = DEFAULT_ASSAY,
) -> DataFrame:
    """Rebuild the store in ``store_dir`` from the source tables, then write and return its ``specimen_states``.

    Changes are applied first, and then the workbooks replace whole plates. Plates whose channels cannot be paired
    are quarantined in ``held_readings``. The rest are analysed with their site's settings into ``site_summary``.
    The job is idempotent and depends only on the current source tables: a rerun into the same folder picks up new
    readings, and produces the same result if the tables have not changed.
    """
    store = ReadingStore(spark, store_dir, config)
    store.start_over(read_table(spark, data_dir, "readings"))
    store.apply_changes(read_table(spark, data_dir, "reading_changes"))
    load_workbooks(
        store, decode_workbooks(read_table(spark, data_dir, "workbooks"), config.sheet)
    )

    def materialize(name: str, df: DataFrame, key: str = "plate_id") -> DataFrame:
        table = KeyedTable(
            spark, f"{store_dir}/{name}", ", ".join(map(" ".join, df.dtypes)), [key]
        )
        table.overwrite(df)
        return table.read()

    plates, *site_tables = read_tables(
        spark, data_dir, "plates", "instruments", "assay_settings"
    )
    readings = (
        store.readings()
        .select(*READING_COLUMNS)
        .withColumn("dye", channel_column("either"))
    )
    with cached(readings):
        findings = compute_plate_findings(readings, readings, config)
        rejected_plates = KeySet(
            checkpoint(findings.where("status = 'REJECT'").select("plate_id"))
        )
        held_readings = materialize("held_readings", rejected_plates.keep(readings))
        valid_readings = rejected_plates.drop(readings)
        summary = materialize(
            "site_summary",
            summarize_with_site_settings(valid_readings, plates, *site_tables, config),
        )
        attempts = _get_run_attempts(held_readings, config, is_held=True).unionByName(
            _get_run_attempts(valid_readings, config, is_held=False)
        )
        states = compute_specimen_states(
            read_table(spark, data_dir, "specimens"), attempts, summary, plates
        )
        return materialize("specimen_states", states, "sample")


def compute_specimen_states(
    specimens: DataFrame, attempts: DataFrame, summary: DataFrame, plates: DataFrame
) -> DataFrame:
    """Classify each specimen as RELEASED (with its latest usable result), HELD, RERUN or NOT_RUN."""
    # Aggregate to one row per sample before the joins to avoid skew from the controls, which are on every plate.
    attempt_counts = attempts.groupBy("sample").agg(
        *alias_columns(n_attempts="count(*)", n_held="count_if(is_held)")
    )
    latest_results = (
        with_run_time(usable_results(summary), plates)
        .groupBy("sample")
        .agg(
            *alias_columns(
                n_usable="count(*)",
                latest="max(struct(run_at, plate_id, setting_id, corr_pct_is))",
            )
        )
    )
    count_columns = ["n_attempts", "n_held", "n_usable"]
    response_level = F.when(
        F.col("n_usable") > 0, classify_response_level("latest.corr_pct_is")
    )
    return (
        specimens.join(attempt_counts, "sample", "left")
        .join(latest_results, "sample", "left")
        .fillna(0, count_columns)
        .select(
            "sample",
            "patient_id",
            *alias_columns(state=_STATE),
            *count_columns,
            "latest.plate_id",
            "latest.setting_id",
            *alias_columns(pct_is="latest.corr_pct_is", response_level=response_level),
        )
    )


def _get_run_attempts(
    readings: DataFrame, config: AssayConfig, is_held: bool
) -> DataFrame:
    attempts = (
        readings.where(F.col("dye") == config.reference_channel)
        .select(*SAMPLE_KEY)
        .distinct()
    )
    return attempts.withColumn("is_held", F.lit(is_held))
