"""Storage for readings and their corrected summary, updated incrementally by plate.

Every operation is idempotent, so an interrupted operation can be recovered by rerunning it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platequant.analysis import analyze_corrected
from platequant.config import DEFAULT_ASSAY, AssayConfig
from platequant.functions.columns import alias_columns
from platequant.operators.changes import (
    EDIT_ORDER,
    invalid_changes,
    latest_versions,
    valid_changes,
)
from platequant.operators.channels import clean_readings
from platequant.plans.keys import KeySet
from platequant.plans.plates import count_rows, max_rows_per_task
from platequant.plans.workspace import checkpoint
from platequant.schemas import (
    CORRECTED_SUMMARY_SCHEMA,
    READING_COLUMNS,
    SAMPLE_KEY,
    SHEET_ROW_SCHEMA,
    TABLE_SCHEMAS,
)
from platequant.sources.keyed_table import KeyedTable

# Deleted rows are kept as timestamped tombstones, so that an older, late-arriving change cannot restore them.
_STORED_ROW_SCHEMA = f"{SHEET_ROW_SCHEMA}, origin string, changed_at timestamp_ntz, change_id bigint, is_deleted boolean"
# Row counts for a full plate. Used only to size the buckets of a write.
_READINGS_PER_PLATE, _READINGS_PER_SAMPLE = 192, 8


def get_plate_keys(df: DataFrame) -> KeySet:
    """Return the distinct plate IDs in the DataFrame."""
    return KeySet(checkpoint(df.select("plate_id").distinct()))


def _with_initial_change_metadata(readings: DataFrame, origin: str) -> DataFrame:
    metadata_columns = alias_columns(
        origin=F.lit(origin),
        changed_at="CAST(NULL AS timestamp_ntz)",
        change_id="CAST(NULL AS bigint)",
        is_deleted="false",
    )
    return readings.select(*READING_COLUMNS, *metadata_columns)


@dataclass(frozen=True)
class ReadingStore:
    """Manages the ``readings``, ``summary`` and ``quarantined_changes`` tables under ``folder``."""

    spark: SparkSession
    folder: str
    config: AssayConfig = DEFAULT_ASSAY

    @property
    def rows(self) -> KeyedTable:
        """The latest version of every sheet row, including tombstones."""
        return KeyedTable(self.spark, f"{self.folder}/readings", _STORED_ROW_SCHEMA)

    @property
    def summary(self) -> KeyedTable:
        """The corrected summary as of the last ``refresh_summary``."""
        return KeyedTable(
            self.spark, f"{self.folder}/summary", CORRECTED_SUMMARY_SCHEMA
        )

    @property
    def quarantine(self) -> KeyedTable:
        """The changes that were not applied because their ``op`` is unknown."""
        return KeyedTable(
            self.spark,
            f"{self.folder}/quarantined_changes",
            TABLE_SCHEMAS["reading_changes"],
            ["change_id"],
        )

    def readings(self, plates: KeySet | None = None) -> DataFrame:
        """Return the current readings with their ``origin`` and change metadata, optionally filtered by plate."""
        return self.rows.read(plates).where("NOT is_deleted").drop("is_deleted")

    def seed(self, readings: DataFrame, *, with_summary: bool = False) -> None:
        """Initialize the store. Existing readings and summary tables are left unchanged."""
        if not self.rows.exists():
            self.start_over(readings)
        if with_summary and not self.summary.exists():
            self.refresh_summary()

    def start_over(self, readings: DataFrame) -> None:
        """Overwrite all readings with the deduplicated input, discarding applied changes. The summary is not refreshed."""
        n_rows, max_plate_rows = count_rows(readings)
        rows = _with_initial_change_metadata(clean_readings(readings), "stored")
        if max_plate_rows <= max_rows_per_task(self.spark):
            self.rows.overwrite_distinct(rows, "row_no", n_rows)
        else:
            self.rows.overwrite(rows.distinct(), n_rows)

    def replace_plates(self, readings: DataFrame, origin: str) -> None:
        """Replace all stored rows for the plates in ``readings``. The input must already be deduplicated."""
        self.rows.replace(
            _with_initial_change_metadata(clean_readings(readings), origin)
        )

    def add_readings(self, readings: DataFrame) -> KeySet | None:
        """Merge readings that may duplicate stored ones. Return the affected plates, or ``None`` (all) for a new store."""
        if self.rows.exists():
            return self._merge(
                _with_initial_change_metadata(clean_readings(readings), "stored")
            )
        self.start_over(readings)
        return None

    def apply_changes(self, changes: DataFrame) -> KeySet:
        """Apply a batch of the change log and return the affected plates. Batches may arrive in any order."""
        self.quarantine.replace(invalid_changes(changes), about=0)
        metadata_columns = alias_columns(origin="'edit'", is_deleted="op = 'delete'")
        return self._merge(
            valid_changes(changes).select(
                *READING_COLUMNS, *EDIT_ORDER, *metadata_columns
            )
        )

    def refresh_summary(self, plates: KeySet | None = None) -> None:
        """Recompute the summary for the given plates, or for all if ``plates`` is ``None`` or no summary exists yet."""
        if plates is None or not self.summary.exists():
            estimated_rows = self.rows.n_stored() // _READINGS_PER_SAMPLE
            self.summary.overwrite(
                analyze_corrected(self.readings(), self.config).summary, estimated_rows
            )
        elif not plates.is_empty:
            estimated_rows = plates.n_keys * _READINGS_PER_PLATE // _READINGS_PER_SAMPLE
            self.summary.replace(
                analyze_corrected(self.readings(plates), self.config).summary,
                plates.frame,
                estimated_rows,
            )

    def amend(self, changes: DataFrame) -> DataFrame:
        """Apply changes, refresh the affected plates, and return all their old and new results for reissue."""
        previous_summary = self.summary.read()
        affected_plates = self.apply_changes(changes)
        self.refresh_summary(affected_plates)
        old = affected_plates.keep(previous_summary).selectExpr(
            *SAMPLE_KEY, "status AS old_status", "corr_pct_is AS old_pct_is"
        )
        new = self.summary.read(affected_plates).selectExpr(
            *SAMPLE_KEY, "status AS new_status", "corr_pct_is AS new_pct_is"
        )
        action_expr = """CASE WHEN old_status IS NULL THEN 'ADDED'
                         WHEN new_status IS NULL THEN 'REMOVED'
                         ELSE 'RECOMPUTED' END"""
        return old.join(new, list(SAMPLE_KEY), "full").select(
            *SAMPLE_KEY,
            *alias_columns(action=action_expr),
            "old_status",
            "old_pct_is",
            "new_status",
            "new_pct_is",
        )

    def compact(self) -> None:
        """Compact the readings and summary tables. Optional, but it allows all older layers to be archived."""
        for table in (self.rows, self.summary):
            if table.exists():
                table.compact()

    def _merge(self, updates: DataFrame) -> KeySet:
        affected_plates = get_plate_keys(updates)
        if not affected_plates.is_empty:
            merged = latest_versions(
                self.rows.read(affected_plates).unionByName(updates)
            )
            self.rows.replace(
                merged, about=affected_plates.n_keys * _READINGS_PER_PLATE
            )
        return affected_plates
