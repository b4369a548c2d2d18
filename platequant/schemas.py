"""Schemas for the laboratory tables and grouping keys for the analysis."""

PLATE_KEY = ("plate_id",)
SAMPLE_KEY = ("plate_id", "sample")
WELL_KEY = ("plate_id", "well")
ROW_KEY = ("plate_id", "row_no")

READING_VALUES = ("well", "sample", "target", "dye", "conc", "droplets")
READING_COLUMNS = (*ROW_KEY, *READING_VALUES)

SHEET_ROW_SCHEMA = (
    "plate_id string, row_no bigint, well string, sample string, target string, dye string, "
    "conc double, droplets bigint"
)

TABLE_SCHEMAS = {
    "readings": f"{SHEET_ROW_SCHEMA}, read_at timestamp_ntz",
    "workbooks": "path string, modified_at timestamp_ntz, content binary",
    "reading_changes": f"change_id bigint, changed_at timestamp_ntz, op string, {SHEET_ROW_SCHEMA}",
    "plates": "plate_id string, instrument_id bigint, run_at timestamp_ntz, lot string, technician string, note string",
    "specimens": "sample string, patient_id bigint, collected_at timestamp_ntz, material string",
    "well_reviews": "review_id bigint, plate_id string, well string, reviewed_at timestamp_ntz, verdict string",
    "instruments": "instrument_id bigint, site string, model string",
    "calibrators": "sample string, assigned_is double",
    "assay_settings": (
        "setting_id bigint, site string, valid_from timestamp_ntz, is_factor double, outlier_sds double, "
        "min_droplets bigint, control_name string"
    ),
}

CORRECTED_SUMMARY_SCHEMA = (
    "plate_id string, sample string, first_row bigint, n_kept bigint, target_sum double, corr_target double, "
    "ref_sum double, corr_pct_ratio double, corr_pct_is double, droplets_sum bigint, status string"
)

UNCORRECTED_SUMMARY_SCHEMA = (
    "plate_id string, sample string, sample_no bigint, target_copies bigint, ref_copies bigint, ratio double, "
    "pct_ratio double, droplets_sum bigint, status string"
)


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string, such as those above."""
    return [column.split()[0] for column in schema.split(",")]
