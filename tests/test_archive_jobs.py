from __future__ import annotations

from datetime import datetime

import pytest

from platequant import analyze_corrected
from platequant.jobs.backfill import backfill
from platequant.jobs.plate_screening import screen_plates
from platequant.jobs.reading_store import ReadingStore
from platequant.jobs.workbook_intake import load_folder
from platequant.queries.sql import load_sql
from platequant.schemas import READING_COLUMNS
from tests.builders import (
    CONTROL_WELLS,
    ALL_BRANCH_WELLS,
    make_plate_export,
    frame,
    make_plate,
    values,
    write_files,
)
from tests.comparison import assert_same_rows, run_sql
from tests.odd_tables import make_edge_case_tables, write_edge_case_tables


@pytest.fixture
def store(spark, tmp_path):
    return ReadingStore(spark, str(tmp_path / "store"))


def test_store_handles_out_of_order_change_batches_and_replays(spark, store, tmp_path):
    tables = make_edge_case_tables()
    expected = run_sql(
        load_sql("merged_readings"), write_edge_case_tables(tmp_path / "tables")
    )
    changes_desc = sorted(
        tables["reading_changes"],
        key=lambda change: (change[1], change[0]),
        reverse=True,
    )
    store.seed(frame(spark, tables["readings"]))
    for batch in (changes_desc[:120], changes_desc[60:]):
        store.apply_changes(frame(spark, batch, "reading_changes"))
    store.seed(frame(spark, tables["readings"]))

    assert_same_rows(store.readings().select(*READING_COLUMNS, "change_id"), expected)
    invalid_ids = {
        (change[0],) for change in changes_desc if change[2] not in ("upsert", "delete")
    }
    assert values(store.quarantine.read(), "change_id") == sorted(invalid_ids)


def test_amend_rewrites_only_affected_plates_and_lists_their_results(spark, store):
    rows = make_plate([*CONTROL_WELLS, ("P1", 10, 1000), ("P1", 20, 1000)], "edited")
    store.seed(frame(spark, rows + make_plate(CONTROL_WELLS, "untouched")))
    store.refresh_summary()
    renames = [
        (row.row_no, datetime(2024, 1, 1), "upsert", *row._replace(sample="P2")[:-1])
        for row in rows[4:]
    ]
    changes_df = frame(spark, renames, "reading_changes")

    actions = values(store.amend(changes_df), "plate_id", "sample", "action")
    assert actions == [
        ("edited", "Negative", "RECOMPUTED"),
        ("edited", "P1", "REMOVED"),
        ("edited", "P2", "ADDED"),
    ]
    store.amend(changes_df)
    assert_same_rows(store.summary.read(), analyze_corrected(store.readings()).summary)
    rewritten_paths = [
        f"{store.summary.path}/layers/{layer.name}/*"
        for layer in store.summary.layers()[1:]
    ]
    assert set(values(spark.read.parquet(*rewritten_paths), "plate_id")) == {
        ("edited",)
    }


def test_load_folder_replaces_whole_plates_and_keeps_summary_in_sync(
    spark, store, tmp_path
):
    store.seed(
        frame(
            spark,
            make_plate(ALL_BRANCH_WELLS, "again")
            + make_plate(CONTROL_WELLS, "empty") * 2
            + make_plate(CONTROL_WELLS, "broken"),
        )
    )
    store.refresh_summary()
    valid_export = make_plate_export(make_plate(CONTROL_WELLS))
    files = {
        "again.xlsx": valid_export,
        "new.xlsx": valid_export,
        "empty.xlsx": make_plate_export([]),
        "broken.xlsx": b"",
    }
    folder = write_files(tmp_path / "in", files)
    for _ in range(2):
        assert values(load_folder(store, folder), "path") == [("broken.xlsx",)]
    assert values(
        store.readings().groupBy("plate_id", "origin").count(),
        "plate_id",
        "origin",
        "count",
    ) == [
        ("again", "workbook", 4),
        ("broken", "stored", 4),
        ("empty", "stored", 4),
        ("new", "workbook", 4),
    ]
    assert_same_rows(store.summary.read(), analyze_corrected(store.readings()).summary)


def test_screening_deduplicates_and_routes_readings_to_clean_or_quarantine(
    spark, tmp_path
):
    rows = (
        make_plate(CONTROL_WELLS, "good") * 2
        + make_plate(CONTROL_WELLS, "short")[1:]
        + make_plate([("P1", -1, 10)], "doubtful")
    )
    findings_df = screen_plates(frame(spark, rows), str(tmp_path))
    assert values(findings_df, "plate_id", "status", "n_repeats") == [
        ("doubtful", "WARN", 0),
        ("good", "OK", 4),
        ("short", "REJECT", 0),
    ]
    assert (
        values(spark.read.parquet(str(tmp_path / "clean")), "plate_id")
        == [("doubtful",)] * 2 + [("good",)] * 4
    )
    assert (
        values(spark.read.parquet(str(tmp_path / "quarantine")), "plate_id")
        == [("short",)] * 3
    )


def test_backfill_overwrites_only_requested_months(spark, tmp_path):
    def run_backfill(months, wells, **month_by_plate):
        rows = (
            make_plate(wells, "jan")
            + make_plate(wells, "late")
            + [row._replace(dye=None) for row in make_plate(wells, "feb")]
        )
        plate_rows = [
            (name, 1, datetime(2024, month, 1), None, None, None)
            for name, month in month_by_plate.items()
        ]
        results_df = backfill(
            frame(spark, rows),
            frame(spark, plate_rows, "plates"),
            str(tmp_path),
            months,
        )
        return values(results_df, "plate_id", "run_month", "export_form", "n_kept")

    assert run_backfill(None, CONTROL_WELLS, jan=1, feb=2) == [
        ("feb", "2024-02", "old", 2),
        ("jan", "2024-01", "current", 2),
        ("late", "unknown", "current", 2),
    ]
    assert run_backfill(("2024-01", "2024-01"), CONTROL_WELLS * 2, jan=1, feb=2) == [
        ("feb", "2024-02", "old", 2),
        ("jan", "2024-01", "current", 4),
        ("late", "unknown", "current", 2),
    ]
    assert run_backfill(
        ("2024-02", "unknown"), CONTROL_WELLS * 3, jan=1, feb=2, late=3
    ) == [
        ("feb", "2024-02", "old", 6),
        ("jan", "2024-01", "current", 4),
        ("late", "2024-03", "current", 6),
    ]
    assert len(list(tmp_path.glob("layers/*/*/run_month=2024-01"))) == 2
