from __future__ import annotations

import io
import os
import re
import tracemalloc
import zipfile
from datetime import datetime
from random import Random

import pyarrow as pa
import pytest

from platequant import read_workbooks
from platequant.jobs.workbook_intake import scan_folder, validate_workbooks
from platequant.schemas import READING_COLUMNS
from platequant.sources.files import list_files, read_files, walk
from platequant.sources.workbooks import (
    FILE_EXTENSION,
    HEADERS,
    PART_ROWS,
    decode_workbooks,
    workbook_readings,
    workbook_status,
)
from platequant.sources.xlsx import MissingSheet, SheetColumns, UnreadableWorkbook
from tests.builders import (
    CONTROL_WELLS,
    ALL_BRANCH_WELLS,
    RawCell,
    index_by,
    make_plate_export,
    frame,
    make_plate,
    values,
    make_workbook,
    write_files,
)

HEADER_ROW = list(HEADERS.values())
VALID_WORKBOOK = make_plate_export(make_plate(CONTROL_WELLS))

# Synthetic test files that are intentionally invalid.
INVALID_WORKBOOKS = {
    "empty.xlsx": b"",
    "cut short.xlsx": VALID_WORKBOOK[: len(VALID_WORKBOOK) // 2],
    "altered.xlsx": VALID_WORKBOOK.replace(b"Negative", b"Negatiff"),
    "sub/~$lock.xlsx": b"\x05owner" + b" " * 100,
    "other sheet.xlsx": make_workbook({"sheet": {1: HEADER_ROW}}),
    "greek mu.xlsx": make_workbook(
        {"Sheet": {1: ["Sample", "Target", "Conc(copies/μL)", "Accepted Droplets"]}}
    ),
    "late header.xlsx": make_workbook({"Sheet": {2: HEADER_ROW}}),
    "notes.txt": b"not a workbook",
    "upper.XLSX": VALID_WORKBOOK,
}


def _read_columns(content, sheet, headers):
    columns = SheetColumns(content, sheet, headers)
    rows = list(columns)
    return columns.found, rows


def _round_trip_cell(value, shared=True):
    _, rows = _read_columns(
        make_workbook({"S": {1: ["x"], 2: [value]}}, shared), "S", ["x"]
    )
    return rows[0][1] if rows else None


@pytest.mark.parametrize("shared", [True, False])
@pytest.mark.parametrize(
    "text", [" padded ", "two\nlines", "cr\r", '<a & "b">', "007", "検体 🧪", " "]
)
def test_text_round_trips_unchanged(text, shared):
    assert _round_trip_cell(text, shared) == text


@pytest.mark.parametrize(
    ("stored", "text"),
    [
        (1000000154, "1000000154"),
        (12.0, "12"),
        (RawCell("n", "<v>1.2E3</v>"), "1200"),
        (12.5, "12.5"),
        ("", None),
        (RawCell("n", ""), None),
        (RawCell("b", "<v>1</v>"), "TRUE"),
        (RawCell("str", "<f>A1</f><v>formula</v>"), "formula"),
        (
            RawCell(
                "inlineStr",
                "<is><r><rPr><b/></rPr><t>N</t></r><r><t>TC</t></r><rPh><t>x</t></rPh></is>",
            ),
            "NTC",
        ),
        ("a_x000D_b_x005F_x000D_", "a\rb_x000D_"),
    ],
)
def test_converts_each_cell_type_to_text(stored, text):
    assert _round_trip_cell(stored) == text


def test_rows_and_cells_without_references_are_numbered_sequentially():
    with_references = make_workbook(
        {"S": {1: ["x"] * 27 + ["wanted"], 2: list(range(28)), 3: list(range(1, 29))}}
    )
    content = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(with_references)) as source, zipfile.ZipFile(
        content, "w"
    ) as stripped:
        for name in source.namelist():
            stripped.writestr(name, re.sub(rb' r="[^"]*"', b"", source.read(name)))
    assert _read_columns(content.getvalue(), "S", ["wanted"]) == (
        {"wanted"},
        [(2, "27"), (3, "28")],
    )


def test_corrupted_file_reads_unchanged_or_raises_unreadable_workbook():
    rng = Random(0)
    for _ in range(1500):
        # Intentionally corrupt one random byte of the synthetic workbook.
        corrupted = bytearray(VALID_WORKBOOK)
        corrupted[rng.randrange(len(VALID_WORKBOOK))] = rng.randrange(256)
        try:
            assert _read_columns(
                bytes(corrupted), "Sheet", HEADER_ROW
            ) == _read_columns(VALID_WORKBOOK, "Sheet", HEADER_ROW)
        except UnreadableWorkbook:
            pass
    with pytest.raises(MissingSheet):
        _read_columns(VALID_WORKBOOK, "Sheet ", HEADER_ROW)


def test_plates_round_trip_through_export_folder(spark, tmp_path):
    legacy_columns = [name for name in HEADERS if name != "dye"]
    plates = {
        name: make_plate(ALL_BRANCH_WELLS, name)
        for name in ["a b/v1.2 [x]", "_rerun/.hidden", "x.xlsx/50%: é", "old"]
    }
    plates["old"] = [row._replace(dye=None) for row in plates["old"]]
    files = {
        f"{name}.xlsx": (
            make_plate_export(rows, legacy_columns, shared=False)
            if name == "old"
            else make_plate_export(rows, list(HEADERS)[::-1])
        )
        for name, rows in plates.items()
    }
    readings_df = read_workbooks(spark, write_files(tmp_path / "in [1]", files))
    assert values(readings_df, *READING_COLUMNS) == sorted(
        row[:-1] for rows in plates.values() for row in rows
    )


def test_resolves_sheets_and_columns_by_name_and_preserves_row_numbers(spark, tmp_path):
    sheet = {
        1: [
            "Note",
            "Accepted Droplets",
            "Sample",
            "Well",
            "Sample",
            "Conc(copies/µL)",
            "Target",
        ],
        2: ["x", "15000.0", 17, "A01", "second", " 2.5 ", "FAM"],
        3: ["only a note"],
        5: [None, 12.5, None, "A02", None, "No Call"],
        9: [None, None, None, None, None, RawCell("e", "<v>#DIV/0!</v>")],
    }
    folder = write_files(
        tmp_path,
        {
            "p.xlsx": make_workbook(
                {"Sheet": {1: HEADER_ROW, 2: ["decoy"]}, "Run": sheet}
            )
        },
    )
    assert values(read_workbooks(spark, folder, sheet="Run"), *READING_COLUMNS) == [
        ("p", 2, "A01", "17", "FAM", None, 2.5, 15000),
        ("p", 5, "A02", None, None, None, None, None),
        ("p", 9, None, None, None, None, None, None),
    ]


def test_sheet_reader_peak_memory_does_not_scale_with_row_count():
    def measure_peak_bytes(n_rows):
        content = make_workbook(
            {"S": {1: ["x"]} | {row_no: [row_no] for row_no in range(2, n_rows + 2)}}
        )
        tracemalloc.start()
        assert sum(1 for _ in SheetColumns(content, "S", ["x"])) == n_rows
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return peak

    assert measure_peak_bytes(60_000) < 1.3 * measure_peak_bytes(30_000)


def test_large_sheet_is_decoded_in_chunks_unless_last_row_is_corrupt(spark):
    n_rows = 2 * PART_ROWS + 7
    sheet = {1: HEADER_ROW} | {
        row_no: ["A01", "s", None, row_no] for row_no in range(2, n_rows + 2)
    }
    # The second file intentionally ends with an out-of-range row number.
    files = {
        "long.xlsx": make_workbook({"Sheet": sheet}),
        "torn.xlsx": make_workbook({"Sheet": sheet | {2**63: ["A01"]}}),
    }
    decoded_df = decode_workbooks(
        frame(
            spark,
            [(path, None, content) for path, content in files.items()],
            "workbooks",
        )
    )
    assert values(decoded_df.selectExpr("size(rows) AS n").dropna(), "n") == [
        (7,),
        (PART_ROWS,),
        (PART_ROWS,),
    ]
    assert values(workbook_status(decoded_df), "status", "n_rows") == [
        ("OK", n_rows),
        ("UNREADABLE", None),
    ]
    expected = [("long", row_no, row_no) for row_no in range(2, n_rows + 2)]
    assert (
        values(workbook_readings(decoded_df), "plate_id", "row_no", "conc") == expected
    )


def test_validation_reports_status_and_quarantines_invalid_workbooks(spark, tmp_path):
    files = {
        **INVALID_WORKBOOKS,
        "good.xlsx": VALID_WORKBOOK,
        "no rows.xlsx": make_workbook({"Sheet": {1: HEADER_ROW[:-1]}}),
    }
    rows = [(path, datetime(2024, 1, 1), content) for path, content in files.items()]
    status_by_path = index_by(
        validate_workbooks(frame(spark, rows, "workbooks"), str(tmp_path)), "path"
    )
    assert {path: row[1:] for path, row in status_by_path.items()} == {
        "good.xlsx": ("OK", None, True, 4),
        "no rows.xlsx": ("OK", None, False, 0),
        "empty.xlsx": ("UNREADABLE", None, None, None),
        "cut short.xlsx": ("UNREADABLE", None, None, None),
        "altered.xlsx": ("UNREADABLE", None, None, None),
        "sub/~$lock.xlsx": ("UNREADABLE", None, None, None),
        "other sheet.xlsx": ("NO_SHEET", None, None, None),
        "greek mu.xlsx": ("MISSING_HEADER", "Well|Conc(copies/µL)", None, None),
        "late header.xlsx": ("MISSING_HEADER", "|".join(HEADER_ROW[:-1]), None, None),
        "notes.txt": ("IGNORED", None, None, None),
        "upper.XLSX": ("IGNORED", None, None, None),
    }
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).where(
        "reason != ''"
    )
    expected_quarantined = {
        path: content
        for path, content in INVALID_WORKBOOKS.items()
        if path.endswith(".xlsx")
    }
    assert dict(values(quarantine_df, "path", "content")) == expected_quarantined


def test_scan_records_every_skipped_file_as_rejected(spark, tmp_path):
    readings_df = scan_folder(
        spark,
        write_files(
            tmp_path / "in", {**INVALID_WORKBOOKS, "good.xlsx": VALID_WORKBOOK}
        ),
        str(tmp_path / "out"),
    )
    assert values(readings_df, "plate_id") == [("good",)] * 4
    assert set(
        index_by(spark.read.parquet(str(tmp_path / "out/rejected")), "path")
    ) == set(INVALID_WORKBOOKS)


def test_missing_folder_raises_and_empty_folder_returns_no_rows(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="typo"):
        read_workbooks(spark, str(tmp_path / "typo"))
    assert read_workbooks(spark, str(tmp_path)).isEmpty()


def test_lists_nested_folders_in_multiple_passes_and_reads_modification_times(
    cramped, tmp_path
):
    files = {
        f"{a}/{b}/{c}/f": f"{a}{b}{c}".encode()
        for a in "12"
        for b in "123"
        for c in "12"
    } | {"top": b""}
    folder = write_files(tmp_path, files)
    os.utime(tmp_path / "top", ns=(0, 86_400_000_001_000))
    rows_by_path = index_by(
        read_files(list_files(cramped, folder, entries_per_task=4), folder), "path"
    )
    assert {path: row.content for path, row in rows_by_path.items()} == files
    assert rows_by_path["top"].modified_at == datetime(1970, 1, 2, microsecond=1)


def test_large_flat_folder_is_listed_in_bounded_batches(tmp_path):
    write_files(tmp_path, {f"{i}.xlsx": b"" for i in range(2500)})
    batches = list(walk(f"file:{tmp_path}", 1000, [pa.record_batch({"path": [""]})]))
    assert [len(batch) for batch in batches] == [1000, 1000, 500]
    assert len(pa.Table.from_batches(batches)["path"].unique()) == 2500


def test_non_workbook_files_are_not_opened_and_can_be_deleted_after_listing(
    spark, tmp_path
):
    folder = write_files(
        tmp_path, {"good.xlsx": VALID_WORKBOOK, "droplets.raw": b"raw data"}
    )
    listing_df = frame(
        spark, [("good.xlsx",), ("droplets.raw",), ("upload.tmp",)], "path string"
    )
    files_df = read_files(listing_df, folder, FILE_EXTENSION)
    assert dict(values(files_df, "path", "content")) == {
        "good.xlsx": VALID_WORKBOOK,
        "droplets.raw": None,
        "upload.tmp": None,
    }
    assert [
        status for _, status in values(decode_workbooks(files_df), "path", "status")
    ] == ["IGNORED", "OK", "IGNORED"]
