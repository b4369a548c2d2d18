from __future__ import annotations

import pytest

from platequant.cli import main
from platequant.streaming.monitors import WellMonitor
from tests.builders import (
    ALL_BRANCH_WELLS,
    make_plate_export,
    make_plate,
    read_reports,
    values,
    write_files,
    write_rows,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_reports_processes_folder_with_given_options(tmp_path, capsys):
    export_dir = write_files(
        tmp_path / "in",
        {
            "run.xlsx": make_plate_export(make_plate(ALL_BRANCH_WELLS)),
            "empty.xlsx": b"",
        },
    )
    options = [
        "--is-factor",
        "1.5",
        "--run-time",
        "2025-02-03 04:05",
        "--version-label",
        "x",
    ]
    main(["reports", export_dir, str(tmp_path), *options])
    footer = read_reports(tmp_path / "reports")["run.csv"].decode().splitlines()[-4:-1]
    assert footer == [
        "x",
        "Date and Time:,2025-02-03 04:05:00",
        "%IS correction Parameter:1.5 ",
    ]
    assert "empty.xlsx" in capsys.readouterr().out


def test_analyze_writes_all_tables_and_reports(spark, tmp_path):
    write_rows(tmp_path / "readings.parquet", make_plate(ALL_BRANCH_WELLS), "readings")
    main(
        [
            "analyze",
            str(tmp_path),
            str(tmp_path / "out"),
            "--method",
            "uncorrected",
            "--pairing",
            "well",
        ]
    )
    expected_counts = {"wells": 17, "outliers": 4, "summary": 5, "provenance": 1}
    assert {
        name: spark.read.parquet(str(tmp_path / "out" / name)).count()
        for name in expected_counts
    } == expected_counts
    assert list(read_reports(tmp_path / "out/reports")) == ["p.csv"]


def test_query_runs_by_name(spark, tmp_path):
    write_rows(tmp_path / "readings.parquet", make_plate(ALL_BRANCH_WELLS), "readings")
    main(
        [
            "query",
            str(tmp_path),
            "plate_quality_scorecard",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert values(
        spark.read.parquet(str(tmp_path / "out")),
        "n_wells",
        "n_outliers",
        "n_lost_samples",
    ) == [(17, 4, 2)]


def test_follow_resumes_from_checkpoint(spark, tmp_path):
    for name in ("first", "second"):
        write_rows(
            tmp_path / f"readings.parquet/{name}.parquet",
            make_plate(ALL_BRANCH_WELLS, name),
            "readings",
        )
        main(["follow", str(tmp_path), str(tmp_path / "out"), "stream_channel_pairing"])
    wells = WellMonitor(spark, str(tmp_path / "out")).table
    assert (wells.read().count(), [layer.n_rows for layer in wells.layers()]) == (
        34,
        [17, 17],
    )


def test_unknown_query_exits_and_lists_valid_choices(capsys):
    with pytest.raises(SystemExit):
        main(["query", "tables", "read_table"])
    assert "patient_trends" in capsys.readouterr().err
