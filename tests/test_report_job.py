from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from platequant import RunStamp
from platequant.jobs.workbook_reports import WITHDRAWAL_NOTICE, ReportJob
from platequant.sources.keyed_table import KeyedTable
from platequant.sources.workbooks import PART_ROWS
from platequant.streaming.workbook_watch import results_table, watch_folder
from tests.builders import (
    CONTROL_WELLS,
    ALL_BRANCH_WELLS,
    make_plate_export,
    frame,
    make_plate,
    read_reports,
    values,
    write_files,
)

FILES = {
    "2023/full.xlsx": make_plate_export(make_plate(ALL_BRANCH_WELLS)),
    "2024/small é%20[1].xlsx": make_plate_export(make_plate(CONTROL_WELLS)),
    "2024/_rerun.xlsx": make_plate_export(make_plate(CONTROL_WELLS)),
    "old form.xlsx": make_plate_export(
        make_plate(CONTROL_WELLS), ["well", "sample", "target", "conc", "droplets"]
    ),
    "no wells.xlsx": make_plate_export([]),
    "zero bytes.xlsx": b"",
    "notes.txt": b"made up for the test",
}
EXPECTED_OUTCOMES = [
    ("2023/full.xlsx", "REPORTED", 17, 4, 5),
    ("2024/_rerun.xlsx", "REPORTED", 2, 0, 1),
    ("2024/small é%20[1].xlsx", "REPORTED", 2, 0, 1),
    ("no wells.xlsx", "EMPTY", 0, 0, 0),
    ("notes.txt", "IGNORED", 0, 0, 0),
    ("old form.xlsx", "REJECTED", 0, 0, 0),
    ("zero bytes.xlsx", "REJECTED", 0, 0, 0),
]


def _make_job(spark, folder, files=FILES):
    stamp = RunStamp(run_time=datetime(2026, 1, 1))
    return ReportJob(
        spark, write_files(folder / "in", files), str(folder / "out"), stamp=stamp
    )


def _read_outcomes(job):
    return values(
        job.progress.read(), "path", "outcome", "n_wells", "n_outliers", "n_samples"
    )


@pytest.fixture(scope="module")
def unbroken(spark, tmp_path_factory):
    job = _make_job(spark, tmp_path_factory.mktemp("unbroken"))
    assert job.run() == len(FILES)
    return job


def test_records_outcome_for_every_file(unbroken):
    assert _read_outcomes(unbroken) == EXPECTED_OUTCOMES
    assert len(read_reports(unbroken.reports_folder)) == 3
    reasons = dict(values(unbroken.rejected(), "path", "reason"))
    assert list(reasons) == ["notes.txt", "old form.xlsx", "zero bytes.xlsx"]
    assert "DyeName(s)" in reasons["old form.xlsx"]


def test_uncorrected_method_does_not_require_dye_column(spark, tmp_path):
    job = replace(
        _make_job(spark, tmp_path, {"old form.xlsx": FILES["old form.xlsx"]}),
        method="uncorrected",
    )
    job.run()
    assert read_reports(job.reports_folder)["old form.csv"].endswith(
        b"v3.1,2026-01-01 00:00:00\n"
    )


def test_resume_processes_remaining_files_without_rewriting_reports(
    spark, tmp_path, unbroken
):
    job = _make_job(spark, tmp_path)
    os.utime(tmp_path / "in/2023/full.xlsx", (0, 0))
    assert job.resume(modified_before=datetime(2000, 1, 1)) == 1
    first_report = Path(job.reports_folder, "2023/full.csv")
    old_stat = first_report.stat()

    assert replace(job, files_per_wave=3).resume() == len(FILES) - 1
    assert job.resume() == 0
    assert (first_report.stat().st_ino, first_report.stat().st_mtime_ns) == (
        old_stat.st_ino,
        old_stat.st_mtime_ns,
    )
    assert [run_no for _, run_no in values(job.progress.read(), "path", "run_no")] == [
        1,
        2,
        2,
        2,
        2,
        2,
        2,
    ]
    assert _read_outcomes(job) == EXPECTED_OUTCOMES
    assert read_reports(job.reports_folder) == read_reports(unbroken.reports_folder)


def test_job_writes_resumes_and_withdraws_on_remote_filesystem(
    remote, tmp_path, unbroken
):
    session, root = remote
    job = replace(
        _make_job(session, tmp_path),
        input_folder=f"{root}/in",
        output_folder=f"{root}/out",
    )
    assert (job.resume(), job.resume()) == (len(FILES), 0)
    assert _read_outcomes(job) == EXPECTED_OUTCOMES
    expected = read_reports(unbroken.reports_folder)
    assert read_reports(tmp_path / "out/reports") == expected

    write_files(tmp_path / "in", {"2023/full.xlsx": b""})
    job.run()
    assert read_reports(tmp_path / "out/reports") == expected | {
        "2023/full.csv": WITHDRAWAL_NOTICE
    }
    active_reports = set(values(job.report_records(), "plate_id", "fault"))
    assert active_reports == {("2024/_rerun", None), ("2024/small é%20[1]", None)}


def test_multipart_sheet_produces_one_report_and_one_outcome(spark, tmp_path):
    job = _make_job(
        spark,
        tmp_path,
        {"long.xlsx": make_plate_export(make_plate(CONTROL_WELLS * (PART_ROWS // 3)))},
    )
    assert job.run() == 1
    assert _read_outcomes(job) == [
        ("long.xlsx", "REPORTED", 2 * (PART_ROWS // 3), 0, 1)
    ]


def test_accepts_modification_times_as_dataframe(spark, tmp_path):
    times_df = frame(
        spark,
        [("2023/full.xlsx", datetime(1999, 1, 1))],
        "path string, modified_at timestamp_ntz",
    )
    job = replace(_make_job(spark, tmp_path), saved_times=times_df)
    assert job.resume(modified_before=datetime(2000, 1, 1)) == 1


def test_failed_run_records_progress_only_for_written_reports(spark, tmp_path):
    names = [f"{number:02d}" for number in range(30)]
    names[17] = "17/blocked"
    job = _make_job(
        spark,
        tmp_path,
        {
            f"{name}.xlsx": make_plate_export(make_plate(CONTROL_WELLS))
            for name in names
        },
    )
    write_files(tmp_path / "out", {"reports/17": b"a file where a folder should be"})

    def get_report_mtimes():
        return {
            file.stem: file.stat().st_mtime_ns
            for file in Path(job.reports_folder).rglob("*.csv")
        }

    with pytest.raises(Exception, match="reports/17"):
        job.run()
    mtimes_before = get_report_mtimes()
    assert 0 < len(mtimes_before) < len(names)
    assert values(job.progress.read(), "path") == [
        (f"{name}.xlsx",) for name in sorted(mtimes_before)
    ]

    Path(job.reports_folder, "17").unlink()
    assert job.resume() == len(names) - len(mtimes_before)
    assert len(get_report_mtimes()) == len(names)
    assert mtimes_before.items() <= get_report_mtimes().items()


@pytest.mark.parametrize("method", ["corrected", "uncorrected"])
def test_withdraws_report_when_source_becomes_corrupt_or_empty(spark, tmp_path, method):
    workbook = make_plate_export(make_plate(CONTROL_WELLS))
    job = replace(
        _make_job(
            spark,
            tmp_path,
            dict.fromkeys(["good.xlsx", "bad.xlsx", "empty.xlsx"], workbook),
        ),
        method=method,
    )
    job.run()
    write_files(
        tmp_path / "in",
        {
            "bad.xlsx": workbook[:100],
            "empty.xlsx": make_plate_export([]),
            "never.xlsx": b"",
        },
    )
    job.run()
    withdrawn = {
        path: content == WITHDRAWAL_NOTICE
        for path, content in read_reports(job.reports_folder).items()
    }
    assert withdrawn == {"good.csv": False, "bad.csv": True, "empty.csv": True}
    assert set(values(job.report_records(), "plate_id")) == {("good",)}
    assert [outcome for _, outcome, *_ in _read_outcomes(job)] == [
        "REJECTED",
        "EMPTY",
        "REPORTED",
        "REJECTED",
    ]


def test_watch_picks_up_single_hidden_workbook_in_final_and_periodic_scans(
    spark, tmp_path
):
    job = _make_job(
        spark, tmp_path, {"_a.xlsx": make_plate_export(make_plate(CONTROL_WELLS))}
    )
    watch_folder(job)
    assert list(read_reports(job.reports_folder)) == ["%5Fa.csv"]

    write_files(
        tmp_path / "in", {"_b.xlsx": make_plate_export(make_plate(CONTROL_WELLS))}
    )
    report = Path(job.reports_folder, "%5Fb.csv")
    deadline = time.monotonic() + 120
    with ThreadPoolExecutor(1) as pool:
        watch_future = pool.submit(watch_folder, job, "1 hour", sweep_seconds=0.5)
        while (
            not (report.exists() or watch_future.done()) and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        reported_while_running = report.exists()
        for stream in spark.streams.active:
            stream.stop()
        watch_future.result()
    assert reported_while_running
    assert values(results_table(job).read(), "plate_id") == [("_a",), ("_b",)]


def test_restarted_watch_matches_uninterrupted_run(
    spark, tmp_path, unbroken, monkeypatch
):
    job = _make_job(
        spark, tmp_path, {"2024/small é%20[1].xlsx": FILES["2024/small é%20[1].xlsx"]}
    )
    original_replace = KeyedTable.replace

    def fail_before_recording_progress(table, *args):
        original_replace(table, *args)
        raise ConnectionError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "replace", fail_before_recording_progress)
        with pytest.raises(Exception, match="stopped"):
            watch_folder(job)

    write_files(tmp_path / "in", FILES)
    os.utime(tmp_path / "in/2023/full.xlsx", (86400, 86400))
    watch_folder(job)

    assert _read_outcomes(job) == EXPECTED_OUTCOMES
    assert read_reports(job.reports_folder) == read_reports(unbroken.reports_folder)
    results_df = results_table(job).read()
    assert results_df.count() == 7
    assert values(
        results_df.where("sample = 'P1'"), "plate_id", "modified_at", "corr_target"
    ) == [("2023/full", datetime(1970, 1, 2), 45)]
