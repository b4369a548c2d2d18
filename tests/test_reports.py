from __future__ import annotations

from datetime import datetime

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from platequant import (
    AssayConfig,
    RunStamp,
    analyze_corrected,
    analyze_uncorrected,
    write_reports,
)
from platequant.jobs.report_import import import_reports
from platequant.reports.names import parse_plate_id, report_path
from platequant.reports.reader import (
    corrected_summaries,
    read_records,
    uncorrected_summaries,
)
from platequant.sources.files import FileDelivery
from tests.builders import (
    CONTROL_WELLS,
    frame,
    make_plate,
    read_reports,
    values,
    write_files,
)
from tests.comparison import assert_same_rows
from tests.odd_tables import make_edge_case_tables

STAMP = RunStamp(run_time=datetime(2026, 1, 1))
WELLS = [*CONTROL_WELLS, ('a, "b"', 5, 0, 11999), ("NTC", 0, 0), ("Single", 250, 1000)]

CORRECTED_REPORT = [
    "Summary Results:,,,2.0,,,0.89",
    ",SAMPLE,BCR-ABL1,corr.BCR-ABL1,ABL1,corr.%RATIO,corr.%IS,DROPLETS",
    ",Negative,2.0,0.0,2000.0,0.0,0.0,30000",
    ',"a, ""b""",5.0,4.0,0.0,ND,ND,11999',
    ",NTC,0.0,0.0,0.0,0.0,0.0,15000",
    " ",
    " ",
    "Detected Outlier Values + or -2 std:",
    "WELL,SAMPLE,BCR-ABL1,ABL1,%RATIO,%IS,DROPLETS,OUTLIERWELL",
    "A05,Single,250.0,1000.0,25.0,22.25,15000,Yes",
    " ",
    " ",
    "Individual wells data:",
    "WELL,SAMPLE,BCR-ABL1,ABL1,%RATIO,%IS,DROPLETS,OUTLIERWELL,DROPLETS<12000",
    f"A01,Negative,0.5,1000.0,0.05,{0.05 * 0.89},15000,.,.",
    f"A02,Negative,1.5,1000.0,0.15,{0.15 * 0.89},15000,.,.",
    'A03,"a, ""b""",5.0,0.0,0.0,0.0,11999,.,11999',
    "A04,NTC,0.0,0.0,0.0,0.0,15000,.,.",
    "A05,Single,250.0,1000.0,25.0,22.25,15000,Yes,.",
    " ",
    " ",
    "v4",
    "Date and Time:,2026-01-01 00:00:00",
    "%IS correction Parameter:0.89 ",
    "Negative control BCR-ABL1 background value:2.0",
]

UNCORRECTED_REPORT = [
    "Summary Results:",
    "SAMPLE_NO,SAMPLE_ID,BCR_ABL1_COPIES,ABL1_COPIES,RATIO,%_RATIO,DROPLETS_SUM",
    "1,Negative,2,2000,0.001,0.1,30000",
    '2,"a, ""b""",5,0,inf,inf,11999',
    "3,NTC,0,0,nan,nan,15000",
    " ",
    " ",
    "Detected Outlier Values + or -2 std:",
    "WELL,SAMPLE_ID,BCR_ABL1,ABL1,RATIO,%_RATIO,DROPLETS,OUTLIER_WELL",
    "A05,Single,250,1000,0.25,25.0,15000,Yes",
    " ",
    " ",
    "Individual wells data:",
    "WELL,SAMPLE_ID,BCR_ABL1,ABL1,RATIO,%_RATIO,DROPLETS,OUTLIER_WELL,DROPLETS<12000",
    "A01,Negative,0,1000,0.0005,0.05,15000,.,.",
    "A02,Negative,2,1000,0.0015,0.15,15000,.,.",
    'A03,"a, ""b""",5,0,0.0,0.0,11999,.,11999',
    "A04,NTC,0,0,0.0,0.0,15000,.,.",
    "A05,Single,250,1000,0.25,25.0,15000,Yes,.",
    " ",
    " ",
    "Date and Time:",
    "v3.1,2026-01-01 00:00:00",
]


def _file(lines):
    return "".join(f"{line}\n" for line in lines).encode()


@pytest.mark.parametrize(
    ("analyze", "lines"),
    [(analyze_corrected, CORRECTED_REPORT), (analyze_uncorrected, UNCORRECTED_REPORT)],
)
def test_report_matches_expected_bytes(spark, tmp_path, analyze, lines):
    analysis = analyze(frame(spark, make_plate(WELLS, "site/run 1")))
    assert write_reports(analysis, str(tmp_path), STAMP) == 1
    assert read_reports(tmp_path) == {"site/run 1.csv": _file(lines)}


def test_writes_and_reads_reports_on_remote_filesystem(remote, tmp_path):
    session, root = remote
    plate_ids = ["site/run 1", "_50%: é [x]/../=", "", "long " * 100]
    analysis = analyze_corrected(
        frame(
            session,
            [row for plate_id in plate_ids for row in make_plate(WELLS, plate_id)],
        )
    )
    write_files(tmp_path / "out [1]", {"site/run 1.csv": b"stale"})
    for _ in range(2):
        assert write_reports(analysis, f"{root}/out [1]", STAMP) == len(plate_ids)
        assert read_reports(tmp_path / "out [1]") == dict.fromkeys(
            map(report_path, plate_ids), _file(CORRECTED_REPORT)
        )
    assert not list((tmp_path / "out [1]" / "_staging").iterdir())
    write_files(tmp_path / "out [1]", {"empty.csv": b"", "_notes.txt": b"no report"})
    remote_df, local_df = (
        read_records(session, f"{folder}/out [1]").drop("path")
        for folder in (root, tmp_path)
    )
    assert remote_df.where("fault IS NOT NULL").count() == 2
    assert (
        values(remote_df, *remote_df.columns)
        == values(local_df, *local_df.columns)
        != []
    )


def test_negative_target_with_zero_reference_writes_negative_inf_even_if_truncated_to_zero(
    spark, tmp_path
):
    write_reports(
        analyze_uncorrected(frame(spark, make_plate([("a", -5, 0), ("b", -0.5, 0)]))),
        str(tmp_path),
        STAMP,
    )
    lines = read_reports(tmp_path)["p.csv"].decode().splitlines()
    assert lines[2:4] == ["1,a,-5,0,-inf,-inf,15000", "2,b,0,0,-inf,-inf,15000"]
    imported_df = uncorrected_summaries(read_records(spark, str(tmp_path)))
    assert values(imported_df, "sample", "pct_ratio", "status") == [
        ("a", None, "ND"),
        ("b", None, "ND"),
    ]


def test_rerun_overwrites_only_its_plates_and_writes_current_config(spark, tmp_path):
    write_files(tmp_path, {"p.csv": b"stale", "other.csv": b"kept"})
    config = AssayConfig(outlier_sds=2.5, min_droplets=9000, is_factor=1.25)
    write_reports(
        analyze_corrected(frame(spark, make_plate([("NTC", 0, 0)])), config),
        str(tmp_path),
        RunStamp("lab, v5"),
    )
    reports = read_reports(tmp_path)
    assert reports.pop("other.csv") == b"kept"
    lines = reports.pop("p.csv").decode().splitlines()
    assert not reports
    assert (lines[0], lines[5]) == (
        "Summary Results:,,,,,,1.25",
        "Detected Outlier Values + or -2.5 std:",
    )
    assert lines[7] == " " and lines[10].endswith(",DROPLETS<9000")
    assert (lines[-4], lines[-1]) == (
        '"lab, v5"',
        "Negative control BCR-ABL1 background value:",
    )


def test_report_spanning_arrow_batches_is_written_as_one_file(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    write_reports(
        analyze_corrected(
            frame(session, make_plate(WELLS, "a") + make_plate(WELLS, "b"))
        ),
        str(tmp_path),
        STAMP,
    )
    assert read_reports(tmp_path) == dict.fromkeys(
        ["a.csv", "b.csv"], _file(CORRECTED_REPORT)
    )


def test_task_retry_recovers_from_partial_report_write(spark, tmp_path, monkeypatch):
    class FailOnceDelivery(FileDelivery):
        def deliver(self, path, chunks):
            def generate_failing_chunks():
                yield b"half"
                raise ConnectionError

            super().deliver(
                path,
                (
                    chunks
                    if TaskContext.get().attemptNumber()
                    else generate_failing_chunks()
                ),
            )

    monkeypatch.setattr("platequant.reports.writer.FileDelivery", FailOnceDelivery)
    analysis = analyze_corrected(
        frame(spark, make_plate(WELLS, "a") + make_plate(WELLS, "b"))
    )
    assert write_reports(analysis, str(tmp_path), STAMP) == 2
    assert read_reports(tmp_path) == dict.fromkeys(
        ["a.csv", "b.csv"], _file(CORRECTED_REPORT)
    )


def test_failed_write_preserves_existing_file_and_leaves_no_partial_output(tmp_path):
    def generate_failing_chunks():
        yield b"half"
        raise ConnectionError

    write_files(tmp_path, {"p.csv": b"whole"})
    with pytest.raises(ConnectionError):
        FileDelivery(f"file:{tmp_path}").deliver("p.csv", generate_failing_chunks())
    assert read_reports(tmp_path) == {"p.csv": b"whole"}


@settings(database=None, derandomize=True, deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(["/", ".", "..", "_", "%2E", "+", "^", ".csv", "é" * 90])
        | st.text()
    ).map("".join)
)
@example("x" * 196 + ".csvy/z")
@example("x" * 200 + "../z")
def test_any_plate_id_round_trips_through_safe_path(plate_id):
    *folders, file = report_path(plate_id).split("/")
    assert parse_plate_id(report_path(plate_id)) == plate_id
    assert all(
        name and name[0] not in "._" and len(name.encode()) <= 255
        for name in [*folders, file]
    )
    assert not any(name.endswith(".csv") for name in folders)


def test_summaries_round_trip_through_report_files(spark, tmp_path):
    readings_df = frame(spark, make_edge_case_tables()["readings"])
    corrected = analyze_corrected(readings_df)
    uncorrected = analyze_uncorrected(readings_df)
    write_reports(corrected, str(tmp_path / "new"))
    write_reports(uncorrected, str(tmp_path / "old"))
    records_df = read_records(spark, str(tmp_path / "new"), str(tmp_path / "old"))
    assert_same_rows(
        corrected_summaries(records_df).drop("sample_no"),
        corrected.summary.drop("first_row", "n_kept"),
    )
    assert_same_rows(uncorrected_summaries(records_df), uncorrected.summary)


def test_import_detects_layout_from_content_and_lists_unrecognised_files(
    spark, tmp_path
):
    with_outlier = [line.replace("Single", "Negative") for line in CORRECTED_REPORT]
    # Synthetic reports that are deliberately malformed.
    malformed = {
        "cut.csv": _file(CORRECTED_REPORT[:10]),
        "ragged.csv": _file([*CORRECTED_REPORT[:3], "a,b", *CORRECTED_REPORT[3:]]),
        "other.csv": b"a,b\n1,2\n",
        "binary.csv": b"\xff\xfe\x00",
        "empty.csv": b"",
    }
    files = {
        "x/a.csv": _file(with_outlier),
        "b.csv": _file(UNCORRECTED_REPORT),
        "_staging/00.part": b"half",
        **malformed,
    }
    results_df = import_reports(
        spark, [write_files(tmp_path / "in", files)], str(tmp_path / "out")
    )
    assert values(results_df, *results_df.columns) == [
        ("b", "uncorrected", "NTC", 0, 0, None, None, 15000, "UNDEFINED", 0),
        ("b", "uncorrected", "Negative", 2, 2000, 0.1, None, 30000, "OK", 0),
        ("b", "uncorrected", 'a, "b"', 5, 0, None, None, 11999, "ND", 0),
        ("x/a", "corrected", "NTC", 0, 0, 0, 0, 15000, "OK", 0),
        ("x/a", "corrected", "Negative", 2, 2000, 0, 0, 30000, "OK", 1),
        ("x/a", "corrected", 'a, "b"', 5, 0, None, None, 11999, "ND", 0),
    ]
    unrecognised_df = spark.read.parquet(str(tmp_path / "out/unrecognised"))
    assert [
        path.rpartition("/")[2] for (path,) in values(unrecognised_df, "path")
    ] == sorted(malformed)
