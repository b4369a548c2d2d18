"""Check that each Python task loads one export at a time, regardless of how many it is assigned."""

from __future__ import annotations

import tracemalloc
import uuid

import pyarrow as pa
import pytest

from platequant.jobs.workbook_intake import scan_folder
from platequant.jobs.workbook_reports import ReportJob
from platequant.sources.workbooks import HEADERS
from tests.builders import (
    CONTROL_WELLS,
    make_plate,
    read_reports,
    make_workbook,
    write_files,
)

N_FILES, FILE_BYTES = 128, 500_000


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    """Return a folder of synthetic two-well exports, each padded with a second sheet."""
    rows = {
        reading.row_no: [getattr(reading, name) for name in HEADERS]
        for reading in make_plate(CONTROL_WELLS)
    }
    content = make_workbook(
        {"Sheet": {1: list(HEADERS.values()), **rows}, "Raw": {1: ["x" * FILE_BYTES]}},
        shared=False,
    )
    return write_files(
        tmp_path_factory.mktemp("exports"),
        {f"{i}.xlsx": content for i in range(N_FILES)},
    )


@pytest.fixture
def peak_bytes(spark, tmp_path_factory, monkeypatch):
    """Return a function that reports the peak memory used by Python objects in any mapInArrow task so far."""
    peaks_dir = tmp_path_factory.mktemp("peaks")
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_in_arrow_with_tracing(df, func, schema):
        def trace_memory(batches):
            # Arrow's first conversion imports pandas. Trigger it before tracing so it isn't counted as task data.
            pa.array([0])
            tracemalloc.start()
            try:
                yield from func(batches)
                (peaks_dir / uuid.uuid4().hex).write_text(
                    str(tracemalloc.get_traced_memory()[1])
                )
            finally:
                tracemalloc.stop()

        return original_map_in_arrow(df, trace_memory, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_with_tracing)
    return lambda: max(int(file.read_text()) for file in peaks_dir.iterdir())


def test_report_job_peak_memory_is_bounded(spark, exports, tmp_path, peak_bytes):
    job = ReportJob(spark, exports, str(tmp_path))
    assert job.run() == len(read_reports(job.reports_folder)) == N_FILES
    assert peak_bytes() < 10 * FILE_BYTES


def test_scan_peak_memory_is_bounded(spark, exports, tmp_path, peak_bytes):
    assert scan_folder(spark, exports, str(tmp_path)).count() == N_FILES * len(
        make_plate(CONTROL_WELLS)
    )
    assert peak_bytes() < 10 * FILE_BYTES
