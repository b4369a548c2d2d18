from __future__ import annotations

import pytest

from platequant.jobs.progress import ProgressTracker, recording
from platequant.sources.files import FileDelivery
from platequant.sources.keyed_table import KeyedTable
from platequant.sources.paths import qualify_path
from tests.builders import values


def _record_completed_files(progress, run_no, *paths):
    with recording(
        FileDelivery(qualify_path(progress.spark, progress.open_journal()))
    ) as record:
        for path in paths:
            record(
                {
                    "path": path,
                    "run_no": run_no,
                    "outcome": "REPORTED",
                    "begun_at": run_no,
                }
            )


def test_long_history_is_compacted_and_returns_latest_outcome_per_path(spark, tmp_path):
    progress = ProgressTracker(spark, str(tmp_path / "progress [1]"), journal_files=10)
    assert progress.read().isEmpty()
    for run_no in range(32):
        _record_completed_files(
            progress,
            run_no,
            f"{run_no:02d}.xlsx",
            "redone.xlsx",
            *(["early.xlsx"] if run_no < 15 else []),
        )
    single_run_files = [(f"{run_no:02d}.xlsx", run_no) for run_no in range(32)]
    completed_df = progress.read()
    assert values(completed_df, "path", "run_no") == [
        *single_run_files,
        ("early.xlsx", 14),
        ("redone.xlsx", 31),
    ]
    assert len(completed_df.inputFiles()) <= 5


def test_failure_during_journal_compaction_loses_no_records(
    spark, tmp_path, monkeypatch
):
    progress = ProgressTracker(spark, str(tmp_path), journal_files=1)
    _record_completed_files(progress, 1, "a.xlsx")

    def fail_commit(table, layers):
        raise ConnectionError("stopped")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(KeyedTable, "_commit", fail_commit)
        progress.open_journal()
    assert values(progress.read(), "path") == [("a.xlsx",)]
    _record_completed_files(progress, 2, "b.xlsx")
    assert values(progress.read(), "path", "run_no") == [("a.xlsx", 1), ("b.xlsx", 2)]
