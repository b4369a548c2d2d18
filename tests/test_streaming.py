"""Check that streaming results match batch results across micro-batch splits, duplicates, late data and restarts."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from platequant.analytics.contamination import smooth_backgrounds
from platequant.jobs.reading_store import ReadingStore
from platequant.queries.sql import load_sql
from platequant.sources.keyed_table import KeyedTable
from platequant.sources.tables import read_table, stream_table
from platequant.streaming.monitors import (
    BackgroundMonitor,
    LowDropletMonitor,
    WellMonitor,
)
from platequant.streaming.summaries import start_changes_stream, start_readings_stream
from tests.builders import frame, write_rows
from tests.comparison import assert_same_rows, run_sql
from tests.odd_tables import make_edge_case_tables, write_edge_case_tables


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("tables"))


@pytest.fixture
def trickle(spark, tables, tmp_path, monkeypatch):
    """Stream a table in overlapping micro-batches and compare the output with reference SQL over the full table.

    The first batch is processed normally. The second file has a much older modification time, and the stream
    is forced to fail after its first table write for that batch. The stream is then restarted.
    """
    original_replace = KeyedTable.replace

    def replace_then_fail(table, *args, **kwargs):
        original_replace(table, *args, **kwargs)
        raise ConnectionError("stopped")

    def run_and_compare(table_name, start_stream, output_table, sql_name):
        rows = make_edge_case_tables()[table_name]
        Random(1).shuffle(rows)
        source_dir = tmp_path / f"{table_name}.parquet"

        def process_available():
            start_stream(
                stream_table(spark, str(tmp_path), table_name, files_per_batch=1)
            ).awaitTermination()

        write_rows(source_dir / "first.parquet", rows[: len(rows) * 2 // 3], table_name)
        process_available()
        write_rows(source_dir / "second.parquet", rows[len(rows) // 2 :], table_name)
        os.utime(source_dir / "second.parquet", (1, 1))
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(KeyedTable, "replace", replace_then_fail)
            process_available()
        process_available()
        assert_same_rows(output_table.read(), run_sql(load_sql(sql_name), tables))

    return run_and_compare


def test_readings_stream_matches_batch_summary(spark, tmp_path, trickle):
    store = ReadingStore(spark, str(tmp_path / "out"))
    trickle(
        "readings",
        lambda df: start_readings_stream(df, store),
        store.summary,
        "corrected_summary",
    )


def test_changes_stream_matches_batch_summary(spark, tmp_path, tables, trickle):
    store = ReadingStore(spark, str(tmp_path / "out"))
    store.seed(read_table(spark, tables, "readings"))
    trickle(
        "reading_changes",
        lambda df: start_changes_stream(df, store),
        store.summary,
        "amended_summary",
    )


def test_wells_are_matched_across_batches(spark, tmp_path, trickle):
    monitor = WellMonitor(spark, str(tmp_path / "out"))
    trickle("readings", monitor.start, monitor.table, "matched_wells")


def test_windows_count_late_and_duplicate_readings_once(
    spark, tmp_path, tables, trickle
):
    monitor = LowDropletMonitor(spark, str(tmp_path / "out"))
    plates_df = read_table(spark, tables, "plates")
    trickle(
        "readings",
        lambda df: monitor.start(df, plates_df),
        monitor.table,
        "low_droplet_windows",
    )


def test_late_readings_update_smoothed_background_in_event_time_order(
    spark, tmp_path, tables, trickle
):
    monitor = BackgroundMonitor(spark, str(tmp_path / "out"))
    plates_df = read_table(spark, tables, "plates")
    trickle(
        "readings",
        lambda df: monitor.start(df, plates_df),
        monitor.table,
        "background_drift",
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_smoothing_is_recomputed_only_from_earliest_changed_day(spark, tmp_path):
    schema = (
        "plate_id string, instrument_id bigint, run_at timestamp_ntz, background double"
    )
    runs = [
        (f"p{n}", 1, datetime(2024, 1, 1) + timedelta(hours=8 * n), float(n * 7 % 11))
        for n in range(300)
    ]
    monitor = BackgroundMonitor(spark, str(tmp_path))
    monitor.update(frame(spark, runs[:292] + runs[293:], schema))
    monitor.update(frame(spark, runs[292:293], schema))
    assert [layer.n_rows for layer in monitor.days.layers()] == [100, 3]
    assert_same_rows(
        monitor.table.read(), smooth_backgrounds(frame(spark, runs, schema))
    )
