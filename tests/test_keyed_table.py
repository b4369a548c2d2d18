from __future__ import annotations

from pathlib import Path

import pytest

from platequant.plans.keys import KeySet
from platequant.sources.keyed_table import MERGE_RATIO, KeyedTable
from tests.builders import frame, values, write_files, write_rows
from tests.metering import rows_scanned

SCHEMA = "plate_id string, n bigint"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table [1]"), SCHEMA)


def _read_rows(table):
    return values(table.read(), "plate_id", "n")


def test_new_table_is_empty(table):
    assert not table.exists()
    assert table.read().dtypes == [("plate_id", "string"), ("n", "bigint")]
    assert _read_rows(table) == []


def test_replace_upserts_deletes_and_reinserts_all_rows_per_key(spark, table):
    table.replace(frame(spark, [("a", 1), ("a", 2), ("b", 3), ("c", 4)], SCHEMA))
    snapshot_df = table.read()
    table.replace(
        frame(spark, [("a", 5), ("d", 6)], SCHEMA),
        keys=frame(spark, [("a", 0), ("b", 0)], SCHEMA),
    )
    assert _read_rows(table) == [("a", 5), ("c", 4), ("d", 6)]
    table.replace(frame(spark, [("b", 7), ("d", 8), ("d", 8)], SCHEMA))
    assert _read_rows(table) == [("a", 5), ("b", 7), ("c", 4), ("d", 8), ("d", 8)]
    assert snapshot_df.count() == 4


def test_read_ignores_uncommitted_writes(spark, table):
    table.overwrite(frame(spark, [("a", 1)], SCHEMA))
    write_rows(
        Path(table.path, "layers/leftover/bucket=0/part-0.parquet"), [("a", 99)], SCHEMA
    )
    Path(table.path, "log/2.json.leftover.part").write_text('[["leftover", 1]]')
    assert _read_rows(table) == [("a", 1)]
    table.replace(frame(spark, [("b", 2)], SCHEMA))
    assert _read_rows(table) == [("a", 1), ("b", 2)]


def test_merge_and_compaction_preserve_rows_without_restoring_deleted_keys(
    spark, table
):
    table.replace(frame(spark, [("a", 1)] * 9 + [("gone", 1)], SCHEMA))
    table.replace(frame(spark, [], SCHEMA), keys=frame(spark, [("gone", 0)], SCHEMA))
    for i in range(MERGE_RATIO):
        table.replace(frame(spark, [("b", i)], SCHEMA))
    expected = [("a", 1)] * 9 + [("b", MERGE_RATIO - 1)]
    assert (_read_rows(table), [layer.n_rows for layer in table.layers()]) == (
        expected,
        [10, 2],
    )
    table.compact()
    assert (_read_rows(table), [layer.n_rows for layer in table.layers()]) == (
        expected,
        [10],
    )


def test_batch_io_does_not_grow_with_table_history(spark, table):
    batch_by_layer, scan_counts = {}, []
    for batch in range(63):
        ids_df = spark.range(10 * batch, 10 * batch + 10, numPartitions=1)
        batch_df = ids_df.selectExpr(
            "format_string('p%04d', id) AS plate_id", "id AS n"
        )
        table.replace(batch_df)
        for layer in table.layers():
            batch_by_layer.setdefault(layer, batch)
        if batch % 8 == 6:
            scan_counts.append(
                rows_scanned(table.read(KeySet(batch_df.select("plate_id"))))
            )
    written_per_window = [
        sum(
            layer.n_rows
            for layer, batch in batch_by_layer.items()
            if batch // 8 == window
        )
        for window in range(8)
    ]
    assert max(written_per_window) == written_per_window[0] < 2 * 80
    assert scan_counts == [10] * 8
    assert table.read().count() == 630


def test_key_lookup_scans_small_fraction_of_large_table(spark, table):
    n_rows = 6_000_000
    table.overwrite(
        spark.range(n_rows).selectExpr(
            "string(id div 200) AS plate_id", "xxhash64(id) AS n"
        )
    )
    matched_df = table.read(
        KeySet(spark.range(0, 25_000, 1000).selectExpr("string(id) AS plate_id"))
    )
    assert matched_df.count() == 25 * 200
    assert len(matched_df.inputFiles()) <= 25 < len(table.read().inputFiles()) / 2
    assert rows_scanned(matched_df) < n_rows / 20


@pytest.mark.parametrize("about", [None, 0, 10**6])
def test_inaccurate_size_estimate_does_not_affect_rows_or_counts(spark, table, about):
    df = frame(spark, [("a", 1), ("b", 2)], SCHEMA)
    table.overwrite(df, about)
    for empty_df in (df.where("n < 0").distinct(), df.limit(0)):
        table.replace(empty_df, about=about)
    assert [layer.n_rows for layer in table.layers()] == [2]
    assert values(table.read(KeySet(df.select("plate_id").where("n = 2"))), "n") == [
        (2,)
    ]


def test_overwrite_distinct_removes_duplicates(spark, table):
    table.overwrite_distinct(frame(spark, [], SCHEMA), "n", about=0)
    assert table.exists() and not table.layers()
    table.overwrite_distinct(
        frame(spark, [("a", 1), ("b", 1), ("a", 2)] * 3, SCHEMA).repartition(3),
        "n",
        about=10**5,
    )
    assert (_read_rows(table), table.n_stored()) == ([("a", 1), ("a", 2), ("b", 1)], 3)


def test_log_entry_without_bucket_count_defaults_to_one(table):
    file = Path(table.path, "layers/first/bucket=0/part-0.parquet")
    write_rows(file, [("a", 1, False)], f"{SCHEMA}, is_marker boolean")
    write_files(Path(table.path), {"log/1.json": b'[["first", 1]]'})
    assert (table.layers(), _read_rows(table)) == ([("first", 1, 1)], [("a", 1)])
