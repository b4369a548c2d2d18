from __future__ import annotations

import math
import zlib
from collections import defaultdict
from itertools import product
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from platequant.llm.queries import balanced_shards
from platequant.llm.sharding import assign_shards, place_by_dot_product, write_shards
from tests.llm.corpora import (
    collect_multiset,
    make_documents_df,
    edge_case_documents,
    read_stored_rows,
)


def _group_by(rows, key, value_fn):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(value_fn(row))
    return groups


def _shard_imbalance(rows, load_fn):
    """Return the difference between the maximum and minimum shard loads, divided by the mean load."""
    totals = [sum(loads) for loads in _group_by(rows, "shard", load_fn).values()]
    return np.ptp(totals) / np.mean(totals)


def _slots_are_contiguous(rows):
    return all(
        sorted(slots) == list(range(len(slots)))
        for slots in _group_by(rows, "shard", lambda row: row.slot).values()
    )


def test_assigns_group_to_shard_with_matching_residual_capacity():
    capacity = np.array([[5.0, 9, 1], [5, 1, 9], [1, 99, 99]])
    shards, residual = place_by_dot_product(
        np.array([[2.0, 0, 4], [2, 4, 0]]), capacity
    )
    assert shards.tolist() == [1, 0]
    assert residual.tolist() == [[3, 5, 1], [3, 1, 5], [1, 99, 99]]


@pytest.mark.parametrize("lane_groups", [25_000, 700])
def test_balances_bytes_tokens_and_rows_and_colocates_duplicates(cramped, lane_groups):
    rng = Random(10)
    units = ("a ", "b" * 30 + " ", "c")
    texts = [
        f"{i} " + rng.choice(units) * int(rng.lognormvariate(3, 1)) for i in range(3000)
    ]
    texts += texts[:100] * 3
    rows = assign_shards(
        make_documents_df(cramped, enumerate(texts)), 8, lane_groups=lane_groups
    ).collect()
    assert _slots_are_contiguous(rows)
    assert all(
        len(set(shards)) == 1
        for shards in _group_by(rows, "text", lambda row: row.shard).values()
    )
    assert _shard_imbalance(rows, lambda row: len(row.text) + 16) < 0.005
    assert _shard_imbalance(rows, lambda row: len(row.text.split())) < 0.1
    assert _shard_imbalance(rows, lambda row: 1) < 0.1


def _assign_shards_sequentially(loads, n_shards):
    """Assign shards by dot product in pure Python. Loads must be normalized by the mean load per shard."""
    residual = [[1.0] * 3 for _ in range(n_shards)]
    shards = {}
    for group in sorted(range(len(loads)), key=lambda group: -sum(loads[group])):
        total_residual = [sum(column) for column in zip(*residual)]
        dot_products = [
            sum(
                a * b / total**2
                for a, b, total in zip(loads[group], capacity, total_residual)
            )
            for capacity in residual
        ]
        if candidates := [
            shard
            for shard, capacity in enumerate(residual)
            if capacity[0] >= loads[group][0]
        ]:
            shards[group] = max(candidates, key=dot_products.__getitem__)
        else:
            shards[group] = max(range(n_shards), key=lambda shard: residual[shard][0])
        residual[shards[group]] = [
            capacity - load
            for capacity, load in zip(residual[shards[group]], loads[group])
        ]
    return [shards[group] for group in range(len(loads))]


def test_shard_assignment_matches_sequential_reference(spark):
    rng = Random(20)
    groups = [
        (rng.randint(500, 9999), rng.randint(1, 9999), rng.randint(1, 4))
        for _ in range(60)
    ]
    rows = [
        (name, name, n_bytes, n_tokens)
        for name, (n_bytes, n_tokens, n) in enumerate(groups)
        for _ in range(n)
    ]
    docs_df = make_documents_df(
        spark, rows, "doc_id bigint, name bigint, size bigint, tokens bigint"
    )
    assigned_rows = assign_shards(
        docs_df, 5, "name", "size", "tokens", lane_groups=1
    ).collect()
    shards = _group_by(assigned_rows, "name", lambda row: row.shard)
    loads = np.array(
        [(n * n_bytes, n * n_tokens, n) for n_bytes, n_tokens, n in groups]
    )
    expected = _assign_shards_sequentially((5 * loads / loads.sum(axis=0)).tolist(), 5)
    assert [set(shards[name]) for name in range(60)] == [{shard} for shard in expected]


@pytest.mark.parametrize("seed", range(5))
def test_max_shard_load_is_near_optimal(seed):
    loads = np.random.default_rng(seed).random((11, 3))
    loads *= 3 / loads.sum(axis=0)
    placements = np.array(list(product(range(3), repeat=len(loads))))
    optimum = np.max(
        [(placements == shard) @ loads[:, 0] for shard in range(3)], axis=0
    ).min()
    shards, _ = place_by_dot_product(loads, np.ones((3, 3)))
    assert (
        optimum
        <= np.bincount(shards, loads[:, 0]).max() + 1e-9
        < optimum + 2 / 3 * loads[:, 0].max()
    )


@pytest.mark.parametrize("n_copies", [100, 106, 2000])
def test_large_group_spans_minimum_number_of_shards(cramped, n_copies):
    texts = ["the same "] * n_copies + [f"text {i:04d}" for i in range(4000)]
    rows = assign_shards(make_documents_df(cramped, enumerate(texts))).collect()
    assert len({row.shard for row in rows if row.doc_id < n_copies}) == math.ceil(
        40 * n_copies / len(texts)
    )
    assert np.ptp(np.bincount([row.shard for row in rows])) <= 1


@pytest.mark.parametrize("rows", [[], edge_case_documents()])
def test_assigns_slot_to_every_edge_case_row(spark, rows):
    docs_df = make_documents_df(spark, rows).selectExpr("*", "'old' AS shard")
    assigned_df = assign_shards(docs_df, 3)
    assert collect_multiset(assigned_df.drop("shard", "slot")) == collect_multiset(
        docs_df.drop("shard")
    )
    assert _slots_are_contiguous(assigned_df.collect())


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(
            make_documents_df(spark, [(n, f"text {n}") for n in range(90)]), 3
        ),
        str(tmp_path / "shards"),
    )
    slots = [
        pq.read_table(tmp_path / "shards" / f"shard={shard}")["slot"].to_pylist()
        for shard in range(3)
    ]
    assert slots == [list(range(30))] * 3
    write_shards(
        assign_shards(make_documents_df(spark, []), 3), str(tmp_path / "empty")
    )
    assert not list((tmp_path / "empty").glob("shard=*"))


def test_balances_shards_for_sample_documents(spark, data_dir):
    rows = balanced_shards(spark, data_dir).collect()
    encoded = [
        (doc_id, (text or "").encode())
        for doc_id, text in read_stored_rows(data_dir, "documents", "doc_id", "text")
    ]
    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded
    )
    assert {row.shard for row in rows} == set(range(40))
    assert _slots_are_contiguous(rows)
    assert _shard_imbalance(rows, lambda row: row.size) < 0.02
