from __future__ import annotations

import hashlib
import re
from collections import Counter
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platequant.llm.blocks import RaggedArray, lengths_to_offsets
from platequant.llm.loser_trees import merge_runs
from platequant.llm.queries import deduplicated_passages
from platequant.llm.suffix_dedup import (
    SuffixSortConfig,
    _build_shuffle_waves,
    remove_repeated_passages,
)
from platequant.llm.suffix_runs import (
    KeyLayout,
    Suffixes,
    decode_runs,
    front_code,
    seed_suffixes,
)
from tests.llm.corpora import (
    collect_multiset,
    make_documents_df,
    apply_random_edits,
    edge_case_documents,
    generate_text,
    read_stored_rows,
)


def _brute_force(rows, window_size=50):
    """Yield each document's ID, byte length, removed spans and retained bytes by indexing every window."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - window_size + 1):
            first_doc_by_window.setdefault(data[start : start + window_size], doc_id)
    for doc_id, data in rows:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1 if doc_id is not None else 0):
            if first_doc_by_window[data[start : start + window_size]] < doc_id:
                duplicate_mask[start : start + window_size] = b"x" * window_size
        retained = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), tuple(
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ), retained


def _make_corpus():
    rng = Random(3)
    source = generate_text(rng, 600)
    footer = generate_text(rng, 15)
    excerpts = [
        source[start : start + rng.randint(35, 70)]
        for start in rng.sample(range(2000), 80)
    ]
    texts = [
        source,
        *(
            f"{generate_text(rng, 5)}{excerpt}{generate_text(rng, 5)}"
            for excerpt in excerpts
        ),
        *(apply_random_edits(rng, source, 20) for _ in range(5)),
        *(
            f"{generate_text(rng, 12)} {footer} {generate_text(rng, 12)}"
            for _ in range(120)
        ),
        *("".join(rng.choices("ab", weights=[12, 1], k=300)) for _ in range(20)),
        *(",".join(rng.choices("01", weights=[5, 1], k=400)) for _ in range(30)),
        *("q" * length for length in (49, 50, 51, 200)),
        *("\0" * length for length in (30, 55, 70)),
        *(source[:30], source[30:60]),
    ]
    rng.shuffle(texts)
    return list(enumerate(texts)) + edge_case_documents()


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.integers(1, 300), min_size=1, max_size=20),
    st.floats(0.01, 0.5),
    st.integers(0, 2**32),
)
def test_loser_tree_merge_returns_sorted_order_and_lcp_array(lengths, density, seed):
    rng = np.random.default_rng(seed)
    unsorted_runs = [
        (200 * (rng.random((length, 24)) < density)).astype(np.uint8)
        for length in lengths
    ]
    runs = [Suffixes.sort(keys, np.arange(len(keys))) for keys in unsorted_runs]
    keys = np.concatenate([run.keys for run in runs])
    order, lcp = merge_runs(
        keys, np.concatenate([run.lcp for run in runs]), lengths_to_offsets(lengths)
    )
    merged = [key.tobytes() for key in keys[order]]
    assert sorted(order) == list(range(len(keys)))
    assert merged == sorted(merged)
    assert lcp.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in zip(merged, merged[1:])),
    ]


def _sorted_suffixes(texts, layout):
    batches = seed_suffixes(
        RaggedArray.of_bytes(pa.array(texts)),
        np.arange(2 * len(texts)).reshape(-1, 2),
        layout,
    )
    return Suffixes.sort(*map(np.concatenate, zip(*batches)))


def test_front_coding_round_trip():
    layout = KeyLayout(50, 12)
    run = _sorted_suffixes([text for _, text in _make_corpus()], layout)
    metadata, tails = front_code(run, layout)
    decoded = decode_runs([metadata] * 2, [tails] * 2, layout)
    np.testing.assert_equal(vars(decoded), vars(run.followed_by(run)))


def test_avoiding_common_seeds_reduces_key_skew():
    rng = Random(4)
    phrase = " no part of this page may be copied or sold "
    texts = [
        f"{rng.randbytes(30).hex()}{phrase}{rng.randbytes(30).hex()}"
        for _ in range(300)
    ]
    common_seeds = [
        phrase[start : start + 12].encode() for start in range(len(phrase) - 11)
    ]
    baseline_max_count, mitigated_max_count = (
        max(
            Counter(
                key[:12].tobytes()
                for key in _sorted_suffixes(texts, KeyLayout(50, 12, seeds)).keys
            ).values()
        )
        for seeds in ([], common_seeds)
    )
    assert baseline_max_count > 150 > 2 * mitigated_max_count


@pytest.mark.parametrize("max_common_seeds", [10_000, 20])
def test_group_size_is_bounded_for_low_entropy_text(spark, max_common_seeds):
    rng = Random(6)
    config = SuffixSortConfig(group_suffixes=4000, max_common_seeds=max_common_seeds)
    for n_texts in (500, 2000):
        rows = [
            (doc_id, ",".join(rng.choices("01", k=1000)), 0)
            for doc_id in range(n_texts)
        ]
        for _, wave_df in _build_shuffle_waves(
            make_documents_df(
                spark, rows, "doc_id bigint, text string, version bigint"
            ),
            config,
        ):
            group_sizes = wave_df.groupBy("group").sum("n_suffixes").collect()
            assert max(size for _, size in group_sizes) < 2 * config.group_suffixes


@pytest.mark.parametrize(
    "sort",
    [
        SuffixSortConfig(),
        SuffixSortConfig(group_suffixes=300, fan_out=4),
        SuffixSortConfig(group_suffixes=1000, max_common_seeds=1),
        SuffixSortConfig(23, 5),
        SuffixSortConfig(20, 20),
    ],
)
def test_passage_deduplication_matches_brute_force(spark, sort):
    rows = _make_corpus()
    actual = remove_repeated_passages(make_documents_df(spark, rows), sort).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in actual
    ]
    assert Counter(actual) == Counter(_brute_force(rows, sort.min_bytes))


def test_long_periodic_text_produces_few_suffixes(spark):
    text = "ab" * 3_000_000
    assert len(_sorted_suffixes([text], KeyLayout(50, 12))) < 1000
    deduplicated_df = remove_repeated_passages(
        make_documents_df(spark, [(1, "x" + text[1:51]), (2, f"<{text}>")])
    )
    assert deduplicated_df.where("doc_id = 2").first().kept == b"<ab>"


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_removes_nothing_from_empty_or_short_input(spark, rows):
    assert remove_repeated_passages(make_documents_df(spark, rows)).where(
        "size(removed) = 0"
    ).count() == len(rows)


def test_sample_deduplication_matches_brute_force(spark, data_dir):
    assert collect_multiset(deduplicated_passages(spark, data_dir)) == Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained in _brute_force(
            read_stored_rows(data_dir, "documents", "doc_id", "text")
        )
    )
