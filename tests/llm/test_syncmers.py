from __future__ import annotations

import base64
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from platequant.llm.blocks import hash_substrings
from platequant.llm.syncmers import (
    Syncmers,
    compare_texts,
    document_anchors,
    fingerprint_documents,
    first_matches,
    matching_passages,
)
from tests.builders import index_by, values
from tests.llm.corpora import (
    collect_multiset,
    make_documents_df,
    apply_random_edits,
    edge_case_documents,
    generate_text,
)


def _closed_syncmers(text, scheme=Syncmers()):
    """Yield the offset and bytes of each closed syncmer, checking every k-mer independently."""
    data = (text or "").encode()
    for start in range(len(data) - scheme.k + 1):
        smer_hashes = (
            hash_substrings(
                np.frombuffer(data[start : start + scheme.k], np.uint8), scheme.s
            )
            >> 32
        )
        if smer_hashes.min() in (smer_hashes[0], smer_hashes[-1]):
            yield start, data[start : start + scheme.k]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.none() | st.text("abé ", max_size=60), min_size=1, max_size=5))
def test_anchors_are_context_independent_with_bounded_gaps(texts):
    scheme = Syncmers(k=11, s=3)
    hashes, starts = scheme.anchors(pa.array(texts, pa.string()))
    for text, actual_starts in zip(texts, np.split(starts, hashes.bounds[1:-1])):
        assert actual_starts.tolist() == [
            start for start, _ in _closed_syncmers(text, scheme)
        ]
        assert all(np.diff(actual_starts) <= scheme.k - scheme.s)


def test_compare_texts_returns_jaccard_similarity_of_anchors(spark):
    rng = Random(5)
    text = generate_text(rng, 300)
    other_text = generate_text(rng, 300)
    edited_text = text[:1000] + other_text[:400]
    pairs = [
        (text, edited_text),
        (text, other_text),
        (text, text),
        (None, ""),
        ("a", "a"),
        ("a", "b"),
        ("a", None),
    ]
    pairs_df = make_documents_df(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "id bigint, a string, b string",
    )
    left, right = (
        {anchor for _, anchor in _closed_syncmers(side)} for side in (text, edited_text)
    )
    actual = [
        similarity
        for _, similarity in values(
            compare_texts(pairs_df, "a", ["b"], ["id"]), "id", "b_likeness"
        )
    ]
    assert actual == [approx(len(left & right) / len(left | right)), 0, 1, 1, 1, 0, 0]


def test_passthrough_columns_can_overlap_text_and_output_columns(spark):
    pairs_df = make_documents_df(
        spark, [("same", "same", "old")], "a string, b string, b_likeness string"
    )
    result_df = compare_texts(pairs_df, "a", ["b"], keep=["b", "b_likeness", "b"])
    assert result_df.columns == ["b", "a_fingerprint", "b_fingerprint", "b_likeness"]
    assert values(result_df, "b", "b_likeness") == [("same", 1)]


def test_fingerprints_edge_case_documents(spark):
    rows = edge_case_documents()
    actual = fingerprint_documents(make_documents_df(spark, rows)).collect()
    assert len(actual) == len(rows)
    assert len({row.fingerprint for row in actual}) == len(
        {text or "" for _, text in rows}
    )
    assert all(len(base64.b64decode(row.fingerprint)) % 4 == 0 for row in actual)
    assert fingerprint_documents(make_documents_df(spark, [])).isEmpty()


def test_document_anchors_returns_start_offsets(spark):
    text = generate_text(Random(6), 80)
    anchors_df = document_anchors(
        make_documents_df(spark, [(1, None), (2, text), (3, "short")])
    )
    assert values(anchors_df, "doc_id", "start") == [
        (2, start) for start, _ in _closed_syncmers(text)
    ]


def test_locates_moved_passage_in_both_texts(spark):
    rng = Random(7)
    passage, prefix, other_prefix = (
        generate_text(rng, n_words, "ka to mi su no pa lo ne")
        for n_words in (100, 40, 70)
    )
    pairs = [
        (1, 2, f"{prefix}|{passage}|", f"{other_prefix}#{passage}#{prefix[::-1]}"),
        (3, 4, None, passage),
    ]
    pairs.append((5, 6, "x" * 2000, "x" * 2000))
    schema = "doc_id bigint, other_id bigint, text string, other_text string"
    matches = index_by(
        matching_passages(make_documents_df(spark, pairs, schema)), "doc_id"
    )
    assert matches.keys() == {1, 5}
    assert matches[1].other_start - matches[1].start == len(other_prefix) - len(prefix)
    assert 0 < matches[1].start - len(prefix) <= 18
    assert len(passage) - 36 < matches[1].length <= len(passage)
    assert matches[5][2:] == (0, 0, 2000)
    assert matching_passages(make_documents_df(spark, [], schema)).isEmpty()


def _first_matches(rows, k=Syncmers().k):
    occurrences = sorted(
        (doc_id, *anchor)
        for doc_id, text in rows
        if doc_id is not None
        for anchor in _closed_syncmers(text)
    )
    first_occurrences, diagonals = {}, {}
    for doc_id, start, anchor in occurrences:
        other_id, other_start = first_occurrences.setdefault(anchor, (doc_id, start))
        if other_id < doc_id:
            chains = diagonals.setdefault((doc_id, other_id, other_start - start), [])
            chains.append(
                (
                    chains.pop()[0] if chains and start <= chains[-1][1] else start,
                    start + k,
                )
            )
    return Counter(
        (*ids, a, a + shift, b - a)
        for (*ids, shift), chains in diagonals.items()
        for a, b in chains
    )


def test_corpus_anchor_matching_agrees_with_brute_force(cramped):
    rng = Random(8)
    shared_text = generate_text(rng, 40)
    rows = [
        (i, f"{generate_text(rng, i)} {apply_random_edits(rng, shared_text, i % 3)}")
        for i in range(20)
    ]
    rows += [
        (doc_id, text)
        for doc_id, text in edge_case_documents()
        if len(text or "") < 5000
    ]
    actual = collect_multiset(first_matches(make_documents_df(cramped, rows)))
    assert actual == _first_matches(rows)
    assert {doc_id for doc_id, other_id, *_ in actual if other_id == 0} == set(
        range(1, 20)
    )
    assert first_matches(make_documents_df(cramped, [])).isEmpty()
