from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx
from sentencepiece import SentencePieceProcessor

from platequant.llm.queries import unigram_token_counts
from platequant.llm.token_counts import count_tokens, read_unigram_scores
from platequant.llm.token_ids import tokenizer_file
from platequant.llm.unigram_trie import UNKNOWN_PENALTY, UnigramModel
from tests.llm.corpora import (
    collect_multiset,
    make_documents_df,
    edge_case_documents,
    read_stored_rows,
)

SCORES = {
    "a": -2.1,
    "b": -2.37,
    "ab": -3.011,
    "ba": -4.9,
    "aab": -4.503,
    "bbb": -8.07,
    "abab": -5.7009,
}


def _brute_force_segmentation(word):
    boundary_sets = (
        boundaries
        for n in range(len(word))
        for boundaries in combinations(range(1, len(word)), n)
    )
    segmentations = (
        [word[a:b] for a, b in zip((0, *boundaries), (*boundaries, len(word)))]
        for boundaries in boundary_sets
    )
    score, count = max(
        (sum(SCORES.get(piece, -math.inf) for piece in pieces), len(pieces))
        for pieces in segmentations
    )
    return count, approx(score)


def _count_tokens_naively(text, scores, unknown_score):
    """Return the pre-token and token counts, segmenting each pre-token without prefix sharing."""
    pretokens = re.findall(r"\n| +[^ \n]*|[^ \n]+", f" {text}") if text else []
    n_tokens = 0
    for word in pretokens:
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            piece_starts = [
                start
                for start in range(max(0, end - 20), end)
                if word[start:end] in scores
            ]
            candidates = [
                (best[start][0] + scores[word[start:end]], best[start][1] + 1)
                for start in piece_starts
            ]
            candidates.append(
                (best[-1][0] + unknown_score, best[-1][1] + len(word[end - 1].encode()))
            )
            best.append(max(candidates, key=lambda candidate: candidate[0]))
        n_tokens += best[-1][1]
    return len(pretokens), n_tokens


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("ab", min_size=1, max_size=8), max_size=10),
    st.sampled_from([1, 3, 1000]),
)
def test_trie_finds_optimal_segmentation(words, min_level_width):
    segmentations = UnigramModel(SCORES).best_cuts(
        pa.array(words, pa.string()), min_level_width
    )
    assert list(zip(segmentations.counts, segmentations.scores)) == list(
        map(_brute_force_segmentation, words)
    )


@settings(max_examples=200, deadline=None)
@given(
    st.dictionaries(
        st.text("aé🙂", min_size=1, max_size=4), st.sampled_from([-1.0, -2.0, -3.0])
    ),
    st.lists(st.text("aé🙂€\0", min_size=1, max_size=12), max_size=10),
)
def test_level_and_branch_traversals_break_ties_identically(scores, words):
    by_level, by_branch = (
        UnigramModel(scores).best_cuts(pa.array(words, pa.string()), n)
        for n in (1, 1000)
    )
    assert by_level.counts.tolist() == by_branch.counts.tolist()
    assert by_level.scores.tolist() == by_branch.scores.tolist()


def test_each_prefix_is_scored_once():
    segmentations = UnigramModel(SCORES).best_cuts(
        pa.array(["abab", "abb", "ab", "abab"]), narrowest_level=1
    )
    assert segmentations.n_nodes == len({"a", "ab", "aba", "abab", "abb"})


@pytest.mark.parametrize("narrowest_level", [1, 1000])
def test_unknown_characters_use_byte_fallback_and_ties_prefer_longer_piece(
    narrowest_level,
):
    model = UnigramModel({"a": -1.0, "b": -1.0, "ab": -2.0})
    assert model.best_cuts(
        pa.array(["ab€ab", "ab", "🙂é\0"]), narrowest_level
    ).counts.tolist() == [5, 1, 7]


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The first document intentionally contains invalid UTF-8.
    rows = [(1, b"ab\xffab \xc3"), (2, "ab\ufffdab \ufffd".encode())]
    docs_df = make_documents_df(spark, rows, "doc_id bigint, data binary").selectExpr(
        "doc_id", "string(data) AS text"
    )
    assert collect_multiset(
        count_tokens(docs_df, SCORES).select("n_pretokens", "n_tokens")
    ) == {(2, 10): 2}


@pytest.mark.parametrize(
    "rows", [[], [*edge_case_documents(), (1, "  two\n\n lines \n"), (2, "\nx")]]
)
def test_counts_match_naive_reference(spark, rows):
    scores = read_unigram_scores()
    unknown_score = min(scores.values()) - UNKNOWN_PENALTY
    counts_df = count_tokens(
        make_documents_df(spark, rows), scores, block_bytes=2000
    ).drop("log_probability")
    assert collect_multiset(counts_df) == Counter(
        (doc_id, *_count_tokens_naively(text, scores, unknown_score))
        for doc_id, text in rows
    )


def test_sample_counts_match_naive_reference(spark, data_dir):
    scores = read_unigram_scores()
    rows = read_stored_rows(data_dir, "documents", "doc_id", "text")
    unknown_score = min(scores.values()) - UNKNOWN_PENALTY
    expected = Counter(
        (doc_id, *_count_tokens_naively(text, scores, unknown_score))
        for doc_id, text in rows
    )
    assert (
        collect_multiset(unigram_token_counts(spark, data_dir).drop("log_probability"))
        == expected
    )


def test_sample_counts_approximate_sentencepiece_counts(spark, data_dir):
    texts = [text or "" for (text,) in read_stored_rows(data_dir, "documents", "text")]
    bpe_token_ids = SentencePieceProcessor(
        model_file=tokenizer_file("piece_bpe_32k.model")
    ).encode(texts)
    counts = [row.n_tokens for row in unigram_token_counts(spark, data_dir).collect()]
    assert len(counts) == len(texts)
    assert sum(counts) == approx(sum(map(len, bpe_token_ids)), rel=0.06)
