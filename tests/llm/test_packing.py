from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from platequant.llm.packing import assemble_sequences, pack_pieces
from platequant.llm.packing_plan import plan_recipes, generate_recipes, solve_repeats
from platequant.llm.queries import packed_pieces
from platequant.llm.token_ids import CachingEncoder, tokenize_pieces, tokenizer_file
from tests.llm.corpora import make_documents_df, edge_case_documents, read_stored_rows

PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint"
FRAGMENTS = [
    "the",
    "It",
    "'s",
    "'ll",
    "42",
    "<|endoftext|>",
    *"   \n\n\r\t\x0b\x1c\x85\xa0\u2003\u3000'.,-_é€日🙂\0",
]


def _tokenizer(name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def _expected_pieces(rows, window):
    encode = _tokenizer()
    for doc_id, text in rows:
        ids = np.array([*encode(text), 1], "<u4")
        for start in range(0, len(ids), window):
            yield doc_id, start, len(ids), ids[start : start + window].tobytes()


def _padding_ratio(packed, window):
    """Assert that each sequence is contiguous and fits the window, then return the fraction of padding tokens."""
    sequences = defaultdict(list)
    for piece in packed:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths[:-1]))
        assert sum(lengths) <= window
    return 1 - sum(piece.length for piece in packed) / (window * len(sequences))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(name):
    reference_encode = _tokenizer(name)
    encoder = CachingEncoder(Path(tokenizer_file(name)).read_text(encoding="utf-8"))

    @settings(max_examples=600, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_ids_match(texts):
        ids = encoder.encode(pa.array(texts))
        assert [ids[row].tolist() for row in range(len(texts))] == list(
            map(reference_encode, texts)
        )

    assert_ids_match()


def test_caching_encoder_matches_tokenizer_on_latin_characters():
    texts = [f"a{chr(code_point)}b {chr(code_point)}" for code_point in range(0x300)]
    ids = CachingEncoder(
        Path(tokenizer_file("byte_bpe_50k.json")).read_text(encoding="utf-8")
    ).encode(pa.array(texts))
    assert [ids[row].tolist() for row in range(len(texts))] == list(
        map(_tokenizer(), texts)
    )


def test_recipes_enumerate_integer_partitions_up_to_max_depth():
    expected = {
        c[::-1]
        for depth in (1, 2, 3)
        for c in combinations_with_replacement(range(1, 18), depth)
        if sum(c) == 17
    }
    assert sorted(generate_recipes(17, 3)) == sorted(expected)


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(0, 10**9), min_size=1, max_size=24))
def test_repeats_are_optimal_and_plan_never_exceeds_histogram(counts):
    histogram = np.array([0, *counts])
    recipe_table = np.array(
        [
            recipe + (0,) * (3 - len(recipe))
            for recipe in generate_recipes(len(counts), 3)
        ]
    )
    packing_matrix = np.array(
        [np.bincount(row, minlength=len(histogram))[1:] for row in recipe_table]
    )
    repeats = solve_repeats(recipe_table, histogram)
    gradient = packing_matrix @ (repeats @ packing_matrix - counts) / max(1, *counts)
    assert repeats.min() >= 0
    assert gradient.min() > -1e-7
    assert np.all(abs(gradient[repeats > 0]) < 1e-7)
    allocated_counts = sum(
        count * np.bincount(recipe, minlength=len(histogram))
        for recipe, count in plan_recipes(histogram, 3)
    )
    assert np.all(allocated_counts <= histogram)


def test_exact_fit_histogram_is_packed_without_padding(spark):
    # Best-fit packing alone would pair the two longest lengths and leave padding in every sequence.
    lengths = [51, 26, 23] * 300 + [27, 27, 23, 23] * 150
    pieces = make_documents_df(
        spark,
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        PIECES_SCHEMA,
    )
    assert _padding_ratio(pack_pieces(pieces, window=100).collect(), 100) == 0


def test_leftover_pieces_are_packed_in_lanes(cramped):
    rows = [(i % 500, 0, 1 + i % 37) for i in range(6000)] + [(None, None, 999)]
    packed = pack_pieces(
        make_documents_df(cramped, rows, PIECES_SCHEMA), window=999, lane_pieces=1500
    ).collect()
    assert Counter(piece[:3] for piece in packed) == Counter(rows)
    assert _padding_ratio(packed, 999) < 0.04


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            make_documents_df(
                spark, [(1, 0, 65), (2, 0, None), (3, 0, 64)], PIECES_SCHEMA
            ),
            window=64,
        )


@pytest.mark.parametrize("rows", [[], edge_case_documents()])
def test_sequences_contain_every_token_exactly_once(spark, rows):
    packed = pack_pieces(
        tokenize_pieces(make_documents_df(spark, rows), window=128), window=128
    )
    actual = Counter()
    for sequence in assemble_sequences(packed, window=128, pad_id=7).collect():
        assert sequence.ids[4 * sequence.n_tokens :] == b"\7\0\0\0" * (
            128 - sequence.n_tokens
        )
        ends = [piece.offset for piece in sequence.pieces[1:]] + [sequence.n_tokens]
        actual.update(
            (*p[1:], bytes(sequence.ids[4 * p.offset : 4 * end]))
            for p, end in zip(sequence.pieces, ends)
        )
    assert actual == Counter(
        (doc_id, start, ids) for doc_id, start, _, ids in _expected_pieces(rows, 128)
    )


def test_sample_documents_match_reference_with_low_padding(spark, data_dir):
    packed = packed_pieces(spark, data_dir).collect()
    expected = _expected_pieces(
        read_stored_rows(data_dir, "documents", "doc_id", "text"), 2048
    )
    assert Counter(piece[:5] for piece in packed) == Counter(
        (doc_id, start, len(ids) // 4, zlib.crc32(ids), doc_tokens)
        for doc_id, start, doc_tokens, ids in expected
    )
    assert _padding_ratio(packed, 2048) < 0.01
