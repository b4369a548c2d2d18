from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platequant.llm import jaccard_tiles
from platequant.llm.blocks import RaggedArray
from platequant.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_components,
)
from platequant.llm.partenum import PartEnum
from platequant.llm.queries import near_duplicate_components
from tests.llm.corpora import (
    collect_multiset,
    make_documents_df,
    apply_random_edits,
    edge_case_documents,
    generate_text,
    shingle_set,
    read_stored_rows,
)


def _expected_pairs(rows):
    doc_shingles = [
        (doc_id, shingle_set(text)) for doc_id, text in rows if doc_id is not None
    ]
    for (a, left), (b, right) in combinations(doc_shingles, 2):
        if left and 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right)):
            intersection_size = len(left & right)
            if 5 * intersection_size >= 4 * (
                union_size := len(left) + len(right) - intersection_size
            ):
                yield a, b, intersection_size / union_size


def _expected_components(rows):
    neighbours = defaultdict(set)
    for a, b, _ in _expected_pairs(rows):
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_ids = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack.extend(neighbours[node])
    return Counter(
        (doc_id, len(shingle_set(text)), component_ids.get(doc_id, doc_id))
        for doc_id, text in rows
    )


def _make_corpus():
    """Build a corpus with tight and loose near-duplicate clusters, exact duplicates, a transitive chain, boilerplate and threshold pairs."""
    rng = Random(1)
    tight_base = generate_text(rng, 150)
    loose_base = generate_text(rng, 90)
    footer = generate_text(rng, 80)
    words = generate_text(rng, 400).split()
    unique_words = [f"w{i}" for i in range(104)]
    texts = [
        *(apply_random_edits(rng, tight_base, 1) for _ in range(50)),
        *(apply_random_edits(rng, loose_base, rng.randint(1, 4)) for _ in range(70)),
        *[loose_base.upper().replace(" ", "\t\n").replace("É", "é").replace("Ü", "ü")]
        * 20,
        *(" ".join(words[start : start + 100]) for start in range(0, 300, 9)),
        *(f"{generate_text(rng, rng.randint(2, 60))} {footer}" for _ in range(80)),
        *(
            " ".join(part)
            for part in (unique_words, unique_words[:84], unique_words[21:])
        ),
        *("one two", "ONE  two", "one two three", "É", "é"),
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 700),
    st.floats(0, 1),
    st.sampled_from(["0.5", "0.8", "0.95", "1"]),
    st.integers(0, 2**32),
)
def test_sets_at_the_threshold_share_a_signature(
    n_shared, left_fraction, threshold, seed
):
    scheme = PartEnum(Fraction(threshold))
    hamming_distance = int(n_shared / scheme.threshold) - n_shared
    n_left_only = round(left_fraction * hamming_distance)
    elements = np.random.default_rng(seed).integers(
        0, 2**64, n_shared + hamming_distance, np.uint64
    )
    left = elements[: n_left_only + n_shared]
    right = elements[n_left_only:]
    signatures, rows = scheme.signatures(
        RaggedArray.of_lengths(np.concatenate([left, right]), [len(left), len(right)])
    )
    assert set(signatures[rows == 0]) & set(signatures[rows == 1])


def test_unrelated_sets_share_no_signature():
    rng = np.random.default_rng(0)
    lengths = rng.integers(30, 500, 300)
    signatures, rows = PartEnum(Fraction(4, 5)).signatures(
        RaggedArray.of_lengths(
            rng.integers(0, 2**64, lengths.sum(), np.uint64), lengths
        )
    )
    assert len(set(zip(signatures, rows))) == len(set(signatures))


@pytest.mark.parametrize("chunk_docs", [800, 12])
def test_components_match_brute_force(cramped, chunk_docs):
    rows = _make_corpus() + edge_case_documents()
    assert collect_multiset(
        find_similarity_components(
            make_documents_df(cramped, rows), chunk_docs=chunk_docs
        )
    ) == _expected_components(rows)


def _make_templated_page(rng, template, vocab_size):
    """Generate a page by randomly truncating the template and replacing or inserting words from a shared vocabulary."""
    words = template[: len(template) - rng.choice([0, 0, 0, 4, 9])]
    for _ in range(rng.randint(1, 3)):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"slot{rng.randrange(vocab_size)}"
        ]
    return " ".join(words)


@pytest.mark.parametrize("chunk_docs", [6, 100])
def test_templated_page_components_match_brute_force(spark, chunk_docs):
    rng = Random(chunk_docs)
    template_a = generate_text(rng, 60).split()
    template_b = generate_text(rng, 45).split()
    page_specs = [
        (template_a, 10**6),
        (template_a[:54] + template_b[:6], 2),
        (template_b, 1),
        (template_b, 30),
    ]
    rows = list(
        enumerate(
            _make_templated_page(rng, *spec) for spec in page_specs for _ in range(250)
        )
    )
    assert collect_multiset(
        find_similarity_components(
            make_documents_df(spark, rows), chunk_docs=chunk_docs
        )
    ) == _expected_components(rows)


@pytest.mark.parametrize(("n_variants", "n_edits"), [(0, 3), (3, 1)])
def test_verified_set_count_scales_linearly_with_templated_pages(
    spark, monkeypatch, n_variants, n_edits
):
    rng = Random(5)
    original_verify = jaccard_tiles._verify
    n_verified = Counter()
    templates = [generate_text(rng, 104)]
    templates += [apply_random_edits(rng, templates[0], 5) for _ in range(n_variants)]

    def verify_spy(tiles, *args):
        n_verified[n_pages] += tiles.count()
        return original_verify(tiles, *args)

    monkeypatch.setattr(jaccard_tiles, "_verify", verify_spy)
    for n_pages in (3000, 12_000):
        pages = (
            apply_random_edits(rng, rng.choice(templates), n_edits)
            for _ in range(n_pages)
        )
        find_similarity_components(make_documents_df(spark, enumerate(pages)))
        assert n_verified[n_pages] < 2 * n_pages


def test_finds_all_similar_pairs_between_distinct_sets(spark):
    rows = _make_corpus()
    canonical_ids = {shingle_set(text): doc_id for doc_id, text in reversed(rows)}
    duplicate_pairs = [
        (canonical_ids[shingle_set(text)], doc_id, 1.0)
        for doc_id, text in rows
        if doc_id not in canonical_ids.values()
    ]
    similar_pairs = list(
        _expected_pairs([row for row in rows if row[0] in canonical_ids.values()])
    )
    assert collect_multiset(
        find_similar_pairs(make_documents_df(spark, rows), chunk_docs=25)
    ) == Counter(similar_pairs + duplicate_pairs)


def test_deduplication_keeps_one_row_per_component_and_all_columns(spark):
    text = generate_text(Random(2), 60)
    rows = [
        (1, text),
        (2, text + " more"),
        (3, "short"),
        *[(3, "longer")] * 2,
        (4, None),
        (5, ""),
        (None, text),
    ]
    docs = make_documents_df(spark, rows)
    deduplicated_docs = drop_near_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    assert collect_multiset(deduplicated_docs.select("doc_id", "text")) == Counter(
        [(1, text), (3, "longer"), (4, None), (5, ""), (None, text)]
    )


def test_empty_table(spark):
    assert find_similarity_components(make_documents_df(spark, [])).isEmpty()


def test_sample_documents_match_brute_force(spark, data_dir):
    rows = read_stored_rows(data_dir, "documents", "doc_id", "text")
    assert collect_multiset(
        near_duplicate_components(spark, data_dir)
    ) == _expected_components(rows)
