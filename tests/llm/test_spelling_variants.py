from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from platequant.llm.spelling_variants import group_spellings, word_occurrences
from platequant.llm.word_tries import trie_paths
from tests.builders import frame
from tests.llm.corpora import collect_multiset, make_documents_df, edge_case_documents
from tests.llm.spellings import brute_force_spelling_groups, tokenize_words


def test_trie_nodes_map_one_to_one_to_shared_affixes(cramped):
    rng = Random(2)
    words = sorted(
        {"".join(rng.choices("abé🙂", k=rng.randint(1, 7))) for _ in range(400)}
    )
    paths = trie_paths(
        frame(cramped, enumerate(words), "word_id bigint, word string")
    ).collect()
    assert sorted((row.word_id, row.place) for row in paths) == [
        (n, n + 1) for n in range(len(words))
    ]
    for column, step in (("prefixes", 1), ("suffixes", -1)):
        nodes = {
            (words[row.word_id][::step][:n], node)
            for row in paths
            for n, node in enumerate(row[column])
        }
        affix_counts = Counter(
            word[::step][:n] for word in words for n in range(len(word) + 1)
        )
        assert sorted(affix for affix, _ in nodes) == sorted(
            affix for affix, n in affix_counts.items() if n > 1
        )
        assert len({node for _, node in nodes}) == len(nodes)


def test_groups_spellings_with_ties_repeated_letters_and_chains(spark):
    counts = {
        "letter": 24,
        "better": 24,
        "leter": 12,
        "later": 6,
        "laser": 3,
        "setter": 3,
        "lettter": 13,
        "rare": 9,
    }
    docs_df = make_documents_df(
        spark,
        [(1, f"{word.title()}, " * n) for word, n in {**counts, "lettre": 2}.items()],
    )
    assert set(collect_multiset(group_spellings(word_occurrences(docs_df)))) == {
        ("letter", None, "letter", 24, 4, None),
        ("better", None, "better", 24, 2, None),
        ("lettter", None, "lettter", 13, 1, None),
        ("setter", "better", "better", 3, 2, 24),
        ("leter", "letter", "letter", 12, 2, 24),
        ("later", "leter", "letter", 6, 2, 12),
        ("laser", "later", "letter", 3, 1, 6),
    }


def test_dense_vocabulary_with_long_chain_matches_brute_force(cramped):
    rng = Random(3)
    words = ["".join(rng.choices("aaabÉ🙂￮", k=rng.randint(1, 7))) for _ in range(6000)]
    words += [word for n in range(12) for word in ["z" * (20 + n)] * 2**n]
    occurrences_df = make_documents_df(
        cramped, [(word,) for word in [*words, None]], "word string"
    )
    assert collect_multiset(
        group_spellings(occurrences_df, 1, 1)
    ) == brute_force_spelling_groups(words, 1, 1)


def test_handles_edge_case_documents_and_very_long_words(spark):
    rows = edge_case_documents()
    long_word = "q" * 40_000 + "r" * 40_000
    variant = "q" * 40_000 + "r" * 40_001
    expected = brute_force_spelling_groups(
        word for _, text in rows for word in tokenize_words(text)
    )
    expected.update(
        [
            (long_word, None, long_word, 6, 1, None),
            (variant, long_word, long_word, 3, 1, 6),
        ]
    )
    docs_df = make_documents_df(
        spark, [*rows, *[(1, f"{long_word} {variant} {long_word}")] * 3]
    )
    assert collect_multiset(group_spellings(word_occurrences(docs_df))) == expected


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "single")]])
def test_returns_empty_result_without_eligible_words(spark, rows):
    assert group_spellings(word_occurrences(make_documents_df(spark, rows))).isEmpty()
