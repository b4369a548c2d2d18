from __future__ import annotations

import base64
import math
import string
import zlib
from collections import Counter
from itertools import groupby, pairwise, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from platequant.llm.blocks import RaggedArray
from platequant.llm.language_id import (
    N_FEATURES,
    SMOOTHING,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from platequant.llm.queries import predicted_languages, read_corpus
from platequant.llm.viterbi import viterbi_decode, segmented_scan
from tests.builders import index_by, write_rows
from tests.llm.corpora import (
    make_documents_df,
    edge_case_documents,
    generate_text,
    read_stored_rows,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic languages: two in Latin script and one in Cyrillic.
SYLLABLES = {
    "aa": "ka to mi ré su no",
    "bb": "sch ung ein to ber ß",
    "cc": "да не ко ли ст ов",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(11)
    rows = [
        (0, generate_text(rng, 200, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(5)
    ]
    return train_language_model(
        make_documents_df(
            spark, [*rows, (1, None, "dd"), (2, "no label", None)], LABELLED_SCHEMA
        )
    )


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.integers(0, 6), min_size=1, max_size=4),
    st.floats(0, 3),
    st.integers(0, 2**32),
)
def test_viterbi_finds_optimal_path(lengths, penalty, seed):
    scores = np.random.default_rng(seed).normal(size=(sum(lengths), 3))
    words = RaggedArray.of_lengths(np.arange(sum(lengths)), lengths)
    labels = viterbi_decode(words, scores, penalty)

    def score_path(word_ids, path):
        return sum(
            scores[pair] for pair in zip(word_ids, path)
        ) - penalty * np.count_nonzero(np.diff(path))

    for row, length in enumerate(lengths):
        best_score = max(
            score_path(words[row], path) for path in product(range(3), repeat=length)
        )
        assert score_path(words[row], labels[words[row]]) == approx(best_score)


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.integers(0, 300), max_size=4),
    st.sampled_from([0, 1, 4, 1e6]),
    st.integers(1, 9),
    st.integers(0),
)
def test_viterbi_labels_are_independent_of_segment_size(
    lengths, penalty, segment_size, seed
):
    rng = np.random.default_rng(seed)
    scores = rng.integers(-3, 1, size=(6, 3)) / 3
    words = RaggedArray.of_lengths(rng.integers(6, size=sum(lengths)), lengths)
    assert (
        viterbi_decode(words, scores, penalty, segment_size).tolist()
        == viterbi_decode(words, scores, penalty, 300).tolist()
    )


@pytest.mark.parametrize(("memory", "most_steps"), [(10, 500), (10**9, 10_100)])
def test_segmented_scan_step_count_depends_on_state_convergence(memory, most_steps):
    outputs, steps = np.zeros(10_000, np.int64), []

    def increment_states(states, positions):
        np.minimum(states + 1, memory, out=states)
        outputs[positions] = states[:, 0]
        steps.append(positions)

    segmented_scan(
        np.array([len(outputs)]), np.zeros(1, np.int64), increment_states, segment=100
    )
    assert outputs.tolist() == [min(n + 1, memory) for n in range(len(outputs))]
    assert len(steps) <= most_steps


def test_mixed_text_gets_a_span_for_each_language(spark, model):
    rng = Random(12)
    parts = [
        (lang, generate_text(rng, n_words, SYLLABLES[lang]))
        for lang, n_words in (("aa", 20), ("bb", 70), ("cc", 9))
    ]
    text = "🙂 " + ". ".join(part for _, part in parts)
    (prediction,) = identify_languages(
        make_documents_df(spark, [(1, text)]), model
    ).collect()
    assert [
        (span.lang, text[span.start : span.end]) for span in prediction.spans
    ] == parts
    assert prediction.lang == "bb"
    assert prediction.score == approx(
        len(parts[1][1].replace(" ", "")) / sum(map(str.isalpha, text))
    )


def test_isolated_word_gets_a_span_only_in_another_known_script(spark, model):
    context = generate_text(Random(13), 20, SYLLABLES["aa"])
    rows = [
        (1, f"{context} ein {context}"),
        (2, f"{context} щ {context}"),
        (3, f"{context} 漢字 {context}"),
        (4, "漢字"),
    ]
    predictions = index_by(
        identify_languages(make_documents_df(spark, rows), model), "doc_id"
    )
    assert [[span.lang for span in predictions[n].spans] for n in (1, 2, 3)] == [
        ["aa"],
        ["aa", "cc", "aa"],
        ["aa"],
    ]
    assert (predictions[4].lang, predictions[4].score) == ("aa", 0)


def _char_ngrams(word):
    return [
        f" {word} "[start : start + size]
        for size in range(1, 5)
        for start in range(len(word) + 3 - size)
    ]


def test_spans_match_brute_force_with_exact_ngram_counts(spark):
    rng = Random(21)
    latin_syllables = {lang: SYLLABLES[lang] for lang in ("aa", "bb")}
    training_texts = {
        lang: generate_text(rng, 3000, syllables)
        for lang, syllables in latin_syllables.items()
    }
    counts = {
        lang: Counter(ngram for word in text.split() for ngram in _char_ngrams(word))
        for lang, text in training_texts.items()
    }
    freqs = {
        lang: Counter(
            {ngram: n / lang_counts.total() for ngram, n in lang_counts.items()}
        )
        for lang, lang_counts in counts.items()
    }

    def log_probability(ngram, lang):
        background_prob = (
            sum(lang_freqs[ngram] for lang_freqs in freqs.values()) / len(freqs)
            + 1 / N_FEATURES
        )
        return math.log(
            (1 - SMOOTHING) * freqs[lang][ngram] + SMOOTHING * background_prob
        )

    def find_best_spans(words):
        scores = [
            {
                lang: sum(log_probability(ngram, lang) for ngram in _char_ngrams(w)) / 4
                for lang in latin_syllables
            }
            for w in words
        ]
        best_path = max(
            product(latin_syllables, repeat=len(words)),
            key=lambda path: sum(map(dict.get, scores, path))
            - 6 * sum(a != b for a, b in pairwise(path)),
        )
        return [
            (lang, " ".join(word for _, word in run))
            for lang, run in groupby(zip(best_path, words), lambda p: p[0])
        ]

    texts = [
        " ".join(
            generate_text(rng, 1, latin_syllables[rng.choice("ab") * 2])
            for _ in range(8)
        )
        for _ in range(60)
    ]
    model = train_language_model(
        make_documents_df(
            spark,
            [(0, text, lang) for lang, text in training_texts.items()],
            LABELLED_SCHEMA,
        )
    )
    predictions = index_by(
        identify_languages(
            make_documents_df(spark, enumerate(texts)), model, switch_penalty=6
        ),
        "doc_id",
    )
    for doc_id, text in enumerate(texts):
        assert [
            (span.lang, text[span.start : span.end])
            for span in predictions[doc_id].spans
        ] == find_best_spans(text.split())


def test_filter_drops_noise_and_unknown_languages_but_keeps_sample_documents(
    spark, data_dir
):
    rng = Random(22)
    clean_docs = read_corpus(spark, data_dir).select("doc_id", "text", "lang")
    # The noise is synthetic test data.
    outlier_texts = [
        "asdf jkl qwer uiop zxcv bnm sdfg hjkl wert",
        base64.b64encode(rng.randbytes(300)).decode(),
        generate_text(rng, 50, " ".join(string.ascii_lowercase)),
        "Huomenna aamulla lähdemme yhdessä järvelle kalastamaan, jos sää pysyy kauniina.",
        "Wczoraj wieczorem poszliśmy z przyjaciółmi na długi spacer wzdłuż rzeki.",
    ]
    text_with_checksum = f"{clean_docs.where('length(text) > 300').first().text[:300]} {outlier_texts[1][:80]}"
    extra_rows = [
        (-1 - i, text, "de")
        for i, text in enumerate([text_with_checksum, *outlier_texts])
    ]
    docs = clean_docs.unionByName(
        make_documents_df(spark, extra_rows, LABELLED_SCHEMA).select(clean_docs.columns)
    )
    retained_ids = {
        row.doc_id
        for row in filter_by_language_score(docs, train_language_model(docs))
        .select("doc_id")
        .collect()
    }
    assert {doc_id for doc_id in retained_ids if doc_id < 0} == {-1}
    assert len(retained_ids) > 0.995 * clean_docs.count()


def test_handles_edge_case_rows(spark, model):
    rows = [*edge_case_documents(), (1, "́ ́"), (2, "ª")]
    docs = make_documents_df(spark, rows)
    predictions = identify_languages(docs, model).collect()
    has_letters = Counter(
        (doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, row.lang != "und") for row in predictions) == has_letters
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    filtered_docs = filter_by_language_score(docs, model)
    assert filtered_docs.columns == docs.columns
    assert filtered_docs.count() == sum(row.score >= 0.5 for row in predictions)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "1 + 2")]])
def test_language_is_undetermined_without_words(spark, model, rows):
    assert identify_languages(make_documents_df(spark, rows), model).where(
        "lang = 'und'"
    ).count() == len(rows)


def test_empty_model_predicts_undetermined(spark):
    empty_model = train_language_model(make_documents_df(spark, [], LABELLED_SCHEMA))
    assert identify_languages(
        make_documents_df(spark, [(1, "words")]), empty_model
    ).first()[1:] == ("und", 0, [])


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = [
        doc_id for doc_id in range(40) if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    rows = [
        (doc_id, *(("hidden", "xx") if doc_id in held_out_ids else ("seen", "yy")))
        for doc_id in range(40)
    ]
    write_rows(tmp_path / "documents.parquet", rows, LABELLED_SCHEMA)
    predictions = predicted_languages(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in predictions if row.held_out) == held_out_ids
    assert {row.lang_pred for row in predictions} == {"yy"}


def test_held_out_accuracy_on_sample_documents(spark, data_dir):
    labels = dict(read_stored_rows(data_dir, "documents", "doc_id", "lang"))
    held_out = predicted_languages(spark, data_dir).where("held_out").collect()
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.97
