"""Language identification with span-level labels for mixed-language text.

A word's script determines its candidate languages. Each candidate is scored with naive Bayes over the word's
character n-grams. Viterbi decoding then finds the label sequence with the best total score, minus a penalty
for each language switch, so that an isolated name does not start a new span but a quotation does.

Even noise has a best-scoring language, so each language is also compared with a background model for unknown
text. It gives all n-grams of a size the same probability, well below that of the language's typical n-grams.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from platequant.llm.blocks import (
    Batches,
    RaggedArray,
    lengths_to_offsets,
    select_id_and_text,
    limit_arrow_batch_size,
    concat_ranges,
    mix64,
    is_run_start,
    split_text_batches,
)
from platequant.llm.broadcasts import broadcast
from platequant.llm.scripts import N_SCRIPTS, Alphabet, Words
from platequant.llm.viterbi import viterbi_decode

UNDETERMINED = "und"
SWITCH_PENALTY = 20.0
MIN_SCORE = 0.5
MAX_LANGUAGES = 256
N_FEATURES = 1 << 17
MAX_NGRAM_SIZE = 4
BACKGROUND_DEVIATIONS = 2.0
BACKGROUND_PENALTY = 8.0
MIN_SCRIPT_SHARE = 0.01
SMOOTHING = 0.01

_EXCLUDED_SCORE = -1e4
# Start offset of the feature range for each n-gram size. The longest n-grams get half of the feature space.
_FEATURE_OFFSETS = np.array(
    [0, *(N_FEATURES >> shift for shift in reversed(range(MAX_NGRAM_SIZE)))]
)
_BLOCK_BYTES = 2 << 20
_SPAN_TYPE = pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]
)
_LABEL_TYPE = pa.struct(
    [("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(_SPAN_TYPE))]
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Its size is bounded by ``MAX_LANGUAGES`` x ``N_FEATURES``, regardless of corpus size.

    Attributes:
        languages: Language labels in descending order of document count. The first wins ties.
        log_probabilities: Log probability of each hashed n-gram in each language.
        usual: Mean log probability for each n-gram size in each language's training text.
        margins: Distance of the background model below that mean, ``BACKGROUND_DEVIATIONS`` standard deviations.
        written_in: Mask of the candidate languages for each script.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    usual: np.ndarray
    margins: np.ndarray
    written_in: np.ndarray
    alphabet: Alphabet

    def word_scores(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct word's per-language scores and log-likelihood ratios against the background model.

        Scores are shifted so that the best is 0. An unknown script favours no language. Ratios are clipped to the
        magnitude expected of a typical word of that length, so a text is not rejected for a few names or checksums.
        """
        ngrams_by_size = list(_hash_ngrams(words.distinct))
        scores = sum(
            ngrams.sums(self.log_probabilities.take(ngrams.values, axis=0))
            for ngrams in ngrams_by_size
        )
        ngram_counts = np.column_stack(
            [ngrams.lengths for ngrams in ngrams_by_size]
        ).astype(np.float32)
        margins = ngram_counts @ self.margins
        log_ratios = np.clip(
            scores - ngram_counts @ self.usual + margins, -margins, margins
        )

        candidates = self.written_in[words.scripts]
        best_scores = scores.max(
            axis=1, where=candidates, initial=-np.inf, keepdims=True
        )
        excluded_scores = _EXCLUDED_SCORE * candidates.any(axis=1, keepdims=True)
        # Each letter is counted once per n-gram size, so scale the scores down to avoid overconfidence.
        return (
            np.where(
                candidates, (scores - best_scores) / MAX_NGRAM_SIZE, excluded_scores
            ),
            log_ratios / MAX_NGRAM_SIZE,
        )


def train_language_model(labelled_docs: DataFrame) -> LanguageModel:
    """Train on the script and n-gram counts of rows with non-null ``text`` and ``lang``, including duplicates."""
    labelled_docs = (
        limit_arrow_batch_size(labelled_docs).select("lang", "text").dropna()
    )
    language_counts = (
        labelled_docs.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    )
    languages = tuple(row.lang for row in language_counts.take(MAX_LANGUAGES + 1))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    alphabet = Alphabet()
    partial_counts = labelled_docs.mapInArrow(
        partial(_count_features, languages, alphabet),
        "feature bigint, language bigint, n double",
    )
    totals = (
        partial_counts.groupBy("feature", "language")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((N_FEATURES + N_SCRIPTS, len(languages)))
    counts[totals["feature"].to_numpy(), totals["language"].to_numpy()] = totals["n"]

    ngram_freqs, script_freqs = (
        part / np.maximum(part.sum(axis=0), 1)
        for part in np.split(counts, [N_FEATURES])
    )
    # Smooth with the cross-language mean so that an unseen n-gram favours no language, regardless of corpus sizes.
    mean_freqs = (
        ngram_freqs.sum(axis=1, keepdims=True) / max(1, len(languages)) + 1 / N_FEATURES
    )
    log_probabilities = np.log(
        (1 - SMOOTHING) * ngram_freqs + SMOOTHING * mean_freqs
    ).astype(np.float32)
    means, std_devs = _compute_log_prob_moments(ngram_freqs, log_probabilities)
    margins = BACKGROUND_DEVIATIONS * std_devs
    return LanguageModel(
        languages,
        log_probabilities,
        means,
        margins,
        script_freqs >= MIN_SCRIPT_SHARE,
        alphabet,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return ``doc_id``, the dominant ``lang`` by letter count, a ``score``, and all ``spans`` for each row.

    A span has a ``start`` and exclusive ``end`` in code points, and a ``lang``. The score, from 0 to 1, is the
    language's fraction of the letters times its posterior probability over those words, against the other languages
    and the background model. Noise and unseen languages therefore get the closest label with a score near 0.
    Letters in an unknown script count towards no language. A text without letters is ``und`` with score 0, as is
    every text if the model has no languages. Duplicate rows and rows with a null id are labelled like any other.
    """
    label = _build_language_column(
        docs.sparkSession, F.col("text"), model, switch_penalty
    )
    return (
        select_id_and_text(docs)
        .select("doc_id", label.alias("label"))
        .select("doc_id", "label.*")
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    switch_penalty: float = SWITCH_PENALTY,
) -> DataFrame:
    """Return the rows whose language score is at least ``min_score``, preserving all columns."""
    label = _build_language_column(
        docs.sparkSession, docs["text"], model, switch_penalty
    )
    return limit_arrow_batch_size(docs).where(label["score"] >= min_score)


def _hash_ngrams(words: RaggedArray) -> Iterator[RaggedArray]:
    """Yield the hashed n-grams of each word, one array per n-gram size. Words are padded with a blank at both ends."""
    lengths = words.lengths + 2
    starts = lengths_to_offsets(lengths)
    padded = np.zeros(starts[-1] + MAX_NGRAM_SIZE, np.uint64)
    padded[concat_ranges(starts[:-1] + 1, words.lengths)] = words.values
    hashes = np.ones(starts[-1], np.uint64)
    for size in range(1, MAX_NGRAM_SIZE + 1):
        hashes = mix64(hashes + padded[size - 1 : size - 1 + len(hashes)])
        ngram_counts = np.maximum(lengths - size + 1, 0)
        first, stop = _FEATURE_OFFSETS[size - 1 : size + 1]
        features = first + (
            hashes[concat_ranges(starts[:-1], ngram_counts)].view(np.int64)
            & stop - first - 1
        )
        yield RaggedArray.of_lengths(features, ngram_counts)


def _compute_log_prob_moments(
    frequencies: np.ndarray, log_probabilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and standard deviation of the log probability for each n-gram size and language."""
    sums = (
        np.add.reduceat(frequencies * log_probabilities**power, _FEATURE_OFFSETS[:-1])
        for power in range(3)
    )
    total = np.maximum(next(sums), np.finfo(float).tiny)
    mean, mean_square = (moment / total for moment in sums)
    return mean.astype(np.float32), np.sqrt(
        np.maximum(mean_square - mean**2, 0)
    ).astype(np.float32)


def _count_features(
    languages: tuple[str, ...], alphabet: Alphabet, batches: Batches
) -> Batches:
    """Yield the n-gram counts, followed by the per-script letter counts, for each language in a partition."""
    counts_by_language: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(N_FEATURES + N_SCRIPTS)
    )
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            counts = counts_by_language[lang]
            for block in split_text_batches(
                [batch.filter(pc.equal(batch["lang"], lang))], _BLOCK_BYTES
            ):
                words = alphabet.words(block["text"])
                word_counts = np.bincount(
                    words.used.values, minlength=len(words.distinct)
                )
                for ngrams in _hash_ngrams(words.distinct):
                    counts[:N_FEATURES] += np.bincount(
                        ngrams.values,
                        np.repeat(word_counts, ngrams.lengths),
                        N_FEATURES,
                    )
                counts[N_FEATURES:] += np.bincount(
                    words.scripts, word_counts * words.distinct.lengths, N_SCRIPTS
                )
    for lang, counts in counts_by_language.items():
        feature_ids = np.flatnonzero(counts)
        language_ids = np.full(len(feature_ids), languages.index(lang))
        yield pa.record_batch(
            {"feature": feature_ids, "language": language_ids, "n": counts[feature_ids]}
        )


def _build_language_column(
    spark: SparkSession, text: Column, model: LanguageModel, switch_penalty: float
) -> Column:
    broadcast_model = broadcast(spark, model)
    block_bytes = _BLOCK_BYTES // (1 + len(model.languages) // 16)

    @F.arrow_udf(from_arrow_type(_LABEL_TYPE))
    def label_batch(texts: pa.Array) -> pa.Array:
        blocks = split_text_batches([pa.record_batch({"text": texts})], block_bytes)
        return pa.concat_arrays(
            [
                _label_texts(block["text"], broadcast_model.value, switch_penalty)
                for block in blocks
            ]
        )

    return label_batch(text)


def _label_texts(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> pa.Array:
    if not model.languages:
        return pa.array([(UNDETERMINED, 0.0, [])] * len(texts), _LABEL_TYPE)
    words = model.alphabet.words(texts)
    word_ids, (scores, log_ratios) = words.used, model.word_scores(words)
    labels = viterbi_decode(word_ids, scores, switch_penalty)
    text_indices = word_ids.owners
    lengths = words.distinct.lengths[word_ids.values]

    is_known_script = model.written_in.any(axis=1)[words.scripts][word_ids.values]
    n_languages = len(model.languages)
    letter_counts = np.bincount(
        text_indices * n_languages + labels,
        lengths * is_known_script,
        len(texts) * n_languages,
    )
    letter_counts = letter_counts.reshape(len(texts), n_languages)
    dominant_lang = letter_counts.argmax(axis=1)
    is_dominant = labels == dominant_lang[text_indices]
    logits = np.column_stack(
        [
            word_ids.sums(column.take(word_ids.values) * is_dominant)
            for column in scores.T.copy()
        ]
    )
    total_log_ratio = word_ids.sums(
        log_ratios[word_ids.values, labels] * (is_dominant & is_known_script)
    )
    logits = np.column_stack(
        [
            logits,
            logits[np.arange(len(texts)), dominant_lang]
            - total_log_ratio
            - BACKGROUND_PENALTY,
        ]
    )
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    posterior = odds[np.arange(len(texts)), dominant_lang] / odds.sum(axis=1)
    score = (
        posterior * letter_counts.max(axis=1) / np.maximum(word_ids.sums(lengths), 1)
    )

    names = pa.array([*model.languages, UNDETERMINED])
    is_span_start = is_run_start(labels) | is_run_start(text_indices)
    span_ends = (words.starts + lengths)[np.roll(is_span_start, -1)]
    spans = pa.StructArray.from_arrays(
        [words.starts[is_span_start], span_ends, names.take(labels[is_span_start])],
        fields=list(_SPAN_TYPE),
    )
    return pa.StructArray.from_arrays(
        [
            names.take(np.where(word_ids.lengths > 0, dominant_lang, n_languages)),
            score,
            pa.ListArray.from_arrays(
                lengths_to_offsets(word_ids.sums(is_span_start)).astype(np.int32), spans
            ),
        ],
        fields=list(_LABEL_TYPE),
    )
