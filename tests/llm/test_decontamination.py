from __future__ import annotations

import unicodedata
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from platequant.llm import decontamination
from platequant.llm.blocks import RaggedArray, mix64
from platequant.llm.bloom import BloomFilter
from platequant.llm.decontamination import (
    ContainmentConfig,
    drop_contaminated,
    find_contamination,
)
from platequant.llm.item_sketches import compute_min_hashes
from platequant.llm.queries import benchmark_contamination
from tests.builders import values
from tests.llm.corpora import (
    collect_multiset,
    make_documents_df,
    apply_random_edits,
    edge_case_documents,
    generate_text,
    read_stored_rows,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def _words(text):
    def mark_word_boundaries(character):
        if unicodedata.category(character)[0] not in "LMN":
            return " "
        is_unspaced_script = unicodedata.name(character).startswith(
            ("CJK", "HIRAGANA", "KATAKANA", "THAI")
        )
        return f" {character} " if is_unspaced_script else character

    return tuple(
        "".join(
            map(
                mark_word_boundaries,
                unicodedata.normalize("NFKC", text or "").casefold(),
            )
        ).split()
    )


def _shingles(words, width):
    return {words[start : start + width] for start in range(len(words) - width + 1)}


def _brute_force(rows, items, threshold=0.8):
    item_shingles = [
        (item_id, _shingles(words, min(5, len(words))))
        for item_id, text in items
        if (words := _words(text))
    ]
    pairs = set()
    for doc_id, text in rows:
        words = _words(text)
        doc_shingles = {
            shingle for width in range(1, 6) for shingle in _shingles(words, width)
        }
        pairs |= {
            (doc_id, item_id, len(shingles), len(shingles & doc_shingles))
            for item_id, shingles in item_shingles
        }
    return Counter(
        (*pair, pair[3] / pair[2]) for pair in pairs if pair[3] / pair[2] >= threshold
    )


def _make_test_data():
    """Build items of varying length, and documents up to 1000x longer that contain exact, edited or split copies."""
    rng = Random(8)
    texts = [
        generate_text(rng, n_words)
        for n_words in (1, 2, 3, 5, 6, 9, 14, 20, 36, 37, 70, 300)
    ]
    rows = [
        text.upper().replace("É", "é").replace("Ü", "ü").replace(" ", ", ")
        for text in texts
    ]
    for text in texts:
        words = text.split()
        rows.append(f"{generate_text(rng, 5000)} {text} {generate_text(rng, 900)}")
        rows.append(
            " ".join(
                [
                    *words[: len(words) // 2],
                    generate_text(rng, 500),
                    *words[len(words) // 2 :],
                ]
            )
        )
        rows += [
            f"{generate_text(rng, 30)} {apply_random_edits(rng, text, n_edits)}"
            for n_edits in (1, 2, 4)
        ]
        rows += [" ".join(words[:-2]), " ".join(words[:-3])]
    items = [
        *enumerate(texts),
        (3, texts[3]),
        (None, texts[5]),
        (20, None),
        (21, ""),
        (22, "?!"),
        (23, texts[6]),
    ]
    return list(enumerate(rows)) + edge_case_documents(), items


@pytest.mark.parametrize(
    "search", [ContainmentConfig(), ContainmentConfig(threshold=0.4, filter_bytes=64)]
)
def test_matches_brute_force(spark, search):
    rows, items = _make_test_data()
    matches = find_contamination(
        make_documents_df(spark, rows),
        make_documents_df(spark, items, ITEMS_SCHEMA),
        search,
    )
    assert collect_multiset(matches) == _brute_force(rows, items, search.threshold)


def test_detects_copies_regardless_of_formatting_or_script(spark):
    question = "Which planet's moon hides an ocean under ice?"
    positive_cases = [
        ("Quokka", "a quokka!"),
        ("red herring", "RED-HERRING"),
        ("name the largest lake", "(Name the\nlargest lake)"),
        (question, "“Which planet’s moon hides an ocean under ice?”"),
        (question, question.replace(" ", "\N{NO-BREAK SPACE}")),
        (
            question,
            question.replace(" ", "\N{ZERO WIDTH SPACE}").replace(
                "ocean", "o\N{SOFT HYPHEN}cean"
            ),
        ),
        ("Straße café 42 fine", "STRASSE cafe\N{COMBINING ACUTE ACCENT} ４２ ﬁne"),
        ("Какая река самая длинная", "«КАКАЯ РЕКА — САМАЯ ДЛИННАЯ»"),
        ("哪一条河流是世界上最长的？", "老师问哪一条河流是世界上最长的然后走了"),
        ("東京タワー", "きのう東京タワーへ行った"),
        ("แม่น้ำสายใดยาวที่สุด", "ครูถามว่าแม่น้ำสายใดยาวที่สุดในโลก"),
    ]
    near_misses = [
        "quokkas",
        "red or herring",
        "name the lake largest",
        "世界上最长的河流是哪一条",
        "東京のタワー",
    ]
    rng = Random(17)
    texts = list(dict.fromkeys(item for item, _ in positive_cases))
    variants = [*(variant for _, variant in positive_cases), *near_misses]
    rows = enumerate(
        f"{generate_text(rng, 3000)} {variant} {generate_text(rng, 500)}"
        for variant in variants
    )
    matches = find_contamination(
        make_documents_df(spark, rows),
        make_documents_df(spark, enumerate(texts), ITEMS_SCHEMA),
    )
    expected = [
        (doc_id, texts.index(item), 1.0)
        for doc_id, (item, _) in enumerate(positive_cases)
    ]
    assert values(matches, "doc_id", "item_id", "containment") == expected


def test_scans_corpus_once_when_benchmark_exceeds_bloom_filter_capacity(spark):
    rng = Random(18)
    n_rows_read = spark.sparkContext.accumulator(0)
    items = list(enumerate(generate_text(rng, rng.randint(4, 60)) for _ in range(2000)))
    rows = list(
        enumerate(
            f"{generate_text(rng, 50)} {apply_random_edits(rng, text, 1)}"
            for _, text in items[:100]
        )
    )

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(len(batch))
            yield batch

    docs = make_documents_df(spark, rows)
    config = ContainmentConfig(filter_bytes=1 << 14)
    matches = find_contamination(
        docs.mapInArrow(count_rows, docs.schema),
        make_documents_df(spark, items, ITEMS_SCHEMA),
        config,
    )
    assert collect_multiset(matches) == _brute_force(rows, items) != Counter()
    assert n_rows_read.value == len(rows)


def test_bloom_filter_respects_size_limit_and_has_no_false_negatives(spark):
    keys = spark.range(20_000).select(F.xxhash64("id").alias("key"))
    inserted_keys = keys.toArrow()["key"].to_numpy().view(np.uint64)
    absent_keys = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
    for max_bytes, max_false_positives in ((1 << 30, 100), (1 << 15, 2000)):
        bloom = BloomFilter.of(keys, len(inserted_keys), max_bytes)
        assert bloom.words.nbytes <= max_bytes
        assert (
            len(bloom.may_hold(inserted_keys)) == len(inserted_keys)
            and len(bloom.may_hold(absent_keys)) < max_false_positives
        )


@pytest.mark.parametrize("lengths", [[], [1], [3, 900, 1, 40]])
def test_min_hashes_match_sequential_reference(lengths):
    keys = RaggedArray.of_lengths(
        np.random.default_rng(1).integers(0, 2**64, sum(lengths), np.uint64), lengths
    )
    expected = [
        (
            hash_index,
            *min((key * multiplier % 2**64, key) for key in keys[row].tolist()),
        )
        for hash_index, multiplier in enumerate((mix64(np.arange(1, 301)) | 1).tolist())
        for row in range(len(keys))
    ]
    chunks = (np.broadcast_arrays(*chunk) for chunk in compute_min_hashes(keys, 300))
    assert [
        record
        for chunk in chunks
        for record in zip(*(column.ravel().tolist() for column in chunk))
    ] == expected


def test_finds_all_matches_when_items_share_a_template(spark):
    rng = Random(16)
    template = generate_text(rng, 20)
    items = list(
        enumerate(
            f"{template} {generate_text(rng, rng.randint(1, 20))}" for _ in range(60)
        )
    )
    rows = list(
        enumerate(
            f"{generate_text(rng, 10)} {rng.choice([template, text])}"
            for _, text in items
        )
    )
    matches = find_contamination(
        make_documents_df(spark, rows), make_documents_df(spark, items, ITEMS_SCHEMA)
    )
    assert collect_multiset(matches) == _brute_force(rows, items) != Counter()


def test_prompt_shared_by_all_items_and_documents_generates_no_candidates(
    spark, monkeypatch
):
    rng = Random(19)
    original_candidates = decontamination._candidates
    captured = []
    prompt = generate_text(rng, 25)
    items = list(
        enumerate(f"{prompt} w{i} {generate_text(rng, 20)}" for i in range(200))
    )
    rows = [
        *enumerate(f"{prompt} {generate_text(rng, 20)}" for _ in range(200)),
        (200, items[7][1]),
    ]
    monkeypatch.setattr(
        decontamination,
        "_candidates",
        lambda *args: captured.append(original_candidates(*args)) or captured[0],
    )
    matches = find_contamination(
        make_documents_df(spark, rows), make_documents_df(spark, items, ITEMS_SCHEMA)
    )
    assert (values(matches, "doc_id", "item_id"), captured[0].count()) == (
        [(200, 7)],
        1,
    )


def test_drops_only_contaminated_rows(spark):
    item = generate_text(Random(9), 20)
    clean_rows = [
        (1, "clean"),
        (2, None),
        (None, "clean too"),
        (3, "twice"),
        (3, "twice"),
    ]
    docs = make_documents_df(
        spark, [(1, f"a {item} b"), (None, item), (4, item), (4, item), *clean_rows]
    )
    clean_docs = drop_contaminated(
        docs, make_documents_df(spark, [(1, item)], ITEMS_SCHEMA)
    )
    assert clean_docs.columns == docs.columns
    assert collect_multiset(clean_docs.select("doc_id", "text")) == Counter(clean_rows)


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a b c d e")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])],
)
def test_empty_or_null_input_returns_no_matches(spark, rows, items):
    assert find_contamination(
        make_documents_df(spark, rows), make_documents_df(spark, items, ITEMS_SCHEMA)
    ).isEmpty()


def test_matches_brute_force_on_sample_documents(spark, data_dir):
    rows = read_stored_rows(data_dir, "documents", "doc_id", "text")
    items = read_stored_rows(data_dir, "benchmark", "item_id", "text")
    assert (
        collect_multiset(benchmark_contamination(spark, data_dir))
        == _brute_force(rows, items)
        != Counter()
    )


def test_shared_prompt_just_below_threshold_generates_no_candidates(spark, monkeypatch):
    rng = Random(23)
    original_candidates = decontamination._candidates
    candidate_counts = []
    prompt = generate_text(rng, 80)
    questions = [
        " ".join(f"q{item_id}w{i}" for i in range(rng.randint(20, 30)))
        for item_id in range(200)
    ]
    items = list(enumerate(f"{prompt} {question}" for question in questions))
    # The prompt plus a short question prefix puts containment just above or just below the threshold.
    prefixes = [
        " ".join(question.split()[: rng.randint(1, 10)]) for question in questions[:60]
    ]
    rows = list(
        enumerate(
            f"{generate_text(rng, 40)} {prompt} {prefix} {generate_text(rng, 40)}"
            for prefix in prefixes + [""] * 240
        )
    )

    def candidates_spy(*args):
        candidate_counts.append((pairs := original_candidates(*args)).count())
        return pairs

    monkeypatch.setattr(decontamination, "_candidates", candidates_spy)
    expected = _brute_force(rows, items)
    assert (
        collect_multiset(
            find_contamination(
                make_documents_df(spark, rows),
                make_documents_df(spark, items, ITEMS_SCHEMA),
            )
        )
        == expected
    )
    assert 20 < len(expected) <= sum(candidate_counts) <= len(prefixes)
