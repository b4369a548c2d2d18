from __future__ import annotations

import hashlib
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platequant.llm.blocks import RaggedArray
from platequant.llm.fill_in_middle import (
    FimConfig,
    fill_in_middle,
    restore_original_text,
)
from platequant.llm.queries import INFILLING_EXAMPLES_SQL, infilling_examples
from platequant.llm.swar import UnitIndex
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import (
    collect_multiset,
    make_documents_df,
    edge_case_documents,
    generate_text,
)

UNIT_PATTERNS = {
    "code_point": r"(?s).",
    "word": r"[^\0- ]+[\0- ]*|[\0- ]+",
    "line": r"[^\n]*\n|[^\n]+",
}


def _brute_force(doc_id, text, config=FimConfig()):
    text = text or ""
    units = re.findall(UNIT_PATTERNS[config.unit], text)
    digest = hashlib.sha256(f"{config.seed}:{doc_id}".encode()).hexdigest()
    draws = [int(digits, 16) for digits in re.findall(".{8}", digest)]
    has_sentinel = any(sentinel in text for sentinel in config.sentinels)
    if doc_id is None or not text or has_sentinel or draws[2] % 100 >= config.percent:
        return doc_id, "plain", len(units), None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    parts = units[:start], units[end:], units[start:end]
    prefix, suffix, middle = (
        sentinel + "".join(part) for sentinel, part in zip(config.sentinels, parts)
    )
    if draws[3] % 100 < config.suffix_first_percent:
        return doc_id, "spm", len(units), start, end - start, suffix + prefix + middle
    return doc_id, "psm", len(units), start, end - start, prefix + suffix + middle


@settings(deadline=None)
@given(
    st.lists(st.text("a \n\0\x0b!\x7fé\x8a日🙂", max_size=30), min_size=1),
    st.sampled_from(list(UNIT_PATTERNS)),
)
def test_unit_index_offsets_match_regex_split(texts, unit):
    data = RaggedArray.of_bytes(pa.array(texts))
    index = UnitIndex(data, unit)
    units = [re.findall(UNIT_PATTERNS[unit], text) for text in texts]
    assert index.counts.tolist() == list(map(len, units))
    for n_units in range(index.counts.max() + 1):
        offsets = (
            index.position_after(np.minimum(n_units, index.counts)) - data.bounds[:-1]
        )
        assert offsets.tolist() == [
            len("".join(row_units[:n_units]).encode()) for row_units in units
        ]


@pytest.mark.parametrize(
    "infilling",
    [
        FimConfig(),
        FimConfig("word", 7, 100, 50),
        FimConfig("line", sentinels=("«pre»", "«suf»", "«mid»")),
    ],
)
def test_matches_brute_force_and_round_trips(spark, infilling):
    rng = Random(1)
    texts = [
        generate_text(rng, rng.randint(1, 40)).replace("a ", "\n") for _ in range(150)
    ]
    texts += [
        "a <P> b",
        "<S>",
        "x<M>",
        *("".join(rng.choices("<>PSM🙂", k=9)) for _ in range(150)),
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    examples = fill_in_middle(make_documents_df(spark, rows), infilling).withColumn(
        "original", restore_original_text(infilling=infilling)
    )
    expected = Counter((*_brute_force(*row, infilling), row[1] or "") for row in rows)
    assert collect_multiset(examples) == expected
    assert {row[1] for row in expected} == {"plain", "psm", "spm"}


def test_preserves_invalid_utf8_bytes(spark):
    # Synthetic test data that is deliberately invalid UTF-8.
    docs = spark.range(50).selectExpr(
        "id AS doc_id", "cast(X'80BF41E697FF42C3' AS string) AS text"
    )
    originals = (
        fill_in_middle(docs).select(restore_original_text().cast("binary")).collect()
    )
    assert {bytes(original).hex() for (original,) in originals} == {"80bf41e697ff42c3"}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_and_null_input(spark, rows):
    assert collect_multiset(fill_in_middle(make_documents_df(spark, rows))) == Counter(
        _brute_force(*row) for row in rows
    )


@pytest.mark.parametrize(
    "sentinels", [("<P>", "<P>", "<M>"), ("|p|", "<S>", "<M>"), ("", "<S>", "<M>")]
)
def test_rejects_sentinels_that_can_overlap(sentinels):
    with pytest.raises(ValueError, match="overlap"):
        FimConfig(sentinels=sentinels)


def test_sample_documents_match_sql_reference(spark, data_dir):
    assert_same_rows(
        infilling_examples(spark, data_dir), run_sql(INFILLING_EXAMPLES_SQL, data_dir)
    )
