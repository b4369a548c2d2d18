from __future__ import annotations

import json
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from platequant.llm.packing import assemble_sequences
from platequant.llm.token_ids import tokenizer_file
from platequant.plans.workspace import scratch_table
from tests.builders import write_rows
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    edge_case_documents,
    generate_text,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint"


@pytest.fixture
def item(tmp_path):
    text = generate_text(Random(14), 30)
    write_rows(
        tmp_path / "benchmark.parquet", [(1, text)], "item_id bigint, text string"
    )
    return text


def test_pipeline_applies_every_stage(spark, tmp_path, item):
    rng = Random(15)
    original, clean_text, secret_prefix, contaminated_prefix = (
        generate_text(rng, 200) for _ in range(4)
    )
    duplicates = [original, original, apply_random_edits(rng, original, 2)]
    clean_text = f"{clean_text} 3.14159265358979323846"
    # The password and the noise are synthetic test data.
    texts = [
        *duplicates,
        "1 2 3",
        f"{contaminated_prefix} “{item}”",
        f"{secret_prefix} pwd=Zq7!made",
        clean_text,
        "qwert zxcvb jhgfd wyxqz fghj",
    ]
    write_rows(
        tmp_path / "documents.parquet",
        [(n, text, "aa", len(text)) for n, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )
    decode = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")).decode
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    decoded = {
        piece.doc_id: decode(np.frombuffer(piece.ids, "<u4")[:-1]) for piece in pieces
    }
    assert decoded == {0: original, 5: f"{secret_prefix} pwd=[SECRET]", 6: clean_text}


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    for corpus in ("corpus", "other"):
        (tmp_path / corpus).mkdir()
        write_rows(
            tmp_path / corpus / "documents.parquet",
            [(n, "a", "aa", 1) for n in range(5)],
            DOCUMENTS_SCHEMA,
        )
    work_dir = tmp_path / "work [1]"

    def resume(corpus, **conditions):
        stages = [
            (name, lambda _, docs, __, condition=condition: docs.where(condition))
            for name, condition in conditions.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.resume(spark, str(tmp_path / corpus), str(work_dir))

    failing_condition = "if(doc_id < 4, true, raise_error('stopped'))"
    with pytest.raises(Exception, match="stopped"):
        resume("corpus", first="doc_id > 0", second=failing_condition)
    assert sorted(
        row.doc_id
        for row in resume(
            "corpus", first=failing_condition, second="doc_id != 2"
        ).collect()
    ) == [1, 3, 4]
    assert [
        json.loads((work_dir / f"{name}.json").read_text())["n_rows"]
        for name in ("first", "second")
    ] == [4, 3]
    with pytest.raises(ValueError, match="another corpus"):
        resume("other", first="true")
    write_rows(
        tmp_path / "corpus" / "documents.parquet",
        [(n, "a", "aa", 1) for n in range(9)],
        DOCUMENTS_SCHEMA,
    )
    with pytest.raises(ValueError, match="another corpus"):
        resume("corpus", first="true")


@pytest.mark.parametrize("rows", [[], [(1, None, None, None), (2, "", "aa", 0)]])
def test_pipeline_handles_empty_and_null_input(spark, tmp_path, item, rows):
    write_rows(tmp_path / "documents.parquet", rows, DOCUMENTS_SCHEMA)
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert pieces.isEmpty() and assemble_sequences(pieces).isEmpty()


@pytest.mark.parametrize(
    ("rows", "lang"),
    [([], None), (edge_case_documents(), None), (edge_case_documents(), "aa")],
)
def test_stages_preserve_schema_for_edge_case_rows(spark, tmp_path, item, rows, lang):
    docs = make_documents_df(
        spark, [(*row, lang, None) for row in rows], DOCUMENTS_SCHEMA
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_docs = scratch_table(stage(spark, docs, str(tmp_path)))
        assert filtered_docs.dtypes == docs.dtypes
        assert filtered_docs.isEmpty() == (not rows)
    assert pack(spark, docs, str(tmp_path)).where("start = 0").count() == len(rows)
