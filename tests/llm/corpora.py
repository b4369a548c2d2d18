"""Small synthetic corpora for the tests."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import frame

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row rank group block number piece units position label spans findings source version n_bytes n_shingles "
    "component_id text_hash item_id payload digest first_id _salted _slice"
).split()


def generate_text(
    rng: Random, n_words: int, syllables: str = "ka to mi ré su no pa lo vü ne"
) -> str:
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_documents(first_id: int = 9000) -> list[Document]:
    """Return documents with null, empty, blank, tiny, very long and unusual texts, plus duplicate and null ids."""
    rng = Random(first_id)
    duplicate_text = generate_text(rng, 40)
    long_text = generate_text(rng, 30_000)
    texts = [
        None,
        "",
        " \t\n",
        "a",
        "12 + 3",
        "x" * 3000,
        "nul\0byte " * 20,
        "日本語のテキスト🙂 " * 9,
        long_text,
        duplicate_text,
    ]
    duplicate_id_rows = [
        (first_id + 20, duplicate_text),
        (first_id + 20, duplicate_text),
        (first_id + 20, generate_text(rng, 30)),
    ]
    return [
        *enumerate(texts, first_id),
        *duplicate_id_rows,
        (None, duplicate_text),
        (None, None),
        (-(2**63), "b"),
        (2**63 - 1, duplicate_text),
    ]


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names collide with the operators' internal columns."""
    df = frame(spark, rows, schema)
    extra_columns = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.withColumns(extra_columns).repartition(3)


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(Path(data_dir, f"{table}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def shingle_set(
    text: str | None, word_pattern: str = r"[^\x20\x09-\x0D]+"
) -> frozenset[tuple[str, ...]]:
    words = re.findall(word_pattern, (text or "").encode().lower().decode())
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    )
