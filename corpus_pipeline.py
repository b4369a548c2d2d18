"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. Its output is
checkpointed to Parquet before the next stage starts, so an executor failure recomputes at most part of one
stage, and an interrupted run resumes after the last completed stage:

    python corpus_pipeline.py corpus/ work/

Every stage processes the full text and returns empty output for empty input. All but the last preserve every column.
"""

from __future__ import annotations

import argparse
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platequant.functions.columns import alias_columns
from platequant.llm.decontamination import drop_contaminated
from platequant.llm.jaccard_join import drop_near_duplicates
from platequant.llm.language_id import filter_by_language_score, train_language_model
from platequant.llm.packing import pack_pieces
from platequant.llm.queries import read_corpus
from platequant.llm.secret_scan import redact_secrets
from platequant.llm.token_ids import tokenize_pieces
from platequant.plans.workspace import new_folder
from platequant.session import build_session
from platequant.sources.paths import (
    exists,
    literal_path,
    qualify_path,
    read_text,
    write_text,
)
from platequant.sources.tables import write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the documents' labels and keep documents that are mostly in a known language.

    Drops noise, other languages and texts without letters, including null and empty texts. Rows are scored
    independently, including duplicates. If no document is labelled, all documents containing letters are kept.
    """
    model = train_language_model(docs)
    return (
        filter_by_language_score(docs, model)
        if model.languages
        else docs.where(F.col("text").rlike(r"\p{L}"))
    )


def keep_one_of_each_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles).

    Null and empty texts never match, and rows without an ID are all kept. For duplicate IDs, the longest text is kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``.

    Rows are checked independently, regardless of ID. Null and empty texts are kept. An empty benchmark drops nothing.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact likely secrets and recompute ``n_chars``, without dropping any rows.

    Plain numbers, hashes and code are left unchanged. Null text remains null and has a null length.
    """
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ``ids``, their checksum, and its position in a 2048-token sequence.

    Null or empty text yields only the end-of-document token. Long texts span multiple chunks. Duplicates are kept.
    """
    return pack_pieces(tokenize_pieces(docs).withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_near_duplicate),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output."""
    return resume(spark, sf_dir, new_folder(spark, "corpus"))


def resume(spark: SparkSession, sf_dir: str, work_folder: str) -> DataFrame:
    """Like ``run``, but skip stages already completed in ``work_folder``. Raises if the corpus has since changed.

    A stage is complete once its ``<stage>.json`` manifest records the output table and row count. Each attempt
    writes to a unique table, so partial output from an interrupted attempt is never read.
    """
    input_metadata = _get_input_file_metadata(spark, sf_dir)
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        manifest_path = f"{work_folder}/{name}.json"
        if not exists(spark, manifest_path):
            table = f"{name}-{uuid.uuid4().hex}"
            n_rows = write_table(
                stage(spark, docs, sf_dir), f"{work_folder}/{table}"
            ).count()
            write_text(
                spark,
                manifest_path,
                json.dumps(
                    {"corpus": input_metadata, "table": table, "n_rows": n_rows}
                ),
            )
        manifest = json.loads(read_text(spark, manifest_path))
        if manifest["corpus"] != input_metadata:
            raise ValueError(
                f"{work_folder} holds the work on another corpus: {manifest['corpus']}, not {input_metadata}"
            )
        docs = spark.read.parquet(literal_path(f"{work_folder}/{manifest['table']}"))
    return docs


def _get_input_file_metadata(spark: SparkSession, folder: str) -> dict:
    """Return the qualified folder path, input file count, total size, and a hash of file paths, sizes and mtimes."""
    input_glob = literal_path(folder).rstrip("/") + "/{documents,benchmark}.parquet"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(input_glob)
    )
    digest = "bit_xor(xxhash64(path, length, modificationTime))"
    agg_exprs = alias_columns(n_files="count(*)", n_bytes="sum(length)", digest=digest)
    return {
        "folder": qualify_path(spark, folder),
        **files.agg(*agg_exprs).first().asDict(),
    }


def main() -> None:
    """Run or resume the pipeline and print each stage's manifest."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "work_folder",
        help="folder for the stages' tables; name it again to go on after a stop",
    )
    args = parser.parse_args()
    spark = build_session()
    resume(spark, args.corpus, args.work_folder)
    for name, _ in STAGES:
        print(name, read_text(spark, f"{args.work_folder}/{name}.json"))


if __name__ == "__main__":
    main()
