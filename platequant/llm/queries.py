"""Queries that run each operator on a full table in a data directory and summarize the output as digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platequant.functions.columns import alias_columns
from platequant.llm import sharding
from platequant.llm.decontamination import find_contamination
from platequant.llm.fill_in_middle import fill_in_middle, restore_original_text
from platequant.llm.jaccard_join import find_similarity_components
from platequant.llm.language_id import identify_languages, train_language_model
from platequant.llm.main_text import extract_main_text
from platequant.llm.packing import pack_pieces
from platequant.llm.secret_scan import KINDS, PATTERNS, find_secrets
from platequant.llm.suffix_dedup import remove_repeated_passages
from platequant.llm.token_counts import count_tokens, read_unigram_scores
from platequant.llm.token_ids import tokenize_pieces
from platequant.llm.warc import PAGE_ID_HEADER, read_warc, resolve_revisits, write_warc
from platequant.plans.workspace import new_folder, scratch_table
from platequant.sources.paths import literal_path

HELD_OUT = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"

# DuckDB SQL equivalent of ``infilling_examples``.
INFILLING_EXAMPLES_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body, length(body) AS n,
           [('0x' || substr(sha256('1:' || doc_id), 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           CASE WHEN body = '' OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form,
           '<P>' || substr(body, 1, low) AS prefix,
           '<S>' || substr(body, high + 1) AS suffix,
           '<M>' || substr(body, low + 1, high - low) AS middle
    FROM drawn
)
SELECT doc_id, n, form,
       CASE WHEN form <> 'plain' THEN low END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN high - low END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN prefix || suffix || middle
                        WHEN 'spm' THEN suffix || prefix || middle ELSE body END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM cut
"""


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table from a data directory."""
    return spark.read.parquet(f"{literal_path(data_dir).rstrip('/')}/{table}.parquet")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC and return each page's record metadata. Corrupt records raise an error."""
    archive_dir = new_folder(spark, "web-archive")
    write_warc(read_corpus(spark, data_dir, "pages"), archive_dir)
    records_df = read_warc(spark, archive_dir, inline_bytes=0).selectExpr(
        "if(error IS NULL, record_type, raise_error(concat_ws(': ', path, offset, error))) AS record_type",
        "record_id",
        "map('warc-refers-to', headers['warc-refers-to']) AS headers",
        f"bigint(headers['{PAGE_ID_HEADER.lower()}']) AS page_id",
        "payload_bytes",
        "payload_digest",
    )
    return resolve_revisits(
        scratch_table(records_df), "page_id", "payload_bytes", "payload_digest"
    ).selectExpr(
        "page_id",
        "coalesce(original.payload_bytes, payload_bytes) AS payload_bytes",
        "coalesce(original.payload_digest, payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and its connected component at a Jaccard threshold of 0.8."""
    return find_similarity_components(read_corpus(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    return find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per pattern, a digest of those matches, and all ``kind:start:end`` spans.

    A pattern's span covers its full match, so an ``assign`` span starts at the keyword before the value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def to_span(finding: Column) -> Column:
        start = finding["start"] - finding["lead_in"]
        kind_order = F.array_position(F.lit(list(KINDS)), finding["kind"])
        return F.struct(
            *alias_columns(
                start=start, place=kind_order, end=finding["end"], kind=finding["kind"]
            )
        )

    def format_spans(findings: Column) -> Column:
        spans = F.sort_array(F.transform(findings, to_span))
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    counts = {
        f"n_{kind}": F.size(filter_by_kind(kind)).cast("bigint") for kind in PATTERNS
    }
    summary_cols = alias_columns(
        **counts,
        base_sha256=F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256),
        spans=format_spans(F.col("findings")),
    )
    return find_secrets(read_corpus(spark, data_dir)).select("doc_id", *summary_cols)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards of nearly equal size, co-locating identical texts."""
    stats_df = read_corpus(spark, data_dir).selectExpr(
        "doc_id",
        f"bigint({sharding.TEXT_BYTES}) AS size",
        f"{sharding.TEXT_WORDS} AS n_words",
        "crc32(coalesce(text, '')) AS text_crc32",
        "md5(coalesce(text, '')) AS text_md5",
    )
    return sharding.assign_shards(
        stats_df, group="text_md5", n_bytes="size", n_tokens="n_words"
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "n_words",
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes seen in earlier documents, and return removal counts and a digest of the rest."""
    return remove_repeated_passages(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2048-token sequences, returning each piece's placement and token id checksum."""
    pieces_df = tokenize_pieces(read_corpus(spark, data_dir))
    return pack_pieces(
        pieces_df.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using a unigram model over the default SentencePiece vocabulary."""
    return count_tokens(read_corpus(spark, data_dir), read_unigram_scores())


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 20% of documents marked ``held_out`` are excluded from training."""
    docs_df = read_corpus(spark, data_dir)
    model = train_language_model(
        docs_df.where(f"doc_id IS NOT NULL AND NOT {HELD_OUT}")
    )
    return identify_languages(docs_df, model).selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "lang AS lang_pred",
        "score",
        "bigint(size(spans)) AS n_spans",
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the training example and the restored text."""
    return fill_in_middle(read_corpus(spark, data_dir)).select(
        "doc_id",
        *alias_columns(
            n="n_units",
            form="form",
            prefix_chars="prefix_units",
            middle_chars="middle_units",
        ),
        *alias_columns(
            output_sha256="sha2(text, 256)",
            restored_sha256=F.sha2(restore_original_text(), 256),
        ),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))
