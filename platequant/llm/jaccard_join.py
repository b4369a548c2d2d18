"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are exact duplicates. Only the canonical one (lowest id) is verified.
2. Documents that share a PartEnum signature are candidates. Candidates are grouped into blocks by connected
   components instead of enumerated as pairs, so a frequent signature costs only one edge per document.
3. Boilerplate can connect unrelated documents into a block too large for one task. Such a block is split
   on its members' rarest shingles, which preserves all matches.
4. Each block is verified exactly, in tiles of bounded size. If templated documents leave a block oversized, only
   members that are not yet connected and that differ from the template in similar ways are compared.

Text is tokenized on ASCII whitespace, with A to Z lowercased. A document's set contains its distinct shingles,
compared by 64-bit hash. A document with too few words has its whole word sequence as one shingle, and one with
no words has an empty set and never matches. Rows that share a ``doc_id`` count as one document with the matches
of all its texts. Rows with a null ``doc_id`` never match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platequant.functions.columns import alias_columns
from platequant.llm import jaccard_tiles
from platequant.llm.blocks import (
    Batches,
    RaggedArray,
    batch_by_size,
    select_id_and_text,
    parcels,
    mix64,
    get_num_shuffle_partitions,
    is_run_start,
    stream_groups,
    split_text_batches,
)
from platequant.llm.partenum import PartEnum
from platequant.llm.rare_shingles import shingle_groups, split_blocks
from platequant.llm.shingles import SHINGLE_WORDS, shingle_hashes
from platequant.llm.templates import link_large_blocks
from platequant.plans.components import connected_components, local_connected_components
from platequant.plans.grouping import DISTRIBUTED_GROUPING
from platequant.plans.keys import broadcast_if_small, salted_lookup
from platequant.plans.workspace import scratch_table, shuffles_released

JACCARD_THRESHOLD = 0.8
MAX_SIGNATURES_IN_MEMORY = 1_000_000

_POSTING_DTYPE = np.dtype([("signature", "<u8"), ("doc_id", "<i8")])
_EDGE_DTYPE = np.dtype([("a", "<i8"), ("b", "<i8")])


@dataclass(frozen=True)
class _Candidates:
    """Per-row ``n_shingles`` and canonical id, block members, and shingle groups if any block is still oversized."""

    scheme: PartEnum
    profiles: DataFrame
    members: DataFrame
    groups: DataFrame | None = None


def find_similarity_components(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    n_words: int = SHINGLE_WORDS,
    chunk_docs: int = jaccard_tiles.CHUNK_DOCS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the lowest id in the connected component) per row.

    Two documents are connected if their similarity is at least ``threshold``. A null id has a null component.
    ``chunk_docs`` limits how many documents a task verifies at once and does not affect the result.
    """
    candidates = _candidates(docs, threshold, n_words, chunk_docs)
    duplicate_edges = candidates.profiles.selectExpr("doc_id AS a", "first_id AS b")
    node_components = connected_components(
        _find_spanning_edges(candidates).unionByName(duplicate_edges)
    )
    min_ids = node_components.groupBy("component").agg(
        *alias_columns(least_id="min(node)")
    )
    components = salted_lookup(
        node_components, min_ids, "component", "node"
    ).withColumnRenamed("node", "doc_id")
    return candidates.profiles.join(components, "doc_id", "left").selectExpr(
        "doc_id", "n_shingles", "coalesce(least_id, doc_id) AS component_id"
    )


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    n_words: int = SHINGLE_WORDS,
    chunk_docs: int = jaccard_tiles.CHUNK_DOCS,
) -> DataFrame:
    """Return matching pairs as ``doc_id``, a greater ``other_id`` and their ``jaccard`` similarity.

    An exact duplicate is paired only with its canonical document, which represents it in all other pairs. Near
    duplicates produce quadratically many pairs, so use ``find_similarity_components`` if you only need the clusters.
    """
    candidates = _candidates(docs, threshold, n_words, chunk_docs)
    duplicate_pairs = (
        candidates.profiles.where("first_id < doc_id")
        .selectExpr("first_id", "doc_id", "1D")
        .distinct()
    )
    return jaccard_tiles.find_pairs_within_blocks(
        candidates.members, candidates.scheme
    ).union(duplicate_pairs)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = JACCARD_THRESHOLD, n_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the lowest ``doc_id`` in each component.

    If that id has multiple rows, the one with the longest text is kept. All rows with a null id are kept.
    """
    components = find_similarity_components(docs, threshold, n_words).where(
        "doc_id IS NOT NULL"
    )
    id_stats = components.groupBy("doc_id").agg(
        *alias_columns(stays="doc_id = min(component_id)", n_rows="count(*)")
    )
    affected_ids = scratch_table(id_stats.where("NOT stays OR n_rows > 1"))
    unaffected_docs = docs.join(
        broadcast_if_small(affected_ids.select("doc_id")), "doc_id", "left_anti"
    ).select(docs["*"])
    multi_row_ids = affected_ids.where("stays").select("doc_id")
    if multi_row_ids.isEmpty():
        return unaffected_docs
    ranked = docs.select(
        "doc_id",
        F.struct(F.length("text"), "text").alias("rank"),
        F.struct("*").alias("row"),
    )
    deduplicated = (
        ranked.join(multi_row_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(*alias_columns(row="max_by(row, rank)"))
    )
    return unaffected_docs.union(deduplicated.select("row.*"))


def _candidates(
    docs: DataFrame, threshold: float, n_words: int, chunk_docs: int
) -> _Candidates:
    scheme = PartEnum(Fraction(threshold).limit_denominator(10_000))
    texts = select_id_and_text(docs)
    profiles = _build_shingle_set_profiles(texts, n_words)
    (n_shingles,) = profiles.agg(F.sum("n_shingles")).first()
    n_buckets = math.ceil(
        scheme.expected_signatures(n_shingles or 0) / MAX_SIGNATURES_IN_MEMORY
    )
    with shuffles_released(docs.sparkSession):
        blocks = connected_components(
            _build_signature_edges(texts, scheme, n_words, n_buckets)
        ).toDF("doc_id", "block")

    canonical_docs = (
        profiles.where("doc_id = first_id")
        .select("doc_id", "set_id", "n_shingles")
        .distinct()
    )
    weighted = canonical_docs.withColumn("weight", jaccard_tiles.weight(chunk_docs))
    assignments = scratch_table(_with_chunk_counts(weighted.join(blocks, "doc_id")))
    member_texts = texts.join(broadcast_if_small(assignments), "doc_id").distinct()
    members = scratch_table(
        member_texts.mapInArrow(
            partial(_shingle_documents, n_words),
            f"{assignments.schema.toDDL()}, shingles binary",
        )
    )

    oversized = members.where("n_chunks > 1")
    if oversized.isEmpty():
        return _Candidates(scheme, profiles, members)
    with shuffles_released(docs.sparkSession):
        groups = shingle_groups(oversized, scheme)
        sub_blocks = scratch_table(_with_chunk_counts(split_blocks(groups)))
    reassigned = oversized.drop("block", "n_chunks", "weight").join(
        sub_blocks, ["doc_id", "set_id"]
    )
    members = members.where("n_chunks = 1").unionByName(reassigned)
    return _Candidates(
        scheme,
        profiles,
        members,
        None if sub_blocks.where("n_chunks > 1").isEmpty() else groups,
    )


def _find_spanning_edges(candidates: _Candidates) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as the full set of matching pairs."""
    edges = jaccard_tiles.find_edges_within_chunks(
        candidates.members.where("n_chunks = 1"), candidates.scheme
    )
    if candidates.groups is None:
        return edges
    with shuffles_released(edges.sparkSession):
        oversized = scratch_table(candidates.members.where("n_chunks > 1"))
        return edges.union(
            link_large_blocks(oversized, candidates.groups, candidates.scheme)
        )


def _with_chunk_counts(members: DataFrame) -> DataFrame:
    """Add ``n_chunks``, the number of chunks each block needs, and drop single-member blocks."""
    with_counts = DISTRIBUTED_GROUPING.attach(
        members, ["block"], n_members="count(*)", n_chunks="ceil(sum(weight))"
    )
    return with_counts.where("n_members > 1").drop("n_members")


def _build_shingle_set_profiles(texts: DataFrame, n_words: int) -> DataFrame:
    """Return each row's shingle count, ``set_id`` and ``first_id`` (lowest id with that set, null for an empty set)."""
    schema = "doc_id bigint, n_shingles bigint, set_id binary"
    set_summaries = scratch_table(
        texts.mapInArrow(partial(_summarize_shingle_sets, n_words), schema)
    )
    canonical_ids = (
        set_summaries.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(*alias_columns(first_id="min(doc_id)"))
    )
    return scratch_table(
        salted_lookup(set_summaries, canonical_ids, "set_id", "doc_id", "left")
    )


def _hash_shingle_sets(sets: RaggedArray) -> pa.Array:
    return pa.array(
        [xxhash.xxh3_128_digest(sets[row].data) for row in range(len(sets))]
    )


def _summarize_shingle_sets(n_words: int, batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        sets = shingle_hashes(batch["text"], n_words).as_sets()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sets.lengths,
                "set_id": _hash_shingle_sets(sets),
            }
        )


def _shingle_documents(n_words: int, batches: Batches) -> Batches:
    """Replace ``text`` with ``shingles``, keeping only rows whose shingle set matches their ``set_id``."""
    for batch in split_text_batches(batches):
        sets = shingle_hashes(batch["text"], n_words).as_sets()
        shingled = batch.drop_columns("text").append_column(
            "shingles", sets.to_binary()
        )
        yield shingled.filter(pc.equal(batch["set_id"], _hash_shingle_sets(sets)))


def _build_signature_edges(
    texts: DataFrame, scheme: PartEnum, n_words: int, n_buckets: int
) -> DataFrame:
    """Build edges ``a``, ``b`` connecting all documents that share a signature.

    Each task combines map-side, connecting its documents that share a signature and emitting one representative.
    That choice depends on row order, so partitions are sorted to keep task retries deterministic. Near duplicates
    share signatures in many buckets, so edges are merged across buckets before being expanded into rows.
    """
    n_partitions = get_num_shuffle_partitions(texts)
    sorted_texts = texts.where("doc_id IS NOT NULL").sortWithinPartitions(
        "doc_id", "text"
    )
    partition_fn = partial(
        _partition_signatures, scheme, n_words, max(n_buckets, n_partitions)
    )
    bucketed = sorted_texts.mapInArrow(
        partition_fn, "bucket bigint, postings binary, edges binary"
    )
    edges = stream_groups(
        bucketed.groupBy("bucket"),
        partial(_build_bucket_edges, n_partitions),
        "share bigint, edges binary",
    )
    return stream_groups(edges.groupBy("share"), _merge_edges, "a bigint, b bigint")


def _generate_postings(
    scheme: PartEnum, n_words: int, batches: Batches
) -> Iterator[np.ndarray]:
    for batch in split_text_batches(batches):
        signatures, rows = scheme.signatures(
            shingle_hashes(batch["text"], n_words).as_sets()
        )
        yield np.rec.fromarrays(
            [signatures, batch["doc_id"].to_numpy()[rows]], _POSTING_DTYPE
        )


def _partition_signatures(
    scheme: PartEnum, n_words: int, n_buckets: int, batches: Batches
) -> Batches:
    for buffered in batch_by_size(
        _generate_postings(scheme, n_words, batches), MAX_SIGNATURES_IN_MEMORY
    ):
        postings, edges = _combine_postings(np.concatenate(buffered))
        bucket_ids = [
            (mix64(keys) % n_buckets).view(np.int64)
            for keys in (postings["signature"], edges["a"])
        ]
        buckets = np.union1d(*bucket_ids)
        payloads = [
            parcels(records, ids, buckets)
            for records, ids in zip((postings, edges), bucket_ids, strict=True)
        ]
        yield pa.record_batch([buckets, *payloads], ["bucket", "postings", "edges"])


def _build_bucket_edges(n_shares: int, batches: Batches) -> Batches:
    """Build the edges for one bucket. The result is independent of input order."""
    postings = np.empty(0, _POSTING_DTYPE)
    edges = np.empty(0, _EDGE_DTYPE)
    for batch in split_text_batches(
        batches, MAX_SIGNATURES_IN_MEMORY * _POSTING_DTYPE.itemsize, "postings"
    ):
        postings, new_edges = _combine_postings(
            np.concatenate(
                [
                    postings,
                    RaggedArray.of_bytes(batch["postings"], _POSTING_DTYPE).values,
                ]
            )
        )
        edges = np.concatenate(
            [edges, new_edges, RaggedArray.of_bytes(batch["edges"], _EDGE_DTYPE).values]
        )
        edges = _reduce_to_star_edges(edges["a"], edges["b"])
    partition_ids = (mix64(edges["a"]) % n_shares).view(np.int64)
    partitions = np.unique(partition_ids)
    yield pa.record_batch(
        {"share": partitions, "edges": parcels(edges, partition_ids, partitions)}
    )


def _merge_edges(batches: Batches) -> Batches:
    for batch in split_text_batches(
        batches, MAX_SIGNATURES_IN_MEMORY * _EDGE_DTYPE.itemsize, "edges"
    ):
        edges = RaggedArray.of_bytes(batch["edges"], _EDGE_DTYPE).values
        merged = _reduce_to_star_edges(edges["a"], edges["b"])
        yield pa.record_batch({"a": merged["a"], "b": merged["b"]})


def _combine_postings(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return postings deduplicated by signature, and edges connecting documents that share a signature."""
    postings = postings.take(np.argsort(postings["signature"]))
    is_first = is_run_start(postings["signature"])
    dup_indices = np.flatnonzero(~is_first)
    return postings.compress(is_first), _reduce_to_star_edges(
        postings["doc_id"][dup_indices - 1], postings["doc_id"][dup_indices]
    )


def _reduce_to_star_edges(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return an edge from each document to the lowest id in its connected component, excluding self-loops."""
    ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = ids[local_connected_components(*np.split(endpoints, 2), len(ids))]
    return np.rec.fromarrays([ids, roots], _EDGE_DTYPE)[ids != roots]
