"""Document fingerprints from closed syncmers (Edgar, PeerJ 2021).

A k-mer (a substring of ``k`` bytes) is a closed syncmer if its s-mer with the smallest hash is at its start
or end. Selection depends only on the k-mer itself, so an edit never changes which other k-mers are selected,
and every window of ``k - s`` consecutive k-mers contains a syncmer. Texts that share a passage of
``2k - s - 1`` bytes therefore share a syncmer, or anchor, and the anchor positions locate the passage.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platequant.functions.columns import alias_columns
from platequant.llm.blocks import (
    Batches,
    RaggedArray,
    select_id_and_text,
    sliding_minimum,
    is_run_start,
    hash_substrings,
    split_text_batches,
)
from platequant.plans.keys import salted_lookup
from platequant.plans.workspace import scratch_table

_BLOCK_BYTES = 1 << 17


@dataclass(frozen=True)
class Syncmers:
    """Closed syncmer parameters: the k-mer (anchor) and s-mer lengths, in UTF-8 bytes."""

    k: int = 24
    s: int = 6

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("s must be positive and less than k")

    def anchors(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return the hashes of each text's closed syncmers, in order, and their byte offsets within that text."""
        data = RaggedArray.of_bytes(texts)
        smer_hashes = (hash_substrings(data.values, self.s) >> 32).astype(np.uint32)
        minima = sliding_minimum(smer_hashes, self.k - self.s + 1)
        starts = np.flatnonzero(
            (smer_hashes[: len(minima)] == minima)
            | (smer_hashes[self.k - self.s :] == minima)
        )
        rows = RaggedArray(starts, np.searchsorted(starts, data.bounds)).owners
        in_bounds = starts + self.k <= data.bounds[rows + 1]
        starts, rows = starts[in_bounds], rows[in_bounds]
        hashes = RaggedArray(
            hash_substrings(data.values, self.k, starts),
            np.searchsorted(starts, data.bounds),
        )
        return hashes, starts - data.bounds[rows]

    def anchor_sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's distinct anchors, truncated to 32 bits. A non-empty text with none is hashed whole."""
        hashes, _ = self.anchors(texts)
        data = RaggedArray.of_bytes(texts)
        is_short = (hashes.lengths == 0) & (data.lengths > 0)
        text_hashes = np.array(
            [
                xxhash.xxh3_64_intdigest(data[row].data)
                for row in np.flatnonzero(is_short)
            ],
            np.uint64,
        )
        values = np.insert(hashes.values, hashes.bounds[:-1][is_short], text_hashes)
        return RaggedArray.of_lengths(
            values.astype("<u4"), hashes.lengths + is_short
        ).as_sets()


def fingerprint_documents(docs: DataFrame, scheme: Syncmers = Syncmers()) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint``: its sorted 32-bit anchor hashes, Base64-encoded.

    Identical texts have identical fingerprints, and an empty text has an empty fingerprint.
    """
    return compare_texts(select_id_and_text(docs), "text", [], ["doc_id"], scheme).toDF(
        "doc_id", "fingerprint"
    )


def compare_texts(
    df: DataFrame,
    text_col: str,
    other_cols: Sequence[str],
    keep: Sequence[str],
    scheme: Syncmers = Syncmers(),
) -> DataFrame:
    """Fingerprint several text columns and compare ``text_col`` with each of ``other_cols``, row by row.

    Returns the ``keep`` columns, a ``<column>_fingerprint`` for each text column, and a ``<column>_likeness`` for
    each of ``other_cols``: the Jaccard similarity of the two fingerprints, which is 1 if both are empty or null.
    ``keep`` may include text columns. A result column replaces a ``keep`` column of the same name.
    """
    texts = [text_col, *other_cols]
    result_types = {f"{name}_fingerprint": "string" for name in texts} | {
        f"{name}_likeness": "double" for name in other_cols
    }
    passthrough_cols = [
        name for name in dict.fromkeys(keep) if name not in result_types
    ]
    schema = df.select(*passthrough_cols).schema
    for name, data_type in result_types.items():
        schema.add(name, data_type)
    selected = df.select(
        *passthrough_cols,
        *(F.col(name).cast("string") for name in texts if name not in passthrough_cols),
    )
    return selected.mapInArrow(
        partial(_compare_batches, scheme, texts, len(passthrough_cols), schema.names),
        schema,
    )


def document_anchors(docs: DataFrame, scheme: Syncmers = Syncmers()) -> DataFrame:
    """Return one row per closed syncmer, with its ``doc_id``, ``start`` byte offset and ``anchor`` hash."""
    return select_id_and_text(docs).mapInArrow(
        partial(_list_anchors, scheme), "doc_id bigint, start bigint, anchor bigint"
    )


def matching_passages(pairs: DataFrame, scheme: Syncmers = Syncmers()) -> DataFrame:
    """Find the passages shared by ``text`` and ``other_text`` for each (``doc_id``, ``other_id``) pair.

    Returns both ids with the ``start``, ``other_start`` and ``length``, in bytes, of each chain of consecutive
    anchors with the same spacing in both texts. The n-th occurrence of a repeated anchor matches its n-th occurrence
    in the other text, falling back to the last. A chain ends less than ``k - s`` bytes inside its passage.
    """
    selected = pairs.select(
        F.col("doc_id").cast("bigint"),
        F.col("other_id").cast("bigint"),
        "text",
        "other_text",
    )
    schema = "doc_id bigint, other_id bigint, start bigint, other_start bigint, length bigint"
    return selected.mapInArrow(partial(_match_pairs, scheme), schema)


def first_matches(docs: DataFrame, scheme: Syncmers = Syncmers()) -> DataFrame:
    """Like ``matching_passages``, but match each anchor against its first occurrence in the whole corpus.

    The first occurrence is in the document with the lowest id, ``other_id``, so a frequent anchor produces one
    match per document rather than one per pair. Overlapping or adjacent anchors with the same shift form a chain.
    Duplicate rows count once, rows that share an id do not match each other, and rows with a null id are ignored.
    """
    anchors = scratch_table(document_anchors(docs.where("doc_id IS NOT NULL"), scheme))
    first_seen = anchors.groupBy("anchor").agg(
        *alias_columns(first="min(struct(doc_id, start))", last_id="max(doc_id)")
    )
    matches = (
        salted_lookup(
            anchors,
            first_seen.where("last_id > first.doc_id").drop("last_id"),
            "anchor",
            "doc_id",
        )
        .where("doc_id > first.doc_id")
        .selectExpr(
            "doc_id",
            "first.doc_id AS other_id",
            "first.start - start AS shift",
            "start AS place",
        )
    )
    diagonal_window = "OVER (PARTITION BY doc_id, other_id, shift ORDER BY place)"
    return (
        matches.selectExpr(
            "*",
            f"if(place - lag(place) {diagonal_window} <= {scheme.k}, NULL, place) AS opening",
        )
        .selectExpr("*", f"max(opening) {diagonal_window} AS start")
        .groupBy("doc_id", "other_id", "shift", "start")
        .agg(*alias_columns(last="max(place)"))
        .select(
            "doc_id",
            "other_id",
            "start",
            *alias_columns(
                other_start="start + shift", length=f"last + {scheme.k} - start"
            ),
        )
    )


def _compare_batches(
    scheme: Syncmers, texts: list[str], n_kept: int, names: list[str], batches: Batches
) -> Batches:
    for block in split_text_batches(batches, _BLOCK_BYTES, texts[0]):
        reference, *others = anchor_sets = [
            scheme.anchor_sets(block[name]) for name in texts
        ]
        rows = range(len(block))
        fingerprints = [
            pa.array([base64.b64encode(column[row].data) for row in rows], pa.string())
            for column in anchor_sets
        ]
        similarities = [
            pa.array([_jaccard(reference[row], other[row]) for row in rows])
            for other in others
        ]
        yield pa.record_batch(
            [*block.columns[:n_kept], *fingerprints, *similarities], names
        )


def _jaccard(a: np.ndarray, b: np.ndarray) -> float:
    union_size = np.count_nonzero(is_run_start(np.sort(np.concatenate([a, b]))))
    return (len(a) + len(b) - union_size) / union_size if union_size else 1.0


def _list_anchors(scheme: Syncmers, batches: Batches) -> Batches:
    for block in split_text_batches(batches, _BLOCK_BYTES):
        hashes, starts = scheme.anchors(block["text"])
        ids = block["doc_id"].take(hashes.owners)
        yield pa.record_batch(
            {"doc_id": ids, "start": starts, "anchor": hashes.values.view(np.int64)}
        )


def _match_pairs(scheme: Syncmers, batches: Batches) -> Batches:
    for block in split_text_batches(batches, _BLOCK_BYTES):
        hashes, starts = scheme.anchors(block["text"])
        other_hashes, other_starts = scheme.anchors(block["other_text"])
        starts, other_starts = RaggedArray(starts, hashes.bounds), RaggedArray(
            other_starts, other_hashes.bounds
        )
        chains = [
            _chain_matches(
                _match_anchors(hashes[row], other_hashes[row]),
                starts[row],
                other_starts[row],
                scheme.k,
            )
            for row in range(len(block))
        ]
        ids = block.select(["doc_id", "other_id"]).take(
            np.repeat(np.arange(len(block)), [len(c) for c in chains])
        )
        yield pa.record_batch(
            [*ids.columns, *np.concatenate(chains).T],
            [*ids.column_names, "start", "other_start", "length"],
        )


def _match_anchors(hashes: np.ndarray, other_hashes: np.ndarray) -> np.ndarray:
    """Return the index of each anchor's match in the other text, or -1 if it has none."""
    order = np.argsort(hashes, kind="stable")
    other_order = np.argsort(other_hashes, kind="stable")
    occurrence = np.argsort(order) - np.searchsorted(hashes[order], hashes)
    first, stop = (
        np.searchsorted(other_hashes[other_order], hashes, side)
        for side in ("left", "right")
    )
    return np.append(other_order, -1)[
        np.where(stop > first, np.minimum(first + occurrence, stop - 1), -1)
    ]


def _chain_matches(
    match_indices: np.ndarray, starts: np.ndarray, other_starts: np.ndarray, k: int
) -> np.ndarray:
    """Return a (start, other_start, length) row for each run of matched anchors on the same diagonal."""
    matched = np.flatnonzero(match_indices >= 0)
    pos = starts[matched]
    other_pos = other_starts[match_indices[matched]]
    is_start = is_run_start(other_pos - pos) | is_run_start(
        matched - np.arange(len(matched))
    )
    return np.stack(
        [
            pos[is_start],
            other_pos[is_start],
            pos[np.roll(is_start, -1)] + k - pos[is_start],
        ],
        axis=1,
    )
