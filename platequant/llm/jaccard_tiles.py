"""Exact Jaccard verification within candidate blocks, using tiles of bounded size.

Each block member is a row with ``doc_id``, ``block``, ``n_shingles``, ``shingles`` (sorted 64-bit hashes),
``weight``, and ``n_chunks`` (the number of chunks in its block). A tile is one chunk of a block or a pair of chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platequant.llm.blocks import (
    Batches,
    RaggedArray,
    batch_by_size,
    mix64,
    is_run_start,
)
from platequant.llm.partenum import PartEnum
from platequant.plans.components import local_connected_components
from platequant.sources.files import to_spark_schema

CHUNK_SHINGLES = 500_000
CHUNK_DOCS = 800
CHUNK_ID_EXPR = "pmod(xxhash64(doc_id), n_chunks)"
_MAX_MATRIX_CELLS = 1 << 22
_MIN_HUB_DEGREE = 2

_EDGE_SCHEMA = pa.schema([("a", pa.int64()), ("b", pa.int64())])
_HUB_SCHEMA = pa.schema([("doc_id", pa.int64())])
_PAIR_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("other_id", pa.int64()), ("jaccard", pa.float64())]
)


@dataclass(frozen=True)
class _Tile:
    """The document ids in a tile and the pairs that meet the similarity threshold."""

    ids: np.ndarray
    left: np.ndarray
    right: np.ndarray
    jaccard: np.ndarray


def weight(chunk_docs: int) -> Column:
    """Return the fraction of a chunk's capacity that a shingle set uses."""
    return F.greatest(
        F.least(F.col("n_shingles") / CHUNK_SHINGLES, F.lit(0.5)), F.lit(1 / chunk_docs)
    )


def find_pairs_within_blocks(members: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return all similar pairs within each block as ``doc_id``, a greater ``other_id``, and ``jaccard``."""
    tiles = _replicate_to_tiles(members, F.expr(CHUNK_ID_EXPR), F.col("n_chunks"))
    return (
        _verify(tiles, scheme, _get_tile_pairs, _PAIR_SCHEMA)
        .where("doc_id < other_id")
        .distinct()
    )


def find_hubs(members: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return the ``doc_id`` of the highest-degree member of each cluster found in a block's first chunk."""
    return _verify(
        members.selectExpr("*", f"{CHUNK_ID_EXPR} AS tile").where("tile = 0"),
        scheme,
        _get_tile_hubs,
        _HUB_SCHEMA,
    )


def find_edges_within_chunks(
    members: DataFrame, scheme: PartEnum, pivots: DataFrame | None = None
) -> DataFrame:
    """Return an edge from each member ``a`` to the minimum id ``b`` of its connected component within its chunk.

    Members whose ``doc_id`` is in ``pivots`` are replicated to every chunk of their block. They link components
    across chunks, so even a very large cluster of near-duplicates needs only this one pass.
    """
    tiles = members.selectExpr("*", f"{CHUNK_ID_EXPR} AS tile")
    if pivots is not None:
        pivot_members = members.join(pivots, "doc_id", "left_semi")
        tiles = tiles.unionByName(
            pivot_members.selectExpr("*", "explode(sequence(0, n_chunks - 1)) AS tile")
        )
    return _verify(tiles, scheme, _get_tile_spanning_edges, _EDGE_SCHEMA)


def find_loose_member_edges(members: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return edges ``a``, ``b`` that preserve the connectivity of all similar pairs with an ``is_loose`` member.

    Emits one edge per member and tile. Members carry their block's ``loose_weight`` and ``total_weight``
    instead of ``n_chunks``.
    """
    with_chunk_counts = members.selectExpr(
        "*",
        "ceil(loose_weight) AS n_loose",
        "ceil(total_weight - loose_weight) AS n_others",
    )
    tiles = _replicate_to_tiles(
        with_chunk_counts,
        chunk=F.expr(
            "if(is_loose, pmod(xxhash64(doc_id), n_loose), n_loose + pmod(xxhash64(doc_id), n_others))"
        ),
        n_partners=F.expr("if(is_loose, n_loose + n_others, n_loose)"),
    )
    return _verify(tiles, scheme, _get_tile_spanning_edges, _EDGE_SCHEMA).select(
        "a", "b"
    )


def _replicate_to_tiles(
    members: DataFrame, chunk: Column, n_partners: Column
) -> DataFrame:
    """Replicate each member to every tile that pairs its chunk with one of the first ``n_partners`` chunks."""
    replicated = members.withColumn("chunk", chunk).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    tile = "(least(chunk, partner) << 32) + greatest(chunk, partner)"
    return replicated.selectExpr("*", f"{tile} AS tile")


def _verify(
    tiles: DataFrame,
    scheme: PartEnum,
    report: Callable[[_Tile], tuple],
    schema: pa.Schema,
) -> DataFrame:
    return (
        tiles.select("block", "tile", "doc_id", "shingles")
        .repartition("block", "tile")
        .sortWithinPartitions("block", "tile", "doc_id")
        .mapInArrow(
            partial(_map_tiles, scheme, report, schema), to_spark_schema(schema)
        )
    )


def _map_tiles(
    scheme: PartEnum,
    report: Callable[[_Tile], tuple],
    schema: pa.Schema,
    batches: Batches,
) -> Batches:
    for results in batch_by_size(
        map(report, _iter_tiles(scheme, batches)),
        10_000,
        lambda columns: 1 + len(columns[0]),
    ):
        yield pa.record_batch(
            [np.concatenate(column) for column in zip(*results, strict=True)], schema
        )


def _iter_tiles(scheme: PartEnum, batches: Batches) -> Iterator[_Tile]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, group in groupby(rows, itemgetter("block", "tile")):
        ids, packed_shingles = zip(
            *map(itemgetter("doc_id", "shingles"), group), strict=True
        )
        sizes = np.array([len(shingles) // 8 for shingles in packed_shingles])
        intersection_sizes = compute_intersection_sizes(
            RaggedArray.of_lengths(
                np.frombuffer(b"".join(packed_shingles), np.uint64), sizes
            )
        )
        union_sizes = sizes[:, None] + sizes - intersection_sizes
        left, right = np.nonzero(
            np.triu(scheme.is_met(intersection_sizes, union_sizes), 1)
        )
        yield _Tile(
            np.array(ids, np.int64),
            left,
            right,
            intersection_sizes[left, right] / union_sizes[left, right],
        )


def _get_tile_spanning_edges(tile: _Tile) -> tuple:
    roots = local_connected_components(tile.left, tile.right, len(tile.ids))
    return tile.ids, tile.ids[roots]


def _get_tile_hubs(tile: _Tile) -> tuple:
    roots = local_connected_components(tile.left, tile.right, len(tile.ids))
    degrees = np.bincount(np.concatenate([tile.left, tile.right]), minlength=len(roots))
    order = np.lexsort([-degrees, roots])
    return (
        tile.ids[
            order[is_run_start(roots[order]) & (degrees[order] >= _MIN_HUB_DEGREE)]
        ],
    )


def _get_tile_pairs(tile: _Tile) -> tuple:
    return tile.ids[tile.left], tile.ids[tile.right], tile.jaccard


def compute_intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the sets' incidence matrix by its transpose.

    Elements that occur in exactly the same sets, such as the shingles of a common passage, share one weighted column.
    """
    order = np.argsort(sets.values)
    postings = RaggedArray(
        sets.owners[order],
        np.append(np.flatnonzero(is_run_start(sets.values[order])), len(order)),
    )
    posting_hashes = postings.sums(mix64(np.arange(1, len(sets) + 1))[postings.values])
    _, unique_indices, weights = np.unique(
        posting_hashes, return_index=True, return_counts=True
    )

    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    exact_dtype = np.float32 if sets.lengths.max() < 1 << 24 else np.float64
    width = max(1, _MAX_MATRIX_CELLS // len(sets))
    for start in range(0, len(unique_indices), width):
        columns = postings.take(unique_indices[start : start + width])
        incidence = np.zeros((len(sets), len(columns)), exact_dtype)
        incidence[columns.values, columns.owners] = 1
        intersection_sizes += (
            (incidence * weights[start : start + width].astype(exact_dtype))
            @ incidence.T
        ).astype(np.int64)
    return intersection_sizes
