"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the connected node with the smallest hash. This shrinks any graph by a constant
factor in expectation, so long chains take logarithmically many iterations and the data never grows.
Like a map-side combiner, each task first finds components within a bounded batch of edges, saving most iterations.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from platequant.functions.columns import alias_columns
from platequant.plans.keys import salted_lookup
from platequant.plans.workspace import scratch_table

MAX_EDGES_IN_MEMORY = 500_000


def connected_components(
    edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Given edges ``(a, b)``, label each connected ``node`` with a representative node as its ``component``."""
    contractions: list[DataFrame] = []
    while True:
        edges = scratch_table(
            edges.where("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        n_partitions = max(1, math.ceil(edges.count() / edges_in_memory))
        mapping = scratch_table(
            _find_representatives(
                edges.coalesce(n_partitions), len(contractions), edges_in_memory
            )
        )
        if n_partitions == 1:
            break
        contractions.append(mapping)
        for end, other in ("ab", "ba"):
            edges = salted_lookup(
                edges, mapping.toDF(end, "leader"), end, other
            ).selectExpr(f"leader AS {end}", other)

    components = mapping.toDF("node", "component")
    for mapping in reversed(contractions):
        joined = salted_lookup(
            mapping, components.toDF("leader", "component"), "leader", "node", "left"
        )
        components = scratch_table(
            joined.selectExpr("node", "coalesce(component, leader) AS component")
        )
    return components


def local_connected_components(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the smallest node ID in each node's component, given in-memory edges and 0-based node IDs."""
    parents = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        src, dst = parents[src], parents[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return parents


def _find_representatives(
    edges: DataFrame, seed: int, edges_in_memory: int
) -> DataFrame:
    """Map each node to the smallest-hash node that any task found it connected to, including itself."""
    node_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.selectExpr(
            "a", "b", f"xxhash64({seed}, a) AS hash_a", f"xxhash64({seed}, b) AS hash_b"
        )
        .mapInArrow(
            partial(_propose_representatives, edges_in_memory),
            f"node {node_type}, hash bigint, leader {node_type}",
        )
        .groupBy("node")
        .agg(*alias_columns(leader="min(struct(hash, leader)).leader"))
    )


def _propose_representatives(
    edges_in_memory: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) > edges_in_memory:
            edges = pa.concat_batches(buffer)
            yield _local_representatives(edges[:edges_in_memory])
            buffer = [edges[edges_in_memory:]]
    if buffer:
        yield _local_representatives(pa.concat_batches(buffer))


def _local_representatives(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    node_ids = nodes.indices.to_numpy()
    hashes = np.empty(len(nodes.dictionary), np.int64)
    hashes[node_ids] = np.concatenate([edges["hash_a"], edges["hash_b"]])
    hash_order = np.argsort(hashes)
    ranks = np.argsort(hash_order)
    roots = hash_order[
        local_connected_components(*np.split(ranks[node_ids], 2), len(ranks))[ranks]
    ]
    return pa.record_batch(
        {
            "node": nodes.dictionary,
            "hash": hashes[roots],
            "leader": nodes.dictionary.take(roots),
        }
    )
