"""Link near duplicates in blocks too large for all-pairs verification, such as pages built from one template.

Such pages share most PartEnum signatures even when few of them are similar. Each set is therefore also represented
by its template diff: the template shingles it lacks, plus the shingles it adds. Two sets differ exactly where their
diffs do, so the results in ``rare_shingles`` also apply to diff elements, of which there are far fewer.

The first pass verifies each chunk against a few pivots and connects every large cluster of near duplicates. One
pivot is the member with the minimum excess: any two similar sets with disjoint diffs are both similar to it. The
second pass compares members that are not yet connected, grouped by their rarest diff elements or shingles. No link
is missed, regardless of which template is chosen.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from platequant.functions.columns import alias_columns
from platequant.llm.blocks import RaggedArray, mix64
from platequant.llm.jaccard_tiles import (
    CHUNK_ID_EXPR,
    find_hubs,
    find_loose_member_edges,
    find_edges_within_chunks,
)
from platequant.llm.partenum import PartEnum
from platequant.llm.rare_shingles import (
    SINGLETON_ELEMENTS,
    MEMBER_COLUMNS,
    find_candidate_groups,
)
from platequant.plans.components import connected_components
from platequant.plans.grouping import DISTRIBUTED_GROUPING
from platequant.plans.keys import salted_lookup
from platequant.plans.workspace import scratch_table

_BLOCK_MEMBER_COLUMNS = [*MEMBER_COLUMNS, "block", "n_chunks"]


def link_large_blocks(
    members: DataFrame, shingle_groups: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all similar pairs within the blocks."""
    diffs = _template_diffs(members, scheme)
    min_excess_ids = (
        diffs.groupBy("block")
        .agg(*alias_columns(doc_id="min(struct(excess, doc_id)).doc_id"))
        .select("doc_id")
    )
    first_pass_edges = find_edges_within_chunks(
        members, scheme, pivots=min_excess_ids.union(find_hubs(members, scheme))
    )
    components = connected_components(first_pass_edges).toDF("doc_id", "component")

    labeled = diffs.join(components, "doc_id", "left")
    labeled = labeled.selectExpr(
        *diffs.columns, "coalesce(component, doc_id) AS component"
    )
    block_aggs = alias_columns(
        least_excess="min(excess)", is_settled="min(component) = max(component)"
    )
    unresolved_blocks = (
        labeled.groupBy("block").agg(*block_aggs).where("NOT is_settled")
    )
    pending = scratch_table(
        salted_lookup(labeled, unresolved_blocks, "block", "doc_id")
    )
    if pending.isEmpty():
        return components.toDF("a", "b")

    block_groups = pending.selectExpr(
        *MEMBER_COLUMNS, "block AS group", "true AS is_host"
    )
    groups = _select_cheapest_grouping(
        [block_groups, shingle_groups, find_candidate_groups(pending, scheme)], pending
    )
    regrouped = members.select("doc_id", "set_id", "shingles").join(
        groups, ["doc_id", "set_id"]
    )
    return find_loose_member_edges(regrouped, scheme).union(components)


def _template_diffs(members: DataFrame, scheme: PartEnum) -> DataFrame:
    """Replace each member's ``shingles`` with its template diff and add its ``excess``.

    A block's template is the set of shingles present in a majority of the members of its first chunk.
    """
    chunks = members.selectExpr(
        *_BLOCK_MEMBER_COLUMNS, "shingles", f"{CHUNK_ID_EXPR} AS chunk"
    )
    schema = "block bigint, n_chunks bigint, shingles binary"
    templates = (
        chunks.where("chunk = 0").groupBy("block").applyInArrow(_build_template, schema)
    )
    chunk_templates = templates.selectExpr(
        "block", "shingles", "explode(sequence(0, n_chunks - 1)) AS chunk"
    )
    cogrouped = chunks.groupBy("block", "chunk").cogroup(
        chunk_templates.groupBy("block", "chunk")
    )
    schema = f"{members.select(_BLOCK_MEMBER_COLUMNS).schema.toDDL()}, excess bigint, n_shingles bigint, shingles binary"
    return scratch_table(
        cogrouped.applyInArrow(
            lambda rows, template: _diff_against_template(rows, template, scheme),
            schema,
        )
    )


def _select_cheapest_grouping(
    groupings: list[DataFrame], members: DataFrame
) -> DataFrame:
    """Select the grouping that needs the fewest tiles for each block. Every grouping must cover all linked pairs.

    Returns one row per membership, with the group id as ``block``, the group's ``loose_weight`` and ``total_weight``,
    and ``is_loose``, which flags members that must be compared with the whole group. These are the hosts, or the
    members outside the heaviest component if their total weight is lower. Already connected groups are omitted.
    """
    tagged_groupings = (
        grouping.selectExpr(
            *MEMBER_COLUMNS, "is_host", f"{i} AS way", f"xxhash64({i}, group) AS group"
        )
        for i, grouping in enumerate(groupings)
    )
    labels = members.select("doc_id", "set_id", "block", "component")
    memberships = scratch_table(
        reduce(DataFrame.union, tagged_groupings).join(labels, ["doc_id", "set_id"])
    )

    group_aggs = alias_columns(
        total_weight="sum(weight)",
        hosts="sum(hosts)",
        heaviest="max(struct(weight, component))",
    )
    loose_weight = "if(total_weight > 1, least(hosts, total_weight - heaviest.weight), total_weight)"
    groups = (
        memberships.groupBy("block", "way", "group", "component")
        .agg(*alias_columns(weight="sum(weight)", hosts="sum(weight * int(is_host))"))
        .groupBy("block", "way", "group")
        .agg(*group_aggs, *alias_columns(n_components="count(*)"))
        .where("n_components > 1")
        .selectExpr("*", f"{loose_weight} AS loose_weight")
    )
    cost = "total_weight * if(total_weight > 1, 1 + loose_weight, 1)"
    costs = ", ".join(
        f"struct(sum(if(way = {i}, {cost}, 0)) AS cost, {i} AS way)"
        for i in range(len(groupings))
    )
    selected = (
        DISTRIBUTED_GROUPING.attach(groups, ["block"], cheapest=f"least({costs})")
        .where("way = cheapest.way")
        .drop("block")
    )

    is_loose = "total_weight <= 1 OR if(loose_weight = hosts, is_host, component != heaviest.component)"
    return salted_lookup(memberships, selected, "group", "doc_id").selectExpr(
        "doc_id",
        "set_id",
        "group AS block",
        f"{is_loose} AS is_loose",
        "loose_weight",
        "total_weight",
    )


def _build_template(rows: pa.Table) -> pa.Table:
    shingles, doc_freqs = np.unique(_unpack_shingles(rows).values, return_counts=True)
    template = pa.array([shingles[2 * doc_freqs > len(rows)].tobytes()])
    return rows.select(["block", "n_chunks"])[:1].append_column("shingles", template)


def _unpack_shingles(rows: pa.Table) -> RaggedArray:
    return RaggedArray.of_bytes(rows["shingles"].combine_chunks(), np.uint64)


def _diff_against_template(
    rows: pa.Table, template: pa.Table, scheme: PartEnum
) -> pa.Table:
    """Compute the symmetric difference between each shingle set and the template.

    Diff elements are hashed with the block id so that they are counted separately per block. Missing template
    shingles are encoded as singleton elements.
    """
    sets = _unpack_shingles(rows)
    template_shingles = _unpack_shingles(template).values
    row_diffs = [
        np.setxor1d(sets[row], template_shingles, assume_unique=True)
        for row in range(len(sets))
    ]
    diffs = RaggedArray.of_lengths(
        np.concatenate([template_shingles[:0], *row_diffs]),
        [len(diff) for diff in row_diffs],
    )
    hashes = mix64(
        diffs.values + rows["block"].to_numpy().view(np.uint64)[diffs.owners]
    )
    hashes[np.isin(diffs.values, template_shingles)] %= SINGLETON_ELEMENTS
    return (
        rows.select(_BLOCK_MEMBER_COLUMNS)
        .append_column("excess", pa.array(scheme.excess(diffs.lengths, sets.lengths)))
        .append_column("n_shingles", pa.array(diffs.lengths))
        .append_column("shingles", RaggedArray(hashes, diffs.bounds).to_binary())
    )
