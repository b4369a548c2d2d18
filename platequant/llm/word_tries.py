"""Assign node IDs for a vocabulary's forward and reversed tries without building either on a single machine.

In sorted order, a word shares nodes with the previous word along their common prefix and creates new nodes after
that. A running count of new nodes, level by level, gives the IDs. Both steps are running aggregates over range
partitions, so common prefixes do not cause skew, and the cost per word is bounded by its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from platequant.functions.columns import alias_columns
from platequant.plans.sequences import (
    next_row,
    place,
    previous_row,
    sum_before,
    with_running_aggregates,
)
from platequant.plans.workspace import scratch_table


def trie_paths(words: DataFrame) -> DataFrame:
    """Compute the forward and reversed trie paths of distinct words (``word_id``, ``word``).

    Returns ``word_id``, ``place`` (rank in code-point order), ``prefixes`` and ``suffixes``.
    ``prefixes[i]`` is the node ID for the word's first ``i`` code points and ``suffixes[i]`` for its last ``i``.
    Two words share a node if and only if they match up to that depth. Each path is truncated after the last node
    shared with another word.
    """
    bidirectional = words.selectExpr(
        "word_id", "stack(2, true, word, false, reverse(word)) AS (is_forward, letters)"
    )
    aggregates = {
        "place": place(),
        "above": previous_row("letters"),
        "below": next_row("letters"),
    }
    prefix_lengths = with_running_aggregates(
        bidirectional, ["is_forward"], ["letters"], **aggregates
    ).select(
        "word_id",
        "is_forward",
        "place",
        *alias_columns(
            n_above=_common_prefix_length("above"),
            n_below=_common_prefix_length("below"),
        ),
    )
    path_nodes = (
        scratch_table(prefix_lengths)
        .selectExpr("*", "explode(sequence(0, greatest(n_above, n_below))) AS depth")
        .selectExpr(
            "word_id", "is_forward", "place", "depth", "int(depth > n_above) AS opens"
        )
    )
    numbered_nodes = with_running_aggregates(
        path_nodes, ["is_forward"], ["depth", "place"], n_opened=sum_before("opens")
    )
    # Node IDs increase with depth, so sorting a word's nodes restores their path order.
    return numbered_nodes.groupBy("word_id").agg(
        *alias_columns(
            place="min(place) FILTER (WHERE is_forward)",
            prefixes="sort_array(collect_list(n_opened + opens) FILTER (WHERE is_forward))",
            suffixes="sort_array(collect_list(n_opened + opens) FILTER (WHERE NOT is_forward))",
        )
    )


def _common_prefix_length(neighbour_col: str) -> str:
    """Return SQL for the number of leading code points shared with a distinct neighbour, or 0 if there is none."""
    char_matches = f"zip_with(split(letters, ''), split({neighbour_col}.letters, ''), (own, other) -> own <=> other)"
    return f"coalesce(int(array_position({char_matches}, false)) - 1, 0)"
