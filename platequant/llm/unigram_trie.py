"""Find the best unigram segmentation of many pre-tokens, using dynamic programming over a shared trie.

A unigram tokenizer (Kudo, ACL 2018) segments each pre-token into the pieces with the highest total log
probability. The forward score of a prefix, the best total over its segmentations, depends only on that prefix.
Pre-tokens are therefore inserted into a trie, where each node is scored once regardless of how many share it,
and a pre-token's terminal node gives its token count. The trie is built breadth-first. Each level depends only
on the previous one, so earlier levels are discarded.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from platequant.llm.blocks import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    is_run_start,
)

UNKNOWN_PENALTY = 10.0
MIN_LEVEL_WIDTH = 32

_CODE_POINT_BITS = 21
_FIRST_POINT_BY_BYTES = [0, 0x80, 0x800, 0x10000]


class BestSegmentations(NamedTuple):
    """The token count and score of each pre-token, and the total number of trie nodes scored."""

    counts: np.ndarray
    scores: np.ndarray
    n_nodes: int


@dataclass(frozen=True)
class _Level:
    """The trie nodes at one depth. ``bounds`` delimits each node's partial piece matches, longest first.

    Each match stores its automaton state, and the forward score and token count at its start. The last match is
    the empty piece, which therefore holds the node's own score and count.
    """

    bounds: np.ndarray
    states: np.ndarray
    scores: np.ndarray
    counts: np.ndarray


class UnigramModel:
    """Pieces and their log probabilities, stored as an automaton with one state per prefix (0 is the empty prefix).

    Out-of-vocabulary characters fall back to one token per UTF-8 byte. Ties between segmentations go to the
    one with the longest final piece.
    """

    def __init__(self, scores: Mapping[str, float]) -> None:
        unique_prefixes = {
            piece[: i + 1] for piece in scores for i in range(len(piece))
        }
        # This ordering keeps the edges sorted and makes the n-th edge lead to state n.
        prefixes = [
            "",
            *sorted(unique_prefixes, key=lambda prefix: (len(prefix), prefix)),
        ]
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        edges = [
            -1,
            *(
                states[prefix[:-1]] << _CODE_POINT_BITS | ord(prefix[-1])
                for prefix in prefixes[1:]
            ),
        ]
        self._edges = np.array(edges)
        self._state_after = {edge: state for state, edge in enumerate(edges)}
        self._piece_scores = np.array(
            [scores.get(prefix, -math.inf) for prefix in prefixes]
        )
        self._unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY

    def best_cuts(
        self, pretokens: pa.Array, narrowest_level: int = MIN_LEVEL_WIDTH
    ) -> BestSegmentations:
        """Score the best segmentation of each pre-token. Pre-tokens must be non-empty, valid UTF-8.

        Once fewer than ``narrowest_level`` remain, they are finished one at a time, which gives the same result.
        """
        order = pc.sort_indices(pretokens).to_numpy()
        words = _code_points(pretokens.take(order))
        counts = np.empty(len(words), np.int64)
        scores = np.empty(len(words))
        n_nodes = 0
        level = _Level(np.array([0, 1]), np.array([0]), np.array([0.0]), np.array([0]))
        rows = np.arange(len(words))
        nodes = np.zeros(len(words), np.int64)
        depth = 0
        while len(rows) >= max(1, narrowest_level):
            positions = words.bounds[rows] + depth
            code_points = words.values[positions]
            # After sorting, pre-tokens that share a prefix are adjacent.
            is_new_node = is_run_start(nodes) | is_run_start(code_points)
            level = self._children(level, nodes[is_new_node], code_points[is_new_node])
            nodes = np.cumsum(is_new_node) - 1
            is_terminal = positions + 1 == words.bounds[rows + 1]
            finished = order[rows[is_terminal]]
            terminals = level.bounds[nodes[is_terminal] + 1] - 1
            counts[finished], scores[finished] = (
                level.counts[terminals],
                level.scores[terminals],
            )
            rows = rows[~is_terminal]
            nodes = nodes[~is_terminal]
            depth = depth + 1
            n_nodes += len(level.bounds) - 1
        for row, node in zip(rows, nodes, strict=True):
            scores[order[row]], counts[order[row]] = self._follow(
                level, node, words[row][depth:].data
            )
            n_nodes += len(words[row]) - depth
        return BestSegmentations(counts, scores, n_nodes)

    def _children(
        self, level: _Level, parents: np.ndarray, code_points: np.ndarray
    ) -> _Level:
        """Build the next trie level by extending each parent with its corresponding code point."""
        # Each child has one candidate per partial match of its parent, plus a final unknown-character fallback.
        n_candidates = np.diff(level.bounds)[parents] + 1
        candidates = RaggedArray.of_lengths(
            concat_ranges(level.bounds[parents], n_candidates), n_candidates
        )
        first = candidates.bounds[:-1]
        last = candidates.bounds[1:] - 1
        candidates.values[last] -= 1
        scores = level.scores[candidates.values]
        counts = level.counts[candidates.values]
        edges = level.states[candidates.values] << _CODE_POINT_BITS | np.repeat(
            code_points, n_candidates
        )
        edges[last] = self._edges[0]
        states = np.searchsorted(self._edges, edges, "right") - 1
        has_transition = self._edges[states] == edges

        totals = np.where(has_transition, scores + self._piece_scores[states], -np.inf)
        n_tokens = counts + 1
        totals[last] = scores[last] + self._unknown
        n_tokens[last] = counts[last] + np.searchsorted(
            _FIRST_POINT_BY_BYTES, code_points, "right"
        )
        scores[last] = best_scores = np.maximum.reduceat(totals, first)
        best_indices = np.where(
            totals == np.repeat(best_scores, n_candidates),
            np.arange(len(totals)),
            len(totals),
        )
        counts[last] = n_tokens[np.minimum.reduceat(best_indices, first)]
        active = np.flatnonzero(has_transition)
        return _Level(
            lengths_to_offsets(candidates.sums(has_transition)),
            states[active],
            scores[active],
            counts[active],
        )

    def _follow(
        self, level: _Level, node: int, code_points: Iterable[int]
    ) -> tuple[float, int]:
        """Traverse a single branch below ``node`` in constant memory and return its final score and token count."""
        span = slice(*level.bounds[node : node + 2])
        matches = list(
            zip(
                *(
                    array[span].tolist()
                    for array in (level.states, level.scores, level.counts)
                ),
                strict=True,
            )
        )
        for code_point in code_points:
            _, node_score, node_count = matches[-1]
            matches = [
                (next_state, score, count)
                for state, score, count in matches
                if (
                    next_state := self._state_after.get(
                        state << _CODE_POINT_BITS | code_point
                    )
                )
            ]
            candidates = [
                (score + self._piece_scores.item(state), count + 1)
                for state, score, count in matches
            ]
            candidates.append(
                (node_score + self._unknown, node_count + len(chr(code_point).encode()))
            )
            matches.append((0, *max(candidates, key=itemgetter(0))))
        return matches[-1][1:]


def _code_points(texts: pa.Array) -> RaggedArray:
    data = RaggedArray.of_bytes(texts)
    code_points = np.frombuffer(
        data.values.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    return RaggedArray.of_lengths(code_points, data.sums(data.values & 0xC0 != 0x80))
