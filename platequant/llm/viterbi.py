"""Batched Viterbi decoding of word sequences, with a constant penalty for switching labels.

All rows advance in lockstep, so one long row would leave most steps nearly idle. However, a label that trails by
the full penalty is best reached by a switch, so path scores quickly converge regardless of the initial state
(Maleki, Musuvathi and Mytkowicz, PPoPP 2014). Long rows are therefore split into segments that also advance in
lockstep. The result is exact.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from platequant.llm.blocks import RaggedArray, lengths_to_offsets, concat_ranges

SEGMENT = 256
_MAX_CONSECUTIVE_SEGMENTS = 256


def viterbi_decode(
    words: RaggedArray,
    scores: np.ndarray,
    switch_penalty: float,
    segment: int = SEGMENT,
) -> np.ndarray:
    """Return the Viterbi path for each row of word ids, given the score of each distinct word for each label.

    Ties prefer keeping the current label, then the lowest label index. ``segment`` does not affect the result.
    """
    n_words = len(words.values)
    n_labels = scores.shape[1]
    keeps_label = np.empty((n_words, n_labels), bool)
    best_labels = np.empty(n_words, np.intp)
    labels = np.empty_like(best_labels)

    def forward(path_scores: np.ndarray, positions: np.ndarray) -> None:
        path_scores += scores.take(words.values[positions], axis=0)
        best_labels[positions] = best_label = path_scores.argmax(axis=1)
        path_scores -= path_scores[np.arange(len(positions)), best_label][:, None]
        keeps_label[positions] = path_scores >= -switch_penalty
        np.maximum(path_scores, -switch_penalty, out=path_scores)

    def backtrack(next_labels: np.ndarray, positions_from_end: np.ndarray) -> None:
        positions = n_words - 1 - positions_from_end
        label = next_labels[:, 0]
        labels[positions] = label[:] = np.where(
            keeps_label[positions, label], label, best_labels[positions]
        )

    segmented_scan(words.lengths, np.zeros(n_labels), forward, segment)
    # Start backtracking from the highest-scoring label at each row's last word.
    keeps_label[words.bounds[1:][words.lengths > 0] - 1] = False
    segmented_scan(words.lengths[::-1], np.zeros(1, np.intp), backtrack, segment)
    return labels


def segmented_scan(
    lengths: np.ndarray,
    initial_state: np.ndarray,
    step_fn: Callable[[np.ndarray, np.ndarray], None],
    segment: int = SEGMENT,
) -> None:
    """Run a stateful scan over each of the concatenated rows. ``step_fn(states, positions)`` updates states in place.

    Each segment starts speculatively from ``initial_state`` and is rerun whenever its start state differs from the
    previous segment's end state, so the last visit to each position uses the correct state. In the worst case, only
    one segment per row converges in each pass, which takes as many steps as scanning the unsplit row.
    """
    segment_size = max(segment, -(-lengths.max(initial=0) // _MAX_CONSECUTIVE_SEGMENTS))
    n_segments = -(-lengths // segment_size)
    segment_indices = concat_ranges(0, n_segments)
    starts = (
        np.repeat(lengths_to_offsets(lengths)[:-1], n_segments)
        + segment_size * segment_indices
    )
    sizes = np.diff(starts, append=lengths.sum())
    has_next = np.roll(segment_indices, -1) > 0
    start_states = np.tile(initial_state, (len(starts), 1))
    stale = np.arange(len(starts))
    while len(stale):
        # Sort longest first so that the active segments always form a prefix.
        stale = stale[np.argsort(-sizes[stale])]
        states = start_states[stale]
        positions = starts[stale]
        for step, n_active in enumerate(
            np.searchsorted(-sizes[stale], -np.arange(sizes[stale[0]])).tolist()
        ):
            step_fn(states[:n_active], positions[:n_active] + step)
        state_changed = has_next[stale] & (
            states != start_states.take(stale + 1, axis=0, mode="clip")
        ).any(axis=1)
        stale = stale[state_changed] + 1
        start_states[stale] = states[state_changed]
