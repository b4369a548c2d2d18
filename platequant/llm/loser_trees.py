"""K-way merge of sorted string runs using loser trees that skip known common prefixes.

Each tree entry is an offset-value code (Conner 1977; Ng and Kakehi 2008): the number of leading words its string
shares with the string it lost to, and the first word that differs. Two entries being compared are both encoded
relative to the last output string, so the smaller code wins and the loser's code stays valid. The strings
themselves are compared only when the codes are equal, starting after the known common prefix.

The runs are range-partitioned by common splitters into lanes, each with its own tree. All trees advance in
lockstep, so a single NumPy operation performs one comparison in every lane.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from platequant.llm.blocks import lengths_to_offsets

WORD_BYTES = 4
MAX_WIDTH = 126 * WORD_BYTES
_ROWS_PER_LANE = 128
_SAMPLES_PER_LANE = 12

# Each entry packs the remaining word count (7 bits), the first remaining word (32) and the row index (24) into an int64.
_ROW_BITS = 24
_ROW_MASK = (1 << _ROW_BITS) - 1
_OFFSET_SHIFT = 56
_EXHAUSTED = np.iinfo(np.int64).max


def as_byte_strings(keys: np.ndarray) -> np.ndarray:
    """View the rows of a byte matrix as fixed-width strings that NumPy sorts and searches bytewise."""
    return keys.view(f"S{keys.shape[1]}").ravel()


def common_prefix_lengths(keys: np.ndarray, other_keys: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in bytes, of corresponding rows of two matrices."""
    mismatches = keys != other_keys
    first_mismatch = mismatches.argmax(axis=1)
    return np.where(
        (first_mismatch > 0) | mismatches[:, 0], first_mismatch, keys.shape[1]
    )


def merge_runs(
    keys: np.ndarray, lcp: np.ndarray, run_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the permutation that merges the sorted runs, and the LCP array of the merged keys.

    ``keys`` holds one string per row, and ``lcp`` its common prefix length in bytes with the previous key in its run.
    """
    if len(keys) > _ROW_MASK:
        raise ValueError(f"at most {_ROW_MASK} strings can be merged at once")
    if len(run_bounds) <= 2:
        return np.arange(len(keys)), lcp
    lane_bounds = _compute_lane_boundaries(as_byte_strings(keys), run_bounds)
    sizes = np.diff(lane_bounds, axis=0).sum(axis=1)
    lane_starts = lengths_to_offsets(sizes)[:-1]
    longest_first = np.argsort(-sizes)
    forest = _LoserTreeForest(
        keys,
        lcp,
        run_bounds,
        lane_bounds[:-1][longest_first],
        lane_bounds[1:][longest_first],
    )

    merged = np.empty(len(keys), np.int64)
    output_offsets = lane_starts[longest_first]
    for step, n_lanes in enumerate(
        np.searchsorted(-sizes[longest_first], -np.arange(sizes.max())).tolist()
    ):
        merged[output_offsets[:n_lanes] + step] = forest.pop(n_lanes)

    order = merged & _ROW_MASK
    merged_lcp = forest.shared_bytes(merged)
    boundaries = lane_starts[(sizes > 0) & (lane_starts > 0)]
    merged_lcp[boundaries] = common_prefix_lengths(
        keys[order[boundaries]], keys[order[boundaries - 1]]
    )
    merged_lcp[0] = 0
    return order, merged_lcp


def _compute_lane_boundaries(strings: np.ndarray, run_bounds: np.ndarray) -> np.ndarray:
    """Return the split position for each splitter (row) and run (column), including each run's start and end.

    Ties are broken by row index, so heavily duplicated strings do not all land in one lane.
    """
    stride = max(_ROWS_PER_LANE, len(run_bounds)) // _SAMPLES_PER_LANE
    rows = (
        stride
        * np.argsort(strings[::stride], kind="stable")[
            _SAMPLES_PER_LANE::_SAMPLES_PER_LANE
        ]
    )
    splitters = strings[rows]
    inner_bounds = [
        rows.clip(
            *(
                start + np.searchsorted(strings[start:stop], splitters, side)
                for side in ("left", "right")
            )
        )
        for start, stop in pairwise(run_bounds.tolist())
    ]
    return np.vstack([run_bounds[:-1], np.transpose(inner_bounds), run_bounds[1:]])


class _LoserTreeForest:
    """One loser tree per lane, with a leaf for the lane's slice of each run."""

    def __init__(
        self,
        keys: np.ndarray,
        lcp: np.ndarray,
        run_bounds: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> None:
        n_lanes, n_runs = starts.shape
        self._n_words = keys.shape[1] // WORD_BYTES
        self._words = np.zeros((len(keys) + 2) * self._n_words, np.uint32)
        self._words[: len(keys) * self._n_words] = keys.view(">u4").ravel()
        self._words_from = sliding_window_view(self._words, self._n_words)
        self._height = (n_runs - 1).bit_length()
        self._leaves = np.repeat(
            np.arange(n_runs) + (1 << self._height), np.diff(run_bounds)
        )
        self._roots = np.arange(n_lanes) << self._height

        self._successors = np.roll(
            self._entries(np.arange(len(keys)), lcp // WORD_BYTES), -1
        )
        self._successors[stops[stops > starts] - 1] = _EXHAUSTED

        level = np.full((n_lanes, 1 << self._height), _EXHAUSTED)
        level[:, :n_runs] = np.where(
            stops > starts, self._entries(starts, np.int64(0)), _EXHAUSTED
        )
        losers = np.empty_like(level)
        while n_nodes := level.shape[1] // 2:
            level_winners, level_losers = self._play(
                level[:, ::2].ravel(), level[:, 1::2].ravel()
            )
            level, losers[:, n_nodes : 2 * n_nodes] = level_winners.reshape(
                n_lanes, -1
            ), level_losers.reshape(n_lanes, -1)
        self._winners = level.ravel()
        self._losers = losers.ravel()

    def pop(self, n_lanes: int) -> np.ndarray:
        """Pop the minimum entry of each of the first ``n_lanes`` lanes and replay its successor from leaf to root."""
        popped = self._winners[:n_lanes]
        rows = popped & _ROW_MASK
        candidates = self._successors[rows]
        nodes = self._leaves[rows]
        roots = self._roots[:n_lanes]
        for _ in range(self._height):
            nodes >>= 1
            slots = roots + nodes
            candidates, self._losers[slots] = self._play(
                candidates, self._losers[slots]
            )
        self._winners = candidates
        return popped

    def shared_bytes(self, popped: np.ndarray) -> np.ndarray:
        """Decode a lane's entries, in pop order, into each key's LCP length in bytes with the previous key."""
        offsets = self._n_words - (popped >> _OFFSET_SHIFT)
        previous_word = self._words[
            np.roll(popped & _ROW_MASK, 1) * self._n_words + offsets
        ]
        diff_bits = (popped >> _ROW_BITS & 0xFFFFFFFF) ^ previous_word
        word_prefix_bytes = sum(diff_bits >> shift == 0 for shift in (8, 16, 24))
        return np.minimum(
            WORD_BYTES * offsets + word_prefix_bytes, WORD_BYTES * self._n_words
        )

    def _entries(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        n_remaining = self._n_words - offsets
        value = self._words[rows * self._n_words + offsets] * np.sign(n_remaining)
        return n_remaining << _OFFSET_SHIFT | value << _ROW_BITS | rows

    def _play(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compare entries pairwise. Return the winners unchanged and the losers encoded relative to their winners."""
        winners = np.minimum(a, b)
        losers = np.maximum(a, b)
        (tied,) = np.nonzero(
            (a ^ b <= _ROW_MASK) & (winners > _ROW_MASK) & (losers != _EXHAUSTED)
        )
        if len(tied):
            codes = winners[tied]
            left = codes & _ROW_MASK
            right = losers[tied] & _ROW_MASK
            prefix_len = self._n_words + 1 - (codes >> _OFFSET_SHIFT)
            mismatches = (
                self._words_from[left * self._n_words + prefix_len]
                != self._words_from[right * self._n_words + prefix_len]
            )
            mismatches[:, -1] = True
            offsets = np.minimum(prefix_len + mismatches.argmax(axis=1), self._n_words)
            left = self._entries(left, offsets)
            right = self._entries(right, offsets)
            winners[tied] = codes & ~_ROW_MASK | np.minimum(left, right) & _ROW_MASK
            losers[tied] = np.maximum(left, right)
        return winners, losers
