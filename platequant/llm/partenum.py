"""PartEnum signatures (Arasu, Ganti and Kaushik, VLDB 2006): sufficiently similar sets always share a signature.

Similar sets have similar sizes, so they share a size band, in which the Jaccard threshold bounds their Hamming
distance (symmetric difference size) by ``k``. The hash domain is partitioned into parts, and each part into cells.
Each signature hashes a set's elements in all but one cell of a part. Two sets that differ at most once in a part
share the signature that omits that cell, so it takes two differences to change all of a part's signatures.

There are more parts than ``k`` differences can fully change. This slack allows prefix filtering of the sparsest
signatures, which unrelated sets would share: all sets use the same signature order, most elements first, and each
keeps just enough that ``k`` differences cannot change them all. The prefix that ends first overlaps the other.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np

from platequant.llm.blocks import RaggedArray, lengths_to_offsets, concat_ranges, mix64

CELLS_PER_PART = 3
PARTS_PER_DIFFERENCE = 0.75
BAND_GROWTH = 2

_FULLNESS_BITS = 4
_MAX_SET_SIZE = 1 << 31


@dataclass(frozen=True)
class PartEnum:
    """The signature scheme for one Jaccard threshold."""

    threshold: Fraction

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def is_met(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        """Check whether the Jaccard similarity meets the threshold, using exact arithmetic."""
        return (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap between a set of this size and any similar set."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def excess(
        self, n_differences: np.ndarray, n_elements: np.ndarray | int
    ) -> np.ndarray:
        """Return the scaled amount by which ``n_differences`` exceeds the limit for two sets of this combined size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (denominator + numerator) * n_differences - (
            denominator - numerator
        ) * n_elements

    def signatures(self, sets: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures of sets of 64-bit hashes and the row index of each. Empty sets have no signatures."""
        rows, band_limits = self._bands(sets.lengths)
        banded_sets = sets.take(rows)
        n_parts = np.ceil(
            PARTS_PER_DIFFERENCE * (self._differences(band_limits, band_limits) + 1)
        ).astype(np.int64)
        part_offsets = lengths_to_offsets(n_parts)
        signatures = _compute_signatures(banded_sets, band_limits, n_parts)

        # One difference changes all but one of a part's signatures; changing the last one takes a second.
        part_min_max = np.stack([signatures.min(0), signatures.max(0)], axis=1)
        max_differences = self._differences(
            banded_sets.lengths,
            np.minimum(self._largest_partner(banded_sets.lengths), band_limits),
        )
        cutoffs = [
            np.partition(part_min_max[start:stop], k, axis=None)[k]
            for (start, stop), k in zip(
                pairwise(part_offsets.tolist()), max_differences.tolist(), strict=True
            )
        ]
        in_prefix = signatures <= np.repeat(np.array(cutoffs, np.uint64), n_parts)
        return (
            signatures[in_prefix],
            np.broadcast_to(np.repeat(rows, n_parts), in_prefix.shape)[in_prefix],
        )

    def expected_signatures(self, n_elements: int) -> int:
        """Estimate the number of signatures for sets with ``n_elements`` elements in total."""
        return math.ceil(2 * n_elements * (1 / self.threshold - 1))

    def _largest_partner(self, size: np.ndarray | int) -> np.ndarray | int:
        return size * self.threshold.denominator // self.threshold.numerator

    def _differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between similar sets of these sizes."""
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return (size + other_size) * ratio.numerator // ratio.denominator

    def _bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and upper limits for each set's size band, plus the next if it could hold a similar set."""
        limits = [1]
        while limits[-1] < self._largest_partner(_MAX_SET_SIZE):
            limits.append(
                max(BAND_GROWTH * limits[-1], self._largest_partner(limits[-1]))
            )
        rows = np.flatnonzero(sizes)
        own_band, max_band = np.searchsorted(
            limits, [sizes[rows], self._largest_partner(sizes[rows])]
        )
        needs_next_band = max_band > own_band
        return np.concatenate([rows, rows[needs_next_band]]), np.take(
            limits, np.concatenate([own_band, max_band[needs_next_band]])
        )


def _compute_signatures(
    sets: RaggedArray, band_limits: np.ndarray, n_parts: np.ndarray
) -> np.ndarray:
    """Compute signatures with a row per omitted cell and a column per part of each set. Denser signatures sort first."""
    part_offsets = lengths_to_offsets(n_parts)
    high_bits = (sets.values >> 32).view(np.int64)
    low_bits = (sets.values & 0xFFFFFFFF).view(np.int64)
    parts = (high_bits * np.repeat(n_parts, sets.lengths) >> 32) + np.repeat(
        part_offsets[:-1], sets.lengths
    )
    cells = (low_bits * CELLS_PER_PART >> 32) * part_offsets[-1] + parts

    shape = (CELLS_PER_PART, part_offsets[-1])
    counts = np.bincount(cells, minlength=math.prod(shape)).reshape(shape)
    cell_sums = np.zeros(shape, np.uint64)
    np.add.at(cell_sums.ravel(), cells, sets.values)

    part_salts = mix64(concat_ranges(band_limits << 32, n_parts))
    hashes = mix64(cell_sums.sum(0) + part_salts - cell_sums)
    sparsity = np.maximum((1 << _FULLNESS_BITS) - 1 - (counts.sum(0) - counts), 0).view(
        np.uint64
    )
    return sparsity << (64 - _FULLNESS_BITS) | hashes >> _FULLNESS_BITS
