"""Sorted runs of a sparse suffix array: suffix selection, front coding and duplicate detection.

A window is any ``min_bytes`` consecutive bytes of a document. Instead of one suffix per byte, each window is
represented by the suffix at its seed (minimizer): its ``seed_bytes`` substring with the smallest hash. Equal windows
select the same seed, and adjacent windows usually share one, so only about one suffix in twenty is sorted. A suffix
is truncated at the end of its last window and includes left context from the start of its first. Every window is
covered, and windows are compared byte by byte, so the result is exact.

All suffixes of a seed must be co-located. To limit skew, a window skips common seeds, falling back to a longer seed
and finally to the whole window if it has no others. This choice also depends only on the window's own bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from platequant.llm.blocks import (
    RaggedArray,
    sliding_minimum,
    is_run_start,
    hash_substrings,
)
from platequant.llm.loser_trees import (
    MAX_WIDTH,
    as_byte_strings,
    common_prefix_lengths,
    merge_runs,
)

_POSITION_BITS = 20
_STRETCH = 1 << 16
_COMMON_SLOTS_PER_SEED = 64
_SHORTEST_LEAD = 8
_COMMON = 1 << 62

# Columns of ``Suffixes.origins``. A span has the same first two, then its start and end. Periodic text produces
# consecutive, overlapping equal suffixes. Only the first is stored, and its extent is the distance to the last.
DOC_ID, VERSION, POSITION, EXTENT = range(4)
_METADATA_BYTES = 8 * 5


def seed_lengths(min_bytes: int, seed_bytes: int) -> list[int]:
    """Return the seed lengths in fallback order. Each produces about twice as many suffixes as the previous one."""
    context_lengths = [min_bytes - seed_bytes]
    while context_lengths[-1]:
        context_lengths.append(
            context_lengths[-1] // 2
            if context_lengths[-1] // 2 >= _SHORTEST_LEAD
            else 0
        )
    return [min_bytes - context_bytes for context_bytes in context_lengths]


class KeyLayout:
    """Layout of a fixed-width, zero-padded suffix key: the suffix bytes, the left context and their two lengths."""

    def __init__(
        self, min_bytes: int, seed_bytes: int, common_seeds: Sequence[bytes] = ()
    ) -> None:
        self.min_bytes = min_bytes
        self.seed_bytes = seed_bytes
        self.lead = min_bytes - seed_bytes
        self.width = (min_bytes + self.lead + 2 + 7) // 8 * 8
        if not 0 < seed_bytes <= min_bytes or self.width > MAX_WIDTH or min_bytes > 255:
            raise ValueError(
                "seed_bytes must be at most min_bytes, and min_bytes at most 250"
            )
        column = np.arange(self.width)
        self._own = (column < np.arange(min_bytes + 1)[:, None]).view(np.uint64)
        context_end = min_bytes + self.lead
        self._before = (
            (column >= context_end - np.arange(self.lead + 1)[:, None])
            & (column < context_end)
        ).view(np.uint64)
        self._unshared = (column >= np.arange(self.width + 1)[:, None]).view(np.uint64)

        self._slot_shift = (
            64 - (_COMMON_SLOTS_PER_SEED * len(common_seeds) + 1).bit_length()
        )
        self._is_common = np.zeros(1 << 64 - self._slot_shift, bool)
        self._seed_lengths = seed_lengths(min_bytes, seed_bytes)
        for length in self._seed_lengths:
            seeds = np.frombuffer(
                b"".join(seed for seed in common_seeds if len(seed) == length), np.uint8
            )
            self._is_common[
                hash_substrings(seeds, length, slice(0, None, length))
                >> self._slot_shift
            ] = True

    def seed_hashes(self, keys: np.ndarray) -> np.ndarray:
        """Hash each key's seed, which is its shortest candidate prefix not marked as common."""
        hashes = np.empty(len(keys), np.uint64)
        rows = np.arange(len(keys))
        for length in self._seed_lengths:
            hashes[rows] = hash_substrings(
                keys[rows, :length].ravel(), length, slice(0, None, length)
            )
            rows = rows[self._listed(hashes[rows])]
        return hashes

    def text_bytes(
        self,
        suffix_lengths: np.ndarray,
        context_lengths: np.ndarray,
        lcp: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return a mask of the text bytes in each key, excluding the common prefix if ``lcp`` is given."""
        mask = self._own.take(suffix_lengths, axis=0) | self._before.take(
            context_lengths, axis=0
        )
        return (mask if lcp is None else mask & self._unshared.take(lcp, axis=0)).view(
            bool
        )

    def seeds(self, chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and length of each window's seed."""
        ranks = self._least_ranks(chunk, self.seed_bytes)
        lengths = np.full(len(ranks), self.seed_bytes, np.int16)
        pending = np.flatnonzero(ranks >= _COMMON)
        for length in self._seed_lengths[1:]:
            if len(pending):
                ranks[pending], lengths[pending] = (
                    self._least_ranks(chunk, length)[pending],
                    length,
                )
                pending = pending[ranks[pending] >= _COMMON]
        return ranks & (1 << _POSITION_BITS) - 1, lengths

    def _least_ranks(self, chunk: np.ndarray, length: int) -> np.ndarray:
        """Return each window's minimizer of ``length`` bytes, bit-packed as (common flag, hash, position)."""
        hashes = hash_substrings(chunk, length)
        ranks = (hashes >> _POSITION_BITS + 2 << _POSITION_BITS).view(
            np.int64
        ) | np.arange(len(hashes))
        ranks[self._listed(hashes)] |= _COMMON
        return sliding_minimum(ranks, self.min_bytes - length + 1)

    def _listed(self, hashes: np.ndarray) -> np.ndarray:
        return self._is_common.take((hashes >> self._slot_shift).view(np.int64))


@dataclass(frozen=True)
class Suffixes:
    """Sorted suffix keys, their origins, and each key's longest common prefix (LCP) length with the previous key."""

    keys: np.ndarray
    origins: np.ndarray
    lcp: np.ndarray

    def __len__(self) -> int:
        return len(self.keys)

    @classmethod
    def sort(cls, keys: np.ndarray, origins: np.ndarray) -> Suffixes:
        """Sort suffixes into a run. The input must not be empty."""
        return cls(keys, origins, np.empty(0)).take(np.argsort(as_byte_strings(keys)))

    def take(self, rows: np.ndarray) -> Suffixes:
        """Build a run from a sparse selection of row indices, which must be in key order."""
        keys = self.keys.take(rows, axis=0)
        return Suffixes(
            keys,
            self.origins.take(rows, axis=0),
            np.append(0, common_prefix_lengths(keys[1:], keys[:-1])),
        )

    def merge(self, run_bounds: np.ndarray) -> Suffixes:
        """Merge the concatenated runs delimited by ``run_bounds`` into one sorted run."""
        order, lcp = merge_runs(self.keys, self.lcp, run_bounds)
        return Suffixes(
            self.keys.take(order, axis=0), self.origins.take(order, axis=0), lcp
        )

    def followed_by(self, other: Suffixes) -> Suffixes:
        """Concatenate these runs with those of ``other``, without merging."""
        return Suffixes(
            *(
                np.concatenate(pair)
                for pair in zip(vars(self).values(), vars(other).values(), strict=True)
            )
        )

    def where(self, mask: np.ndarray) -> Suffixes:
        """Filter the run by a boolean mask."""
        rows = np.flatnonzero(mask)
        lcp = np.minimum.reduceat(np.append(self.lcp, 0), np.append(0, rows + 1))[:-1]
        return Suffixes(
            self.keys.take(rows, axis=0), self.origins.take(rows, axis=0), lcp
        )

    @property
    def n_own(self) -> np.ndarray:
        """Suffix lengths in bytes, from the start of each seed to the end of its last window."""
        return self.keys[:, -2].astype(np.int64)

    @property
    def n_before(self) -> np.ndarray:
        """Left context lengths in bytes, from the start of each suffix's first window to its seed."""
        return self.keys[:, -1].astype(np.int64)

    def spans(
        self, mask: np.ndarray, context_lengths: np.ndarray, suffix_lengths: np.ndarray
    ) -> np.ndarray:
        """Return (id, version, start, end) spans extending the given lengths around the selected suffixes' seeds."""
        origins = self.origins[mask]
        first = origins[:, POSITION]
        last = origins[:, POSITION] + origins[:, EXTENT]
        return np.column_stack(
            [
                origins[:, :POSITION],
                first - context_lengths[mask],
                last + suffix_lengths[mask],
            ]
        )

    def without_copies(self) -> tuple[Suffixes, np.ndarray]:
        """Deduplicate keys, keeping those with the smallest document id. Return the run and the duplicates' spans."""
        is_new_key = self.lcp < self.keys.shape[1]
        doc_ids = self.origins[:, DOC_ID]
        is_duplicate = (
            doc_ids
            > np.minimum.reduceat(doc_ids, np.flatnonzero(is_new_key))[
                np.cumsum(is_new_key) - 1
            ]
        )
        return self.where(~is_duplicate), self.spans(
            is_duplicate, self.n_before, self.n_own
        )


def seed_suffixes(
    texts: RaggedArray, doc_keys: np.ndarray, layout: KeyLayout
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of suffix keys and origins covering every window. ``doc_keys`` holds each text's id and version."""
    window_bytes = layout.min_bytes
    context_bytes = layout.lead
    for offset in range(0, len(texts.values) - window_bytes + 1, _STRETCH):
        chunk = texts.values[offset : offset + _STRETCH + window_bytes - 1]
        bounds = texts.bounds - offset
        window_seeds, _ = layout.seeds(chunk)
        first = np.flatnonzero(is_run_start(window_seeds))
        seeds, last = window_seeds[first], np.append(first[1:], len(window_seeds)) - 1
        rows = np.searchsorted(bounds, seeds, "right") - 1
        first, last = np.maximum(first, bounds[rows]), np.minimum(
            last, bounds[rows + 1] - window_bytes
        )
        seeds, rows, first, last = (
            column[first <= last] for column in (seeds, rows, first, last)
        )

        contexts = sliding_window_view(
            np.pad(chunk, (context_bytes, window_bytes)), context_bytes + window_bytes
        )[seeds]
        keys = np.zeros((len(seeds), layout.width), np.uint8)
        keys[:, :window_bytes], keys[:, window_bytes : window_bytes + context_bytes] = (
            contexts[:, context_bytes:],
            contexts[:, :context_bytes],
        )
        keys *= layout.text_bytes(last + window_bytes - seeds, seeds - first).view(
            np.uint8
        )
        keys[:, -2], keys[:, -1] = last + window_bytes - seeds, seeds - first

        is_new_key = is_run_start(as_byte_strings(keys)) | is_run_start(rows)
        rows, extents = (
            rows[is_new_key],
            seeds[np.roll(is_new_key, -1)] - seeds[is_new_key],
        )
        yield keys.compress(is_new_key, axis=0), np.column_stack(
            [doc_keys[rows], seeds[is_new_key] - bounds[rows], extents]
        )


def front_code(run: Suffixes, layout: KeyLayout) -> tuple[bytes, bytes]:
    """Front-code a run into compressed metadata and compressed tails (each key's text after its common prefix)."""
    packed_lengths = run.lcp << 16 | run.n_own << 8 | run.n_before
    byte_planes = np.column_stack([run.origins, packed_lengths]).view(np.uint8).T
    tails = run.keys[layout.text_bytes(run.n_own, run.n_before, run.lcp)]
    return zstandard.compress(byte_planes.tobytes(), 1), zstandard.compress(
        tails.tobytes(), 1
    )


def decode_runs(
    metadata: Sequence[bytes], tails: Sequence[bytes], layout: KeyLayout
) -> Suffixes:
    """Decode and concatenate front-coded runs."""
    byte_planes = [
        np.frombuffer(zstandard.decompress(run), np.uint8).reshape(_METADATA_BYTES, -1)
        for run in metadata
    ]
    table = np.ascontiguousarray(np.hstack(byte_planes).T).view(np.int64)
    lcp = table[:, -1] >> 16
    suffix_lengths = table[:, -1] >> 8 & 255
    context_lengths = table[:, -1] & 255
    keys = np.zeros((len(table), layout.width), np.uint8)
    keys[layout.text_bytes(suffix_lengths, context_lengths, lcp)] = np.frombuffer(
        b"".join(map(zstandard.decompress, tails)), np.uint8
    )
    keys[:, -2], keys[:, -1] = suffix_lengths, context_lengths

    rows_to_fill = np.arange(len(keys))
    for position, column in enumerate(keys.T):
        rows_to_fill = rows_to_fill[lcp[rows_to_fill] > position]
        is_fill_start = is_run_start(rows_to_fill - np.arange(len(rows_to_fill)))
        column[rows_to_fill] = column[
            np.maximum.accumulate(rows_to_fill * is_fill_start) - 1
        ]
    return Suffixes(keys, table[:, :-1], lcp)


def repeated_spans(run: Suffixes, layout: KeyLayout) -> np.ndarray:
    """Return the spans of windows that also occur in a document with a smaller id.

    ``run`` must contain all suffixes of its seeds. Two windows with ``d`` bytes before their seed are equal if their
    suffixes share an LCP interval of ``min_bytes - d`` bytes, and their reversed left contexts share one of ``d`` bytes.
    All windows of a suffix overlap at its seed, so its duplicate windows form a single span.
    """
    window_bytes = layout.min_bytes
    run = run.where(
        _max_shared_prefix(run.lcp, run.n_own) + run.n_before >= window_bytes
    )
    if not len(run):
        return np.empty((0, 4), np.int64)
    seed_ids = (
        np.cumsum(run.lcp < layout.seed_bytes).astype(">u4")[:, None].view(np.uint8)
    )
    reverse_run = Suffixes.sort(
        np.hstack(
            [
                seed_ids,
                run.keys[:, window_bytes + layout.lead - 1 : window_bytes - 1 : -1],
            ]
        ),
        np.arange(len(run)),
    )
    reverse_lcp = reverse_run.lcp - seed_ids.shape[1]
    reverse_ranks = np.argsort(reverse_run.origins)

    min_context = window_bytes - _max_shared_prefix(run.lcp, run.n_own)
    max_context = np.minimum(
        _max_shared_prefix(reverse_lcp, window_bytes)[reverse_ranks], run.n_before
    )
    doc_ids = run.origins[:, DOC_ID]
    candidates = np.flatnonzero(min_context <= max_context)
    candidates = candidates[np.argsort(doc_ids[candidates])]
    min_context = min_context[candidates]
    max_context = max_context[candidates]

    context_lengths, suffix_lengths = np.zeros((2, len(run)), np.int64)
    for context_bytes in range(layout.lead + 1):
        rows = candidates[
            (min_context <= context_bytes) & (context_bytes <= max_context)
        ]
        forward_bounds = np.flatnonzero(run.lcp < window_bytes - context_bytes)
        reverse_bounds = np.flatnonzero(reverse_lcp < context_bytes)
        window_keys = np.searchsorted(
            forward_bounds, rows, "right"
        ) << 32 | np.searchsorted(reverse_bounds, reverse_ranks[rows], "right")
        _, first_indices, window_ids = np.unique(
            window_keys, return_index=True, return_inverse=True
        )
        duplicates = rows[doc_ids[rows] > doc_ids[rows[first_indices]][window_ids]]
        context_lengths[duplicates], suffix_lengths[duplicates] = (
            context_bytes,
            np.maximum(suffix_lengths[duplicates], window_bytes - context_bytes),
        )
    return run.spans(suffix_lengths > 0, context_lengths, suffix_lengths)


def _max_shared_prefix(lcp: np.ndarray, limit: np.ndarray | int) -> np.ndarray:
    """Return each key's maximum LCP length with any other key in the run, capped at ``limit``."""
    return np.minimum(np.maximum(lcp, np.append(lcp[1:], lcp[:1])), limit)
