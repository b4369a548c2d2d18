"""Compute MinHash values for benchmark items and for the document passages that could match them.

MinHash estimates Jaccard similarity, which is tiny for a short item in a long document even when it is fully
contained. As in LSH Ensemble (Zhu, Nargesian, Pu and Miller, VLDB 2016), items are therefore partitioned by size.
For each partition, documents are split into passages no longer than its largest sketch. The probability that a
contained item collides with some passage is then independent of document length and of how the item is spread in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from platequant.llm.blocks import (
    Batches,
    RaggedArray,
    batch_by_size,
    concat_ranges,
    mix64,
    is_run_start,
)
from platequant.llm.bloom import BloomFilter
from platequant.llm.shingles import shingles_from_words, unicode_word_hashes

_MAX_PRODUCTS_PER_STEP = 1 << 17
_VALUES_PER_BATCH = 1 << 16


class SketchPartition(NamedTuple):
    """A partition of items with ``width``-word shingles whose sketch sizes round up to ``passage_size``.

    Shingle hashes are XORed with ``salt`` to produce keys distinct from those of other partitions.
    """

    width: int
    passage_size: int
    salt: int
    n_hashes: int


def compute_min_hashes(
    keys: RaggedArray, n_hashes: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield hash function indices, per-row MinHash values and their argmin keys, in chunks of hash functions.

    All three arrays have one row per function. Input rows must be non-empty. Each function multiplies the keys by
    an odd constant.
    """
    hash_indices = np.arange(n_hashes if len(keys) else 0)[:, None]
    multipliers = mix64(hash_indices + 1) | 1
    inverses = _compute_modular_inverses(multipliers)
    chunk_size = _MAX_PRODUCTS_PER_STEP // (len(keys.values) + 1) + 1
    for chunk in (
        slice(start, start + chunk_size)
        for start in range(0, len(hash_indices), chunk_size)
    ):
        min_hashes = np.minimum.reduceat(
            multipliers[chunk] * keys.values, keys.bounds[:-1], axis=1
        )
        yield hash_indices[chunk], min_hashes, min_hashes * inverses[chunk]


def _compute_modular_inverses(odd_values: np.ndarray) -> np.ndarray:
    """Compute multiplicative inverses modulo 2**64 using Newton's method.

    An odd number is its own inverse in the low three bits, and each iteration doubles the number of correct bits.
    """
    inverses = odd_values
    for _ in range(5):
        inverses = inverses * (2 - odd_values * inverses)
    return inverses


def item_values(batches: Batches) -> Batches:
    """Hash the ``keys`` of each ``item`` into ``n_hashes`` rows of MinHash ``value`` and argmin ``key``."""
    chunks = (
        chunk
        for batch in _rebatch_by_hash_count(batches)
        for chunk in _iter_min_hash_values(batch)
    )
    for buffered in batch_by_size(
        chunks, _VALUES_PER_BATCH, lambda chunk: chunk.shape[1]
    ):
        yield pa.record_batch(list(np.hstack(buffered)), ["item", "value", "key"])


def _iter_min_hash_values(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    keys = RaggedArray.of_lengths(
        batch["keys"].flatten().to_numpy().view(np.uint64),
        batch["keys"].value_lengths(),
    )
    items = batch["item"].to_numpy()
    n_hashes = batch["n_hashes"].to_numpy()
    for hash_indices, min_hashes, argmin_keys in compute_min_hashes(
        keys, n_hashes.max()
    ):
        _, rows = selected = np.nonzero(hash_indices < n_hashes)
        yield np.array(
            [
                items[rows],
                min_hashes[selected].view(np.int64),
                argmin_keys[selected].view(np.int64),
            ]
        )


def _rebatch_by_hash_count(batches: Batches) -> Batches:
    """Split batches so that ``n_hashes`` varies by less than a factor of two within each."""
    for batch in batches:
        _, bit_lengths = np.frexp(batch["n_hashes"].to_numpy())
        yield from (
            batch.filter(bit_lengths == bit_length)
            for bit_length in np.unique(bit_lengths)
        )


@dataclass(frozen=True)
class BenchmarkPrefilter:
    """A bounded-size benchmark summary used to prefilter the document scan. It has no false negatives.

    Attributes:
        partitions: Sorted ascending, with at most one per narrow shingle width and one per power of two.
        shingles: Bloom filter over the shingles of all items.
        least_keys: Bloom filter over the argmin keys of the items' MinHash values.
    """

    partitions: list[SketchPartition]
    shingles: BloomFilter
    least_keys: BloomFilter

    def suspects(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return rows with MinHash ``values`` that may match an item, replacing the text with candidate ``shingles``."""
        word_hashes = unicode_word_hashes(batch["text"])
        min_hashes = []
        shingles = []
        for width, partitions in groupby(
            self.partitions, lambda partition: partition.width
        ):
            doc_shingles = shingles_from_words(word_hashes, width)
            candidate_indices = self.shingles.may_hold(doc_shingles.values)
            rows = np.searchsorted(doc_shingles.bounds, candidate_indices, "right") - 1
            shingles.append((rows, doc_shingles.values[candidate_indices]))
            for partition in partitions:
                min_hashes += self._passage_values(
                    doc_shingles, candidate_indices, rows, partition
                )
        min_hashes = _collect_hash_sets_by_row(min_hashes, len(batch))
        shingles = _collect_hash_sets_by_row(shingles, len(batch))
        hashed_batch = (
            batch.drop_columns("text")
            .append_column("values", min_hashes)
            .append_column("shingles", shingles)
        )
        return hashed_batch.filter(min_hashes.value_lengths().to_numpy() > 0)

    def _passage_values(
        self,
        doc_shingles: RaggedArray,
        candidate_indices: np.ndarray,
        rows: np.ndarray,
        partition: SketchPartition,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and passage MinHash values. Skip passages with no ``least_keys`` hit, which cannot match."""
        salt = np.int64(partition.salt).view(np.uint64)
        passage_size = partition.passage_size
        hits = self.least_keys.may_hold(doc_shingles.values[candidate_indices] ^ salt)
        offsets = candidate_indices[hits]
        rows = rows[hits]
        starts, first_indices = np.unique(
            offsets - (offsets - doc_shingles.bounds[rows]) % passage_size,
            return_index=True,
        )
        rows = rows[first_indices]
        lengths = np.minimum(passage_size, doc_shingles.bounds[rows + 1] - starts)
        passages = RaggedArray.of_lengths(
            doc_shingles.values[concat_ranges(starts, lengths)] ^ salt, lengths
        )
        for _, min_hashes, argmin_keys in compute_min_hashes(
            passages, partition.n_hashes
        ):
            argmin_hits = self.least_keys.may_hold(argmin_keys.ravel())
            yield rows[argmin_hits % len(rows)], min_hashes.ravel()[argmin_hits]


def _collect_hash_sets_by_row(
    row_hash_pairs: list[tuple[np.ndarray, np.ndarray]], n_rows: int
) -> pa.ListArray:
    """Collect the distinct hashes for each row from any number of (row indices, hashes) array pairs."""
    rows = np.concatenate(
        [np.empty(0, np.int64), *(rows for rows, _ in row_hash_pairs)]
    )
    hashes = np.concatenate(
        [np.empty(0, np.uint64), *(hashes for _, hashes in row_hash_pairs)]
    ).view(np.int64)
    order = np.lexsort([hashes, rows])
    order = order[is_run_start(rows[order]) | is_run_start(hashes[order])]
    return pa.ListArray.from_arrays(
        np.searchsorted(rows[order], np.arange(n_rows + 1)).astype(np.int32),
        hashes[order],
    )
