"""Utilities for processing text columns as NumPy arrays in size-limited batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20
ARROW_BATCH_BYTES = 7 << 20
_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_OVERHEAD_BYTES = 64

Item = TypeVar("Item")
Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in a flat array: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Build a ragged array from flat values and row lengths."""
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(cls, column: pa.Array, dtype: type | str = np.uint8) -> RaggedArray:
        """Reinterpret the bytes of a string or binary column as ``dtype`` values. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Sum ``data`` by row. It must have one entry per element of ``values``."""
        non_empty = self.lengths > 0
        row_sums = np.add.reduceat(data, self.bounds[:-1][non_empty])
        totals = np.zeros((len(self), *row_sums.shape[1:]), row_sums.dtype)
        totals[non_empty] = row_sums
        return totals

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select rows by index, in the given order."""
        lengths = self.lengths[indices]
        return RaggedArray.of_lengths(
            self.values[concat_ranges(self.bounds[indices], lengths)], lengths
        )

    def as_sets(self) -> RaggedArray:
        """Return a copy with each row deduplicated and sorted in ascending order."""
        values = self.values.copy()
        for start, stop in pairwise(self.bounds.tolist()):
            values[start:stop].sort()
        is_first = is_run_start(values)
        is_first[self.bounds[:-1][self.lengths > 0]] = True
        return RaggedArray.of_lengths(values[is_first], self.sums(is_first))

    def to_binary(self) -> pa.Array:
        """Return the bytes of each row as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every offset of a byte array, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_substrings(
    data: np.ndarray, length: int, starts: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Compute a 64-bit hash of the ``length``-byte substring at each start offset (by default, all valid offsets)."""
    words = read_uint64_windows(data)
    n_starts = max(0, len(data) - length + 1)
    hashes = np.uint64(length)
    for offset in range(0, length, 8):
        excess_bits = 8 * max(0, offset + 8 - length)
        hashes = mix64(
            hashes + (words[offset : offset + n_starts][starts] << excess_bits)
        )
    return hashes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES, column: str = "text"
) -> Batches:
    """Split batches so that each has at most ``limit`` bytes of text. An oversized text gets its own batch."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
        for row_slice in slice_by_size(sizes, limit):
            yield batch[row_slice]
        # Otherwise Arrow retains its peak allocation for the worker's lifetime, leaving it unavailable to NumPy.
        pa.default_memory_pool().release_unused()


def batch_by_size(
    items: Iterable[Item], limit: int, size_fn: Callable[[Item], int] = len
) -> Iterator[list[Item]]:
    """Group items into batches, yielding each as soon as its total size reaches ``limit``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def parcels(
    items: np.ndarray, item_buckets: np.ndarray, buckets: np.ndarray
) -> pa.Array:
    """Pack items into one binary value per bucket. ``buckets`` must be sorted in ascending order.

    A shuffle costs far more per row than per byte, so packing small items reduces its overhead.
    """
    order = np.argsort(item_buckets)
    return RaggedArray(
        items.take(order),
        np.append(np.searchsorted(item_buckets[order], buckets), len(items)),
    ).to_binary()


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Set a small Arrow batch size on the session unless one is already configured, and return ``df`` unchanged.

    By default, Spark sends batches of up to 64 MB, and the JVM and the Python worker each hold several copies.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)
    return df


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return limit_arrow_batch_size(docs).select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )


def stream_groups(
    groups: GroupedData, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply a function to each group as a stream of batches, so that no group has to fit in memory."""

    # Spark uses these type hints to decide whether to pass a batch iterator or a whole table.
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)

    return groups.applyInArrow(apply, schema)


def get_num_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
