"""Deduplicate exact substrings across documents with a distributed merge sort of suffixes.

Each task sorts its documents' suffixes into runs, partitions the runs by seed hash, and front-codes them for the
shuffle. Reducers merge them with LCP-aware loser trees and detect duplicates from the longest common prefixes
(LCP) of adjacent suffixes (Bingmann, Sanders and Schimek, IPDPS 2020). Three measures bound the size of each task:

- A run is split into at most ``fan_out`` partitions, so they stay long enough to compress well. A corpus that
  needs more groups is shuffled in several levels, each merging and then partitioning more finely. It is then
  sorted in one wave per level, each covering a subset of the seeds, so disk usage never exceeds one full shuffle.
- Every sort and merge deduplicates equal suffixes immediately, so even a passage found in a third of all
  documents is shuffled only once per run.
- Seeds that appear in many distinct contexts in a sample are avoided or lengthened, so neither a frequent phrase
  nor low-entropy text, such as a table of zeros and ones, skews suffixes towards one group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platequant.functions.columns import alias_columns
from platequant.llm.blocks import (
    Batches,
    RaggedArray,
    lengths_to_offsets,
    batch_by_size,
    select_id_and_text,
    get_num_shuffle_partitions,
    slice_by_size,
    is_run_start,
    stream_groups,
    split_text_batches,
)
from platequant.llm.broadcasts import broadcast
from platequant.llm.suffix_runs import (
    KeyLayout,
    Suffixes,
    decode_runs,
    front_code,
    repeated_spans,
    seed_suffixes,
)
from platequant.llm.suffix_sampling import MAX_COMMON_SEEDS, fit_layout
from platequant.plans.workspace import scratch_table, shuffles_released
from platequant.sources.files import to_spark_schema

_SHUFFLE_SCHEMA = pa.schema(
    [
        ("group", pa.int64()),
        ("n_suffixes", pa.int64()),
        ("numbers", pa.binary()),
        ("tails", pa.binary()),
        ("settled", pa.binary()),
    ]
)
_SPANS_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("version", pa.int64()), ("spans", pa.binary())]
)
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_RESULT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_bytes", pa.int64()),
        ("removed", pa.list_(_SPAN_TYPE)),
        ("kept", pa.binary()),
    ]
)


@dataclass(frozen=True)
class SuffixSortConfig:
    """Minimum duplicate length and tuning options for the suffix sort. Only ``min_bytes`` affects the result.

    Attributes:
        min_bytes: Minimum length of a duplicate passage, in UTF-8 bytes.
        seed_bytes: Minimum seed length. Longer seeds produce more suffixes to sort.
        group_suffixes: Approximate number of suffixes that a task sorts or merges at a time.
        fan_out: Maximum number of partitions that a run is split into.
        max_common_seeds: Maximum number of common seeds to collect and broadcast.
    """

    min_bytes: int = 50
    seed_bytes: int = 12
    group_suffixes: int = 250_000
    fan_out: int = 512
    max_common_seeds: int = MAX_COMMON_SEEDS


@dataclass(frozen=True)
class _ShuffleLevel:
    """One shuffle stage, which hashes seeds into ``n_ranges`` buckets and spreads each over one or more groups."""

    n_ranges: int
    n_groups: int

    def parcels(
        self, keys: np.ndarray, source_id: int, layout: KeyLayout
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Partition a source's keys, yielding each target group and its row indices in input order."""
        buckets = layout.seed_hashes(keys) % self.n_ranges
        order = np.argsort(
            buckets.astype(np.min_scalar_type(self.n_ranges)), kind="stable"
        )
        groups_per_bucket = self.n_groups // self.n_ranges
        for rows in np.split(order, np.flatnonzero(is_run_start(buckets[order])))[1:]:
            yield int(
                buckets[rows[0]]
            ) * groups_per_bucket + source_id % groups_per_bucket, rows


def remove_repeated_passages(
    docs: DataFrame, sort: SuffixSortConfig = SuffixSortConfig()
) -> DataFrame:
    """Remove every passage of at least ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Returns, for each row, ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (byte ``start`` and exclusive
    ``end``) and the ``kept`` bytes, which may contain partial UTF-8 characters. Passages are matched against the
    original input and never cross documents. Duplicates within a document, or among rows sharing an id, are kept.
    Rows with a null id are left unchanged and excluded from matching.
    """
    texts = select_id_and_text(docs)
    # Spans are joined back to texts by id. Shuffling a text hash with every suffix only pays off if ids are not unique.
    has_duplicate_ids = not texts.groupBy("doc_id").count().where("count > 1").isEmpty()
    texts = texts.withColumn(
        "version", F.xxhash64("text") if has_duplicate_ids else F.lit(0).cast("bigint")
    )
    with shuffles_released(docs.sparkSession):
        duplicates = _find_repeats(texts.where("doc_id IS NOT NULL"), sort)
    spans = duplicates.groupBy("doc_id", "version").agg(
        *alias_columns(spans="listagg(spans)")
    )
    return texts.join(spans, ["doc_id", "version"], "left").mapInArrow(
        _remove_spans, to_spark_schema(_RESULT_SCHEMA)
    )


def _find_repeats(texts: DataFrame, sort: SuffixSortConfig) -> DataFrame:
    """Return packed start and end offsets of duplicate spans, in any number of rows per text. Spans may overlap."""
    wave_results = (
        stream_groups(
            runs_df.groupBy("group"),
            partial(_read_repeats, shared, sort),
            to_spark_schema(_SPANS_SCHEMA),
        )
        for shared, runs_df in _build_shuffle_waves(texts, sort)
    )
    return reduce(DataFrame.union, map(scratch_table, wave_results))


def _build_shuffle_waves(
    texts: DataFrame, sort: SuffixSortConfig
) -> Iterator[tuple[Broadcast, DataFrame]]:
    """Yield each wave's broadcast layout and sorted runs, keyed so that all suffixes of a seed are in one group."""
    layout, density = fit_layout(
        texts,
        sort.min_bytes,
        sort.seed_bytes,
        sort.group_suffixes,
        sort.max_common_seeds,
    )
    shared = broadcast(texts.sparkSession, layout)
    (n_bytes,) = texts.agg(F.sum(F.octet_length("text"))).first()
    n_groups = max(
        (n_bytes or 0) * density / sort.group_suffixes,
        get_num_shuffle_partitions(texts),
    )
    first_level, *later_levels = levels = _levels(n_groups, sort.fan_out)

    # Deduplication within a run depends on row order, so sort the rows to keep task retries deterministic.
    sorted_texts = texts.sortWithinPartitions("doc_id", "version").withColumn(
        "source", F.spark_partition_id()
    )
    for wave in range(len(levels)):
        sort_runs = partial(_sort_runs, shared, sort, first_level, wave, len(levels))
        runs_df = sorted_texts.mapInArrow(sort_runs, to_spark_schema(_SHUFFLE_SCHEMA))
        for level in later_levels:
            runs_df = stream_groups(
                runs_df.groupBy("group"),
                partial(_repartition_runs, shared, sort, level),
                runs_df.schema,
            )
        yield shared, runs_df


def _levels(n_groups: float, fan_out: int) -> list[_ShuffleLevel]:
    """Plan the fewest shuffle levels that give at least ``n_groups`` groups in total, with one wave per level."""
    n_levels = next(n for n in count(1) if n * fan_out**n >= n_groups)
    n_splits = math.ceil((n_groups / n_levels) ** (1 / n_levels))
    return [
        _ShuffleLevel(n_splits ** (level + 1), n_splits**n_levels)
        for level in range(n_levels)
    ]


def _iter_suffixes(
    batches: Batches, layout: KeyLayout, wave: int, n_waves: int
) -> Iterator[tuple]:
    """Yield a wave's suffixes in chunks of (keys, origins, source partition id)."""
    for batch in split_text_batches(batches):
        doc_keys = np.column_stack([batch["doc_id"], batch["version"]])
        for keys, origins in seed_suffixes(
            RaggedArray.of_bytes(batch["text"]), doc_keys, layout
        ):
            in_wave = (
                (layout.seed_hashes(keys) >> 32) % n_waves == wave
                if n_waves > 1
                else slice(None)
            )
            yield keys[in_wave], origins[in_wave], batch["source"][0].as_py()


def _sort_runs(
    shared: Broadcast,
    sort: SuffixSortConfig,
    level: _ShuffleLevel,
    wave: int,
    n_waves: int,
    batches: Batches,
) -> Batches:
    layout = shared.value
    suffixes = _iter_suffixes(batches, layout, wave, n_waves)
    for chunks in batch_by_size(
        suffixes, 2 * sort.group_suffixes, lambda chunk: len(chunk[0])
    ):
        source_id = chunks[0][2]
        keys, origins = (np.concatenate([chunk[i] for chunk in chunks]) for i in (0, 1))
        chunks.clear()
        runs = []
        resolved_spans = [np.empty((0, 4), np.int64)]
        for group, rows in level.parcels(keys, source_id, layout):
            run, duplicate_spans = Suffixes.sort(
                keys.take(rows, axis=0), origins.take(rows, axis=0)
            ).without_copies()
            runs.append((group, len(run), *front_code(run, layout), b""))
            resolved_spans.append(duplicate_spans)
        yield _to_shuffle_batch(runs)
        yield _resolved_spans_batch(
            np.concatenate(resolved_spans), source_id % level.n_groups
        )


def _repartition_runs(
    shared: Broadcast, sort: SuffixSortConfig, level: _ShuffleLevel, batches: Batches
) -> Batches:
    merger = _RunMerger(shared.value, sort)
    for batch in batches:
        source_id = batch["group"][0].as_py()
        yield from (
            _resolved_spans_batch(spans, source_id) for spans in merger.add(batch)
        )
    if run := merger.run:
        splits = level.parcels(run.keys, source_id, shared.value)
        yield _to_shuffle_batch(
            [
                (group, len(rows), *front_code(run.take(rows), shared.value), b"")
                for group, rows in splits
            ]
        )


def _read_repeats(
    shared: Broadcast, sort: SuffixSortConfig, batches: Batches
) -> Batches:
    merger = _RunMerger(shared.value, sort)
    for batch in batches:
        yield from map(_to_span_batch, merger.add(batch))
    if merger.run:
        yield _to_span_batch(repeated_spans(merger.run, shared.value))


class _RunMerger:
    """Merges a group's sorted runs incrementally, a bounded number of suffixes at a time."""

    def __init__(self, layout: KeyLayout, sort: SuffixSortConfig) -> None:
        self._layout = layout
        self._at_once = 3 * sort.group_suffixes // 2
        self.run: Suffixes | None = None

    def add(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Merge a batch of encoded runs and yield the spans already known to be duplicates."""
        yield RaggedArray.of_bytes(batch["settled"], np.int64).values.reshape(-1, 4)
        batch = batch.filter(batch["n_suffixes"].to_numpy() > 0)
        sizes = batch["n_suffixes"].to_numpy()
        for row_slice in slice_by_size(sizes, self._at_once):
            runs = decode_runs(
                batch["numbers"][row_slice].to_pylist(),
                batch["tails"][row_slice].to_pylist(),
                self._layout,
            )
            lengths = sizes[row_slice]
            if self.run:
                runs = runs.followed_by(self.run)
                lengths = np.append(lengths, len(self.run))
            self.run, duplicate_spans = runs.merge(
                lengths_to_offsets(lengths)
            ).without_copies()
            yield duplicate_spans


def _to_shuffle_batch(records: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(
        pa.array(records, pa.struct(_SHUFFLE_SCHEMA))
    )


def _resolved_spans_batch(spans: np.ndarray, group: int) -> pa.RecordBatch:
    return _to_shuffle_batch([(group, 0, b"", b"", _merge_spans(spans).tobytes())])


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sort (id, version, start, end) spans and merge overlapping or adjacent spans within each text."""
    spans = spans[np.lexsort(spans.T[2::-1])]
    text_offsets = (
        np.cumsum(is_run_start(spans[:, 0]) | is_run_start(spans[:, 1])) << 32
    )
    running_max_end = np.maximum.accumulate(text_offsets + spans[:, 3])
    is_span_start = text_offsets + spans[:, 2] > np.append(0, running_max_end)[:-1]
    return np.column_stack(
        [
            spans[is_span_start, :3],
            (running_max_end - text_offsets)[np.roll(is_span_start, -1)],
        ]
    )


def _to_span_batch(spans: np.ndarray) -> pa.RecordBatch:
    spans = _merge_spans(spans)
    first_rows = np.flatnonzero(is_run_start(spans[:, 0]) | is_run_start(spans[:, 1]))
    packed = RaggedArray(
        spans[:, 2:].astype(np.int32).ravel(), 2 * np.append(first_rows, len(spans))
    )
    return pa.record_batch(
        [spans[first_rows, 0], spans[first_rows, 1], packed.to_binary()], _SPANS_SCHEMA
    )


def _remove_spans(batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        texts = RaggedArray.of_bytes(batch["text"])
        packed = RaggedArray.of_bytes(batch["spans"], np.int32)
        rows, _, starts, ends = _merge_spans(
            np.hstack([packed.owners.reshape(-1, 2), packed.values.reshape(-1, 2)])
        ).T
        spans = RaggedArray(
            ends - starts, np.searchsorted(rows, np.arange(len(batch) + 1))
        )

        boundaries = np.column_stack([starts, ends]) + texts.bounds[rows, None]
        segment_lengths = np.diff(
            boundaries.ravel(), prepend=0, append=len(texts.values)
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        deduplicated = RaggedArray.of_lengths(
            texts.values[keep_mask], texts.lengths - spans.sums(spans.values)
        )

        span_structs = pa.StructArray.from_arrays(
            [pa.array(starts), pa.array(ends)], fields=list(_SPAN_TYPE)
        )
        removed_spans = pa.ListArray.from_arrays(
            spans.bounds.astype(np.int32), span_structs
        )
        yield pa.record_batch(
            [batch["doc_id"], texts.lengths, removed_spans, deduplicated.to_binary()],
            _RESULT_SCHEMA,
        )
