"""Detect benchmark items in documents using size-partitioned MinHash containment search.

1. Each item's sketch is built from its rarest shingles. A prompt shared by many items generates no candidates,
   unless it makes up enough of an item to meet the threshold on its own.
2. The documents are scanned once, regardless of benchmark size. Two size-bounded Bloom filters prefilter their
   passage MinHash values and their shingles, keeping those that may occur in an item.
3. A join on MinHash values generates candidate pairs, and a join on shingles computes each pair's exact overlap.

Words are compared using ``unicode_word_hashes``, which ignores case, punctuation, whitespace type and character
width, and treats each character of a script without spaces as a word. Shingles are compared by 64-bit hash.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platequant.functions.columns import alias_columns
from platequant.llm.blocks import Batches, select_id_and_text, split_text_batches
from platequant.llm.bloom import BloomFilter
from platequant.llm.broadcasts import broadcast
from platequant.llm.item_sketches import (
    SketchPartition,
    BenchmarkPrefilter,
    item_values,
)
from platequant.llm.shingles import (
    SHINGLE_WORDS,
    shingles_from_words,
    unicode_word_hashes,
)
from platequant.plans.keys import broadcast_if_small, salted_lookup
from platequant.plans.workspace import scratch_table

# A sketch excludes shingles whose frequency exceeds this multiple of that of its most frequent required shingle.
_RARITY_SPAN = 8


@dataclass(frozen=True)
class ContainmentConfig:
    """Settings for matching benchmark items against documents.

    Attributes:
        threshold: Minimum fraction of the item's distinct shingles that the document must contain.
        n_words: Words per shingle. A shorter item becomes a single shingle, matched at its own width.
        miss_rate: Maximum probability that an item at the threshold is not selected as a candidate.
        filter_bytes: Maximum size of each of the two broadcast Bloom filters. A saturated filter passes more false
            positives to the joins but does not change the result. Allow about one byte per word of the benchmark.
    """

    threshold: float = 0.8
    n_words: int = SHINGLE_WORDS
    miss_rate: float = 1e-9
    filter_bytes: int = 32 << 20

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return a row for each document and each ``benchmark`` item (``item_id``, ``text``) it contains.

    The output columns are ``doc_id``, ``item_id``, ``n_item_shingles``, ``n_shared`` and their ratio, ``containment``.
    Duplicate rows in either input count once, and null IDs are reported like any other ID. Items with no words never
    match. A single-word item matches wherever that word occurs, so filter out answers like "yes" beforehand.
    """
    matches = _find_matches(docs, benchmark, config).drop("text_hash").distinct()
    return matches.withColumn(
        "containment", F.col("n_shared") / F.col("n_item_shingles")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, preserving all columns. Rows with null or empty text are kept."""
    matches = broadcast_if_small(
        scratch_table(
            _find_matches(docs, benchmark, config).select("doc_id", "text_hash")
        )
    )
    join_condition = docs["doc_id"].eqNullSafe(matches["doc_id"]) & (
        F.xxhash64(docs["text"]) == matches["text_hash"]
    )
    return docs.join(matches, join_condition, "left_anti")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: ContainmentConfig
) -> DataFrame:
    texts = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    items = _prepare_benchmark_items(benchmark, config)
    sketches = scratch_table(_build_sketches(items, config.miss_rate))
    values = scratch_table(
        sketches.mapInArrow(item_values, "item bigint, value bigint, key bigint")
    )

    prefilter = broadcast(
        docs.sparkSession,
        _build_prefilter(items, sketches, values, config.filter_bytes),
    )
    schema = (
        "doc_id bigint, text_hash bigint, values array<bigint>, shingles array<bigint>"
    )
    suspects = _with_unique_id(
        texts.mapInArrow(partial(_scan, prefilter), schema), "suspect"
    )
    prefilter.destroy()

    candidates = salted_lookup(_candidates(suspects, values), items, "item", "suspect")
    shared_shingles = candidates.withColumn("shingle", F.explode("shingles")).join(
        suspects.selectExpr("suspect", "explode(shingles) AS shingle"),
        ["suspect", "shingle"],
        "left_semi",
    )
    matches = (
        shared_shingles.groupBy("suspect", "item", "item_id", "n_shingles", "n_needed")
        .count()
        .where("count >= n_needed")
    )
    return matches.join(suspects, "suspect").selectExpr(
        "doc_id",
        "text_hash",
        "item_id",
        "n_shingles AS n_item_shingles",
        "count AS n_shared",
    )


def _with_unique_id(rows: DataFrame, name: str) -> DataFrame:
    """Add a unique ID column and materialize the result so that the IDs stay stable."""
    return scratch_table(rows.withColumn(name, F.monotonically_increasing_id()))


def _prepare_benchmark_items(
    benchmark: DataFrame, config: ContainmentConfig
) -> DataFrame:
    """Return each item with its ``shingles`` and the number required for a match, ``n_needed``."""
    threshold = Fraction(config.threshold).limit_denominator(10_000)
    texts = benchmark.select(F.col("item_id").cast("bigint"), "text").distinct()
    schema = "item_id bigint, width bigint, n_shingles bigint, shingles array<bigint>"
    min_overlap = alias_columns(
        n_needed=f"(n_shingles * {threshold.numerator} - 1) div {threshold.denominator} + 1"
    )
    return _with_unique_id(
        texts.mapInArrow(partial(_shingle_items, config.n_words), schema).select(
            "*", *min_overlap
        ),
        "item",
    )


def _shingle_items(n_words: int, batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        word_hashes = unicode_word_hashes(batch["text"])
        widths = np.minimum(word_hashes.lengths, n_words)
        for width in np.unique(widths[widths > 0]).tolist():
            row_indices = np.flatnonzero(widths == width)
            shingle_sets = shingles_from_words(
                word_hashes.take(row_indices), width
            ).as_sets()
            shingles = pa.ListArray.from_arrays(
                shingle_sets.bounds.astype(np.int32), shingle_sets.values.view(np.int64)
            )
            columns = {
                "width": widths[row_indices],
                "n_shingles": shingle_sets.lengths,
                "shingles": shingles,
            }
            yield pa.record_batch(
                {"item_id": batch["item_id"].take(row_indices), **columns}
            )


def _rank_shingles_by_rarity(items: DataFrame) -> DataFrame:
    """Add ``ranked``: each item's shingles sorted by the ``count`` of items containing them, rarest first."""
    item_shingles = items.selectExpr("item", "explode(shingles) AS shingle")
    counts = item_shingles.groupBy("shingle").count().where("count > 1")
    agg_exprs = alias_columns(common="sort_array(collect_list(struct(count, shingle)))")
    common_shingles = (
        salted_lookup(item_shingles, counts, "shingle", "item")
        .groupBy("item")
        .agg(*agg_exprs)
    )
    unique_expr = "coalesce(array_except(shingles, common.shingle), shingles)"
    ranked_expr = f"concat(transform({unique_expr}, own -> struct(1L AS count, own AS shingle)), coalesce(common, array()))"
    return items.join(common_shingles, "item", "left").selectExpr(
        *items.columns, f"{ranked_expr} AS ranked"
    )


def _build_sketches(items: DataFrame, miss_rate: float) -> DataFrame:
    """Return each ``item`` with its sketch partition, its rarest shingles as ``keys``, and its ``n_hashes``.

    A sketch must contain more shingles than a matching document may be missing. Each sketch shingle present in the
    document is equally likely to have the minimum hash over the union of the sketch and its passage, in which case
    their MinHash values collide. The sketch therefore takes twice as many shingles when they are similarly rare,
    and a sketch truncated to exclude a common prompt uses more hashes.
    """
    is_rare = f"held -> held.count <= {_RARITY_SPAN} * ranked[n_spare].count"
    sketch_cols = alias_columns(
        n_spare="int(n_shingles - n_needed)",
        sketch=f"filter(slice(ranked, 1, 2 * n_spare + 1), {is_rare})",
    )
    collision_prob = "(size(sketch) - n_spare) / (size(sketch) + passage_size - 1)"
    minhash_cols = alias_columns(
        passage_size="1L << int(ceil(log2(size(sketch))))",
        salt="xxhash64(width, passage_size)",
        n_hashes=f"coalesce(ceil({math.log(miss_rate)} / log1p(-{collision_prob})), 1)",
    )
    sketches = (
        _rank_shingles_by_rarity(items)
        .select("item", "width", "n_shingles", *sketch_cols)
        .select("*", *minhash_cols)
    )
    return sketches.withColumn(
        "keys", F.expr("transform(sketch, held -> held.shingle ^ salt)")
    ).drop("sketch")


def _build_prefilter(
    items: DataFrame, sketches: DataFrame, values: DataFrame, filter_bytes: int
) -> BenchmarkPrefilter:
    agg_exprs = alias_columns(n_hashes="max(n_hashes)", n_shingles="sum(n_shingles)")
    partitions = (
        sketches.groupBy("width", "passage_size", "salt").agg(*agg_exprs).collect()
    )
    n_shingles = sum(partition.n_shingles for partition in partitions)
    return BenchmarkPrefilter(
        sorted(SketchPartition(*partition[:-1]) for partition in partitions),
        BloomFilter.of(
            items.selectExpr("explode(shingles) AS key"), n_shingles, filter_bytes
        ),
        BloomFilter.of(values, n_shingles, filter_bytes),
    )


def _scan(screen: Broadcast, batches: Batches) -> Batches:
    return map(screen.value.suspects, split_text_batches(batches))


def _candidates(suspects: DataFrame, values: DataFrame) -> DataFrame:
    """Return the distinct (``suspect``, ``item``) pairs that share a MinHash value."""
    doc_hashes = suspects.selectExpr("suspect", "explode(values) AS value")
    collisions = salted_lookup(
        doc_hashes, values.select("value", "item"), "value", "suspect"
    )
    return scratch_table(collisions.select("suspect", "item").distinct())
