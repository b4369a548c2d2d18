"""Select seeds for the suffix sort from a corpus sample. The choice affects load balancing but never the result."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platequant.functions.columns import alias_columns
from platequant.llm.blocks import RaggedArray
from platequant.llm.suffix_runs import KeyLayout, seed_lengths
from platequant.plans.workspace import scratch_table

MAX_COMMON_SEEDS = 250_000
_SAMPLES_PER_GROUP = 128
_SAMPLES_OF_A_COMMON_SEED = 16
_WINDOWS_FOR_DENSITY = 2000


def fit_layout(
    texts: DataFrame,
    min_bytes: int,
    seed_bytes: int,
    group_suffixes: int,
    max_common_seeds: int = MAX_COMMON_SEEDS,
) -> tuple[KeyLayout, float]:
    """Return a layout that limits each seed to about ``group_suffixes`` suffixes, and its estimated suffixes per byte.

    At most ``max_common_seeds`` seeds are marked as common. If that limit would exclude a seed frequent enough to
    fill a group, the minimum seed length is increased.
    """
    sample = scratch_table(
        _sample_windows(
            texts, min_bytes, seed_bytes, max(1, group_suffixes // _SAMPLES_PER_GROUP)
        )
    )
    lengths = seed_lengths(min_bytes, seed_bytes)
    common_seeds = _find_common_seeds(sample, lengths).orderBy(F.desc("count"), "seed")
    for min_seed_bytes in lengths:
        top_seeds = common_seeds.where(F.length("seed") >= min_seed_bytes).take(
            max_common_seeds + 1
        )
        if (
            len(top_seeds) <= max_common_seeds
            or top_seeds.pop()["count"] <= _SAMPLES_PER_GROUP
        ):
            break
    layout = KeyLayout(
        min_bytes, min_seed_bytes, [bytes(row.seed) for row in top_seeds]
    )

    windows = (
        sample.where(F.length("window") == min_bytes).orderBy("draw").select("window")
    )
    subsample = RaggedArray.of_bytes(
        windows.limit(_WINDOWS_FOR_DENSITY).toArrow()["window"].combine_chunks()
    )
    selected_lengths = (
        layout.seeds(subsample.values)[1][::min_bytes]
        if len(subsample)
        else np.array([min_seed_bytes])
    )
    # Minimizer density: the minimum of w consecutive hashes changes at a fraction 2 / (w + 1) of all positions.
    return layout, float(np.mean(2 / (min_bytes - selected_lengths + 2)))


def _sample_windows(
    texts: DataFrame, min_bytes: int, seed_bytes: int, step: int
) -> DataFrame:
    """Sample a ``window`` every ``step`` bytes, with its left context ``before`` and a pseudorandom sort key ``draw``."""
    context_bytes = f"least(at - 1, {min_bytes - seed_bytes})"
    return (
        texts.selectExpr(
            "doc_id",
            "cast(text AS binary) AS bytes",
            f"int(pmod(xxhash64(doc_id), {step})) + 1 AS first",
        )
        .where(f"first + {seed_bytes} - 1 <= length(bytes)")
        .selectExpr(f"""inline(transform(
                sequence(first, length(bytes) - {seed_bytes} + 1, {step}),
                at -> struct(substring(bytes, at, {min_bytes}) AS window,
                             substring(bytes, at - {context_bytes}, {context_bytes}) AS before,
                             xxhash64(doc_id, at) AS draw)))""")
    )


def _find_common_seeds(sample: DataFrame, lengths: list[int]) -> DataFrame:
    """Find seeds that occur in many distinct contexts. Exact duplicates count once, since every sort removes them."""
    *lengths, min_bytes = lengths
    context_bytes = f"least(length(before), {min_bytes} - n_bytes)"
    context_hash = (
        f"xxhash64(window, substring(before, -{context_bytes}, {context_bytes}))"
    )
    return (
        sample.withColumn("n_bytes", F.explode(F.lit(lengths).cast("array<int>")))
        .where("n_bytes <= length(window)")
        .select(
            *alias_columns(
                seed="substring(window, 1, n_bytes)", surroundings=context_hash
            )
        )
        .groupBy("seed")
        .agg(*alias_columns(count="count(DISTINCT surroundings)"))
        .where(F.col("count") >= _SAMPLES_OF_A_COMMON_SEED)
    )
