"""Bootstrap 95% confidence intervals for pooled percent ratios by resampling each sample's replicate wells.

Each resample draws as many wells as the sample has, uniformly and with replacement. Wells are split into chunks
in sheet order; most samples fit in one chunk. A resample's draws are allocated across chunks with a
multinomial, and each chunk then samples its own wells. All RNGs are seeded from the well count, so the
intervals are unaffected by partitioning, task retries or duplicate readings.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from platequant.functions.columns import alias_columns
from platequant.operators.outliers import kept_wells
from platequant.plans.grouping import Grouping
from platequant.plans.plates import Plates
from platequant.plans.workspace import checkpoint
from platequant.schemas import SAMPLE_KEY

N_RESAMPLES = 2000
CI_QUANTILES = (0.025, 0.975)
MIN_WELLS = 3
WELLS_PER_CHUNK = 1000

_SAMPLES_PER_MATMUL = 256
_LOW_RANK, _HIGH_RANK = (int(quantile * N_RESAMPLES) for quantile in CI_QUANTILES)
_SAMPLE_AGGREGATES = {
    "n_wells": "count(*)",
    "target_sum": "sum(target_conc)",
    "ref_sum": "sum(ref_conc)",
    "least_pct": "min(pct_ratio)",
    "greatest_pct": "max(pct_ratio)",
}
_RESAMPLED_SCHEMA = (
    "plate_id string, sample string, n_wells bigint, target_sum double, ref_sum double, least_pct double, "
    "greatest_pct double, low double, high double, targets array<double>, refs array<double>"
)


def compute_bootstrap_intervals(
    flagged: Plates, piece_wells: int = WELLS_PER_CHUNK
) -> DataFrame:
    """Return ``pooled_pct`` and its CI (``pct_low``, ``pct_high``) per sample with enough retained, measured wells."""

    def split_into_chunks(df: DataFrame, grouping: Grouping) -> DataFrame:
        wells = kept_wells(df).where("target_conc IS NOT NULL AND ref_conc > 0")
        return (
            grouping.attach(
                grouping.rank(wells, SAMPLE_KEY, "row_no", "place"),
                SAMPLE_KEY,
                **_SAMPLE_AGGREGATES,
            )
            .where(f"n_wells >= {MIN_WELLS}")
            .groupBy(
                *SAMPLE_KEY,
                *_SAMPLE_AGGREGATES,
                *alias_columns(piece=f"(place - 1) div {piece_wells:d}"),
            )
            .agg(
                *alias_columns(
                    wells="sort_array(collect_list(struct(place, target_conc, ref_conc)))"
                )
            )
            .select(
                *SAMPLE_KEY,
                *_SAMPLE_AGGREGATES,
                "piece",
                "wells.target_conc",
                "wells.ref_conc",
            )
        )

    chunks = (
        flagged.map(split_into_chunks)
        .rows()
        .mapInPandas(partial(_resample, piece_wells), _RESAMPLED_SCHEMA)
    )
    samples = chunks if flagged.largest <= piece_wells else _joined(checkpoint(chunks))
    return samples.selectExpr(
        *SAMPLE_KEY,
        "n_wells",
        "target_sum / ref_sum * 100 AS pooled_pct",
        "least(greatest(low * 100, least_pct), greatest_pct) AS pct_low",
        "least(greatest(high * 100, least_pct), greatest_pct) AS pct_high",
    )


def _joined(chunks: DataFrame) -> DataFrame:
    """Merge chunks into one row per sample, computing intervals for multi-chunk samples from per-resample sums."""
    sorted_ratios = "sort_array(collect_list(target / ref))"
    multi_chunk_intervals = (
        chunks.selectExpr(
            "*", "posexplode(arrays_zip(targets, refs)) AS (resample, drawn)"
        )
        .groupBy(*SAMPLE_KEY, *_SAMPLE_AGGREGATES, "resample")
        .agg(*alias_columns(target="sum(drawn.targets)", ref="sum(drawn.refs)"))
        .groupBy(*SAMPLE_KEY, *_SAMPLE_AGGREGATES)
        .agg(
            *alias_columns(
                low=f"{sorted_ratios}[{_LOW_RANK}]",
                high=f"{sorted_ratios}[{_HIGH_RANK}]",
            )
        )
    )
    return multi_chunk_intervals.unionByName(
        chunks.where("targets IS NULL").drop("targets", "refs")
    )


def draw_resample_counts(
    n_wells: int, chunk_index: int, piece_wells: int = WELLS_PER_CHUNK
) -> np.ndarray:
    """Return the number of times each well in a chunk is drawn in each resample.

    The multinomial over chunks is sampled by repeated binomial splits, each seeded by its index range. All
    chunks therefore get a consistent allocation, although each computes only the splits on its own path.
    """
    draws = np.full(N_RESAMPLES, n_wells)
    start = 0
    stop = n_wells
    while stop - start > piece_wells:
        mid = start + math.ceil((stop - start) / piece_wells) // 2 * piece_wells
        n_left = np.random.default_rng([n_wells, start, stop]).binomial(
            draws, (mid - start) / (stop - start)
        )
        draws, start, stop = (
            (n_left, start, mid)
            if chunk_index * piece_wells < mid
            else (draws - n_left, mid, stop)
        )
    return np.random.default_rng([n_wells, start, stop]).multinomial(
        draws, np.full(stop - start, 1 / (stop - start))
    )


def _resample(
    piece_wells: int, batches: Iterable[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Yield each chunk's per-resample sums, or just the confidence interval for single-chunk samples."""
    for batch in batches:
        for (n_wells, chunk_index), group in batch.groupby(["n_wells", "piece"]):
            counts = draw_resample_counts(n_wells, chunk_index, piece_wells).T.astype(
                float
            )
            for start in range(0, len(group), _SAMPLES_PER_MATMUL):
                chunks = group.iloc[start : start + _SAMPLES_PER_MATMUL]
                targets, refs = (
                    np.stack(chunks[name].to_numpy()) @ counts
                    for name in ("target_conc", "ref_conc")
                )
                stats = chunks[[*SAMPLE_KEY, *_SAMPLE_AGGREGATES]]
                if n_wells > piece_wells:
                    yield stats.assign(
                        low=None, high=None, targets=list(targets), refs=list(refs)
                    )
                else:
                    ratios = np.sort(targets / refs, axis=1)
                    yield stats.assign(
                        low=ratios[:, _LOW_RANK],
                        high=ratios[:, _HIGH_RANK],
                        targets=None,
                        refs=None,
                    )
