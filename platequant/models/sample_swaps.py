"""Detect sample swaps: two specimens on the same plate whose results each match the other patient's history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platequant.analytics.patients import (
    LOG_LEVEL,
    PATIENT_KEY,
    VISIT_ORDER,
    get_visits,
)
from platequant.functions.columns import alias_columns
from platequant.plans.sequences import next_row, previous_row, with_running_aggregates
from platequant.plans.workspace import checkpoint

MIN_OWN_Z = 3.0
MAX_SWAPPED_Z = 2.0

# In log10 units. A prediction cannot be more precise than the assay itself.
_MIN_SD = 0.15


def expected_levels(released: DataFrame) -> DataFrame:
    """Return each result's ``observed`` log level, the level ``expected`` from adjacent results and the residual ``sd``.

    Levels fall under treatment, so a first result is normally above the next and a last result below the
    previous. The trend is estimated across all patients, with one regression per ``position`` in the history.
    """
    history = with_running_aggregates(
        get_visits(released, "plate_id").withColumn("observed", F.expr(LOG_LEVEL)),
        PATIENT_KEY,
        VISIT_ORDER,
        before=previous_row("sample", "observed"),
        after=next_row("sample", "observed"),
    )
    context_cols = alias_columns(
        position="CASE WHEN before IS NULL THEN 'first' WHEN after IS NULL THEN 'last' ELSE 'middle' END",
        around="coalesce((before.observed + after.observed) / 2, before.observed, after.observed)",
    )
    observations = history.select("*", *context_cols).where("around IS NOT NULL")
    slope = "coalesce(regr_slope(observed, around), 0)"
    regression_params = observations.groupBy("position").agg(
        *alias_columns(
            slope=slope,
            intercept=f"avg(observed) - {slope} * avg(around)",
            sd=f"sqrt(greatest(var_pop(observed) - {slope} * covar_pop(observed, around), {_MIN_SD**2}))",
        )
    )
    # Safe to broadcast: there are only three positions.
    return observations.join(F.broadcast(regression_params), "position").withColumn(
        "expected", F.expr("intercept + slope * around")
    )


def find_outlier_results(released: DataFrame, min_z: float = MIN_OWN_Z) -> DataFrame:
    """Return results at least ``min_z`` SDs from their expected level and more than one SD from each neighbour.

    A real relapse or response persists, so it stays close to one neighbour. A first or last result has only
    one neighbour, and is not flagged if that neighbour is itself an outlier in the middle of the history.
    """
    outliers = checkpoint(
        expected_levels(released)
        .where(F.expr("abs(observed - expected) / sd") >= min_z)
        .where(
            "least(abs(observed - before.observed), abs(observed - after.observed)) > sd"
        )
        .withColumn("neighbour", F.expr("coalesce(before.sample, after.sample)"))
        .select(
            "plate_id",
            "sample",
            "patient_id",
            "observed",
            "expected",
            "sd",
            "position",
            "neighbour",
        )
    )
    interior = outliers.where("position = 'middle'")
    endpoints = outliers.where("position != 'middle'").join(
        interior.selectExpr("sample AS neighbour"), "neighbour", "left_anti"
    )
    return interior.unionByName(endpoints).drop("position", "neighbour")


def find_suspected_swaps(
    released: DataFrame,
    min_own_z: float = MIN_OWN_Z,
    max_swapped_z: float = MAX_SWAPPED_Z,
) -> DataFrame:
    """Find pairs of outliers on the same plate that would both match their expected levels if swapped.

    The two results must belong to different patients and deviate in opposite directions. Each pair appears once,
    with the name that sorts first as ``sample``. ``evidence`` is the log-likelihood ratio of swapped versus
    as labelled. Binning the observed and expected levels into a grid avoids comparing all pairs of a plate's outliers.
    """
    candidates = checkpoint(find_outlier_results(released, min_own_z))
    bin_width = max_swapped_z * (candidates.agg(F.max("sd")).first()[0] or _MIN_SD)

    def bin_sql(level_col: str) -> str:
        return f"floor({level_col} / {bin_width!r}D)"

    def adjacent_bins_sql(level_col: str) -> str:
        return f"explode(sequence({bin_sql(level_col)} - 1, {bin_sql(level_col)} + 1))"

    def z_score(observed_side: str, expected_side: str) -> Column:
        return F.expr(
            f"({observed_side}.observed - {expected_side}.expected) / {expected_side}.sd"
        )

    outlier_struct = "struct(sample, patient_id, observed, expected, sd)"
    left = candidates.select(
        "plate_id",
        *alias_columns(
            own=outlier_struct, x=bin_sql("observed"), y=bin_sql("expected")
        ),
    )
    right = candidates.select(
        "plate_id",
        *alias_columns(
            other=outlier_struct,
            x=adjacent_bins_sql("expected"),
            y=adjacent_bins_sql("observed"),
        ),
    )
    labelled_z = (z_score("own", "own"), z_score("other", "other"))
    swapped_z = (z_score("own", "other"), z_score("other", "own"))
    return (
        left.join(right, ["plate_id", "x", "y"])
        .where("own.sample < other.sample AND own.patient_id != other.patient_id")
        .where(
            (labelled_z[0] * labelled_z[1] < 0)
            & (F.greatest(*map(F.abs, swapped_z)) <= max_swapped_z)
        )
        .select(
            "plate_id",
            "own.sample",
            "own.patient_id",
            *alias_columns(
                observed_log="own.observed",
                expected_log="own.expected",
                partner_sample="other.sample",
                partner_patient_id="other.patient_id",
                partner_observed_log="other.observed",
                partner_expected_log="other.expected",
                evidence=(F.hypot(*labelled_z) ** 2 - F.hypot(*swapped_z) ** 2) / 2,
            ),
        )
    )
