"""Longitudinal patient analytics. Every function takes the released specimen results."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platequant.analytics.specimens import RESPONSE_LEVELS
from platequant.functions.columns import alias_columns
from platequant.plans.grouping import DISTRIBUTED_GROUPING
from platequant.plans.sequences import (
    next_row,
    group_total,
    min_before,
    place,
    previous_row,
    sum_before,
    with_running_aggregates,
)

PATIENT_KEY = ("patient_id",)
VISIT_ORDER = ("collected_at", "sample")
MAJOR_RESPONSE_IS = RESPONSE_LEVELS["MR3"]
DEEP_RESPONSE_IS = RESPONSE_LEVELS["MR4"]

# Patient histories are compared on a log10 scale, with values clamped to a minimum of 0.001%.
FLOOR_LOG = -3
LOG_LEVEL = f"log10(greatest(pct_is, 1e{FLOOR_LOG}))"


class Milestone(NamedTuple):
    """A treatment milestone with its due day and the inclusive %IS upper bounds for OPTIMAL and WARNING."""

    month: int
    due_day: int
    optimal_is: float
    failure_is: float


MILESTONES = (
    Milestone(3, 91, 10.0, math.inf),
    Milestone(6, 182, 1.0, 10.0),
    Milestone(12, 365, 0.1, 1.0),
)


def get_visits(released: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the results that have both a patient ID and a collection time."""
    visits = released.where("patient_id IS NOT NULL AND collected_at IS NOT NULL")
    return visits.select(
        "sample", "patient_id", "collected_at", "pct_is", *extra_columns
    )


def compute_trends(released: DataFrame) -> DataFrame:
    """Compare each visit's result with the patient's previous result and lowest prior result."""
    history = with_running_aggregates(
        get_visits(released),
        PATIENT_KEY,
        VISIT_ORDER,
        visit_no=place(),
        before=previous_row("collected_at", "pct_is"),
        lowest_pct_is=min_before("pct_is"),
    )
    return history.selectExpr(
        "sample",
        "patient_id",
        "collected_at",
        "visit_no",
        "pct_is",
        "before.pct_is AS previous_pct_is",
        "bigint(datediff(collected_at, before.collected_at)) AS days_since",
        "lowest_pct_is",
        "try_divide(pct_is, before.pct_is) AS fold_change",
        "try_divide(pct_is, lowest_pct_is) AS fold_over_lowest",
    )


def find_response_losses(
    released: DataFrame, threshold: float = MAJOR_RESPONSE_IS
) -> DataFrame:
    """Find results above the threshold that end a streak of results at or below it.

    The next result determines whether the loss is CONFIRMED or TRANSIENT. Without one, the loss is PENDING.
    """
    results = get_visits(released).withColumn(
        "in_response", F.col("pct_is") <= threshold
    )
    # Gaps and islands: a streak and the result that ends it share the same count of prior above-threshold results.
    history = with_running_aggregates(
        results,
        PATIENT_KEY,
        VISIT_ORDER,
        spell=sum_before("int(NOT in_response)"),
        after=next_row("in_response"),
    )
    state = "CASE loss.after.in_response WHEN true THEN 'TRANSIENT' WHEN false THEN 'CONFIRMED' ELSE 'PENDING' END"
    return (
        history.groupBy(*PATIENT_KEY, "spell")
        .agg(
            *alias_columns(
                n_in_response="count_if(in_response)",
                response_since="min(collected_at)",
                loss="max(IF(in_response, NULL, struct(sample, collected_at, pct_is, after)))",
            )
        )
        .where("n_in_response > 0 AND loss IS NOT NULL")
        .select(
            "loss.sample",
            "patient_id",
            "loss.collected_at",
            "loss.pct_is",
            "n_in_response",
            "response_since",
            *alias_columns(state=state),
        )
    )


def find_sustained_responses(
    released: DataFrame,
    threshold: float = DEEP_RESPONSE_IS,
    min_days: int = 730,
    min_results: int = 4,
    max_gap_days: int = 270,
) -> DataFrame:
    """Return patients whose latest result is at or below the threshold, with the duration of their current streak.

    A deep response sustained over two years and four results is the usual criterion for stopping treatment.
    A gap longer than ``max_gap_days`` resets the streak, because the response during the gap is unknown.
    """
    results = with_running_aggregates(
        get_visits(released), PATIENT_KEY, VISIT_ORDER, after=next_row("collected_at")
    )
    has_gap_after = (
        F.expr("coalesce(datediff(after.collected_at, collected_at), 0)") > max_gap_days
    )
    ends_streak = ((F.col("pct_is") > threshold) | has_gap_after).cast("int")
    history = with_running_aggregates(
        results,
        PATIENT_KEY,
        VISIT_ORDER,
        ends_before=sum_before(ends_streak),
        n_ends=group_total(ends_streak),
    )
    streaks = (
        history.where("ends_before = n_ends")
        .groupBy(*PATIENT_KEY)
        .agg(
            *alias_columns(
                n_results="count(*)",
                response_since="min(collected_at)",
                last_collected_at="max(collected_at)",
                days_held="bigint(datediff(max(collected_at), min(collected_at)))",
                highest_pct_is="max(pct_is)",
            )
        )
    )
    return streaks.withColumn(
        "is_sustained",
        (streaks.days_held >= min_days) & (streaks.n_results >= min_results),
    )


def estimate_time_to_response(
    released: DataFrame, threshold: float = MAJOR_RESPONSE_IS
) -> DataFrame:
    """Estimate Kaplan-Meier time-to-response curves by year of first result, for patients starting above the threshold.

    Patients who have not reached the threshold are censored at their last result.
    """
    patients = (
        get_visits(released)
        .groupBy(*PATIENT_KEY)
        .agg(
            *alias_columns(
                first="min(struct(collected_at, sample, pct_is))",
                responded_at=F.min(
                    F.when(F.col("pct_is") <= threshold, F.col("collected_at"))
                ),
                last_seen_at="max(collected_at)",
            )
        )
        .where(F.col("first.pct_is") > threshold)
    )
    daily_counts = patients.groupBy(
        *alias_columns(
            cohort_year="bigint(year(first.collected_at))",
            day_no="bigint(datediff(coalesce(responded_at, last_seen_at), first.collected_at))",
        )
    ).agg(
        *alias_columns(
            n_responded="count(responded_at)",
            n_censored="count_if(responded_at IS NULL)",
        )
    )

    # Window partitions stay small: each cohort has one row per follow-up day, regardless of its patient count.
    cohort_window = Window.partitionBy("cohort_year")
    n_at_risk = F.expr("sum(n_responded + n_censored)").over(
        cohort_window.orderBy(F.desc("day_no"))
    )
    survival_prob = F.product(F.expr("1 - n_responded / n_at_risk")).over(
        cohort_window.orderBy("day_no")
    )
    return daily_counts.withColumn("n_at_risk", n_at_risk).select(
        "cohort_year",
        "day_no",
        "n_at_risk",
        "n_responded",
        "n_censored",
        *alias_columns(share_responded=1 - survival_prob),
    )


def grade_milestones(
    released: DataFrame,
    milestones: Sequence[Milestone] = MILESTONES,
    tolerance_days: int = 45,
) -> DataFrame:
    """Grade each patient's result nearest to each milestone as OPTIMAL, WARNING or FAILURE, using the later on ties.

    Days are counted from the date of the patient's first result. If no result is within ``tolerance_days``, the
    milestone is MISSED when the patient has a later result, and NO_FOLLOW_UP otherwise.
    """
    visits = DISTRIBUTED_GROUPING.attach(
        get_visits(released), PATIENT_KEY, started_at="min(collected_at)"
    )
    visits_with_day = visits.withColumn(
        "day_no", F.datediff("collected_at", "started_at").cast("bigint")
    )

    def grade_milestone(milestone: Milestone) -> Column:
        days_from_due = F.abs(F.col("day_no") - milestone.due_day)
        nearest = F.max(
            F.when(
                days_from_due <= tolerance_days,
                F.struct(-days_from_due, *VISIT_ORDER, "day_no", "pct_is"),
            )
        )
        grade = (
            F.when(nearest["pct_is"] <= milestone.optimal_is, "OPTIMAL")
            .when(nearest["pct_is"] <= milestone.failure_is, "WARNING")
            .when(nearest.isNotNull(), "FAILURE")
            .when(F.max("day_no") > milestone.due_day, "MISSED")
            .otherwise("NO_FOLLOW_UP")
        )
        result_fields = {name: nearest[name] for name in ("sample", "day_no", "pct_is")}
        return F.struct(
            *alias_columns(
                milestone_month=f"{milestone.month:d}L", **result_fields, grade=grade
            )
        )

    grades = visits_with_day.groupBy(*PATIENT_KEY).agg(
        F.array(*map(grade_milestone, milestones)).alias("checks")
    )
    return grades.select(*PATIENT_KEY, F.inline("checks"))
