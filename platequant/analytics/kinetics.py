"""Per-patient treatment response as a continuous piecewise linear fit of log level over time, with one breakpoint.

With the breakpoint as origin, the early and late time terms are never both non-zero. The least-squares fit for
every candidate breakpoint therefore has a closed form based on running sums, regardless of history length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platequant.analytics.patients import LOG_LEVEL, PATIENT_KEY, get_visits
from platequant.functions.columns import alias_columns
from platequant.plans.grouping import DISTRIBUTED_GROUPING
from platequant.plans.sequences import (
    group_total,
    min_before,
    sum_before,
    with_running_aggregates,
)

MIN_DAYS = 5
TOLERANCE = 1e-6
DAYS_PER_YEAR = 365

# Each day's contribution to the sums of 1, x, x^2, y and xy, where x is the day and y is the log level.
_MOMENT_EXPRS = {
    "n": "n",
    "x": "n * day",
    "xx": "n * day * day",
    "y": "level",
    "xy": "level * day",
}


def fit_response_kinetics(released: DataFrame) -> DataFrame:
    """Fit the breakpoint, both annualised slopes and the early halving time per patient with results on enough days.

    Every day except the first and last is a candidate breakpoint. Ties are broken by the earliest day.
    """
    fits = DISTRIBUTED_GROUPING.attach(
        _fit_candidate_breakpoints(_aggregate_by_day(released)),
        PATIENT_KEY,
        least_error="min(squared_error)",
    )
    fit_cols = ("start_level", "early_slope", "late_slope", "squared_error")
    return (
        fits.where(f"squared_error - least_error <= {TOLERANCE}")
        .groupBy(*PATIENT_KEY, "n_results")
        .agg(F.min(F.struct("bend_day", *fit_cols)).alias("best"))
        .select(
            *PATIENT_KEY,
            "n_results",
            "best.bend_day",
            *alias_columns(
                **{
                    name: f"IF(abs(best.{name}) <= {TOLERANCE}, 0D, best.{name})"
                    for name in fit_cols
                }
            ),
        )
        .withColumn(
            "halving_days",
            F.expr(
                f"IF(early_slope < 0, -{DAYS_PER_YEAR} * log10(2) / early_slope, NULL)"
            ),
        )
    )


def _aggregate_by_day(released: DataFrame) -> DataFrame:
    """Compute the count, sum and sum of squares of log levels per patient and day since their first visit."""
    daily_stats = (
        get_visits(released)
        .groupBy(*PATIENT_KEY, *alias_columns(date="to_date(collected_at)"))
        .agg(
            *alias_columns(
                n="double(count(*))",
                level=f"sum({LOG_LEVEL})",
                square=f"sum(pow({LOG_LEVEL}, 2))",
            )
        )
    )
    daily_stats = with_running_aggregates(
        daily_stats,
        PATIENT_KEY,
        ["date"],
        first_date=min_before("date"),
        n_days=group_total("1"),
    )
    return daily_stats.where(f"n_days >= {MIN_DAYS}").selectExpr(
        "*", "bigint(nvl(datediff(date, first_date), 0)) AS day"
    )


def _fit_candidate_breakpoints(daily_stats: DataFrame) -> DataFrame:
    running_sums = with_running_aggregates(
        daily_stats,
        PATIENT_KEY,
        ["day"],
        all_yy=group_total("square"),
        **{f"early_{name}": sum_before(expr) for name, expr in _MOMENT_EXPRS.items()},
        **{f"all_{name}": group_total(expr) for name, expr in _MOMENT_EXPRS.items()},
    )
    late_moments = {
        f"late_{name}": f"all_{name} - early_{name} - {expr}"
        for name, expr in _MOMENT_EXPRS.items()
    }
    fits = running_sums.select("*", *alias_columns(**late_moments)).where(
        "early_n > 0 AND late_n > 0"
    )
    for segment in ("early", "late"):
        shifted_moments = {
            f"{segment}_t": f"{segment}_x - day * {segment}_n",
            f"{segment}_tt": f"{segment}_xx - 2 * day * {segment}_x + day * day * {segment}_n",
            f"{segment}_ty": f"{segment}_xy - day * {segment}_y",
        }
        fits = fits.select("*", *alias_columns(**shifted_moments))
    breakpoint_level = """(all_y - early_t * early_ty / early_tt - late_t * late_ty / late_tt)
                 / (all_n - early_t * early_t / early_tt - late_t * late_t / late_tt)"""
    slopes = {
        segment: f"({segment}_ty - at_bend * {segment}_t) / {segment}_tt"
        for segment in ("early", "late")
    }
    return (
        fits.withColumn("at_bend", F.expr(breakpoint_level))
        .select("*", *alias_columns(**slopes))
        .select(
            *PATIENT_KEY,
            *alias_columns(
                n_results="bigint(all_n)",
                bend_day="day",
                start_level="at_bend - early * day",
                early_slope=f"early * {DAYS_PER_YEAR}",
                late_slope=f"late * {DAYS_PER_YEAR}",
                squared_error="all_yy - at_bend * all_y - early * early_ty - late * late_ty",
            ),
        )
    )
