"""Flags and display labels for tables and reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from platequant.config import DEFAULT_ASSAY
from platequant.functions.columns import Expression, as_column

FLAGGED_LABEL = "Yes"
UNMARKED = "."


def outlier_label(is_outlier: Expression) -> Column:
    """Return ``Yes`` for an outlier, otherwise a dot."""
    return F.when(as_column(is_outlier), FLAGGED_LABEL).otherwise(UNMARKED)


def is_low_droplet_count(
    droplets: Expression, threshold: int | Column = DEFAULT_ASSAY.min_droplets
) -> Column:
    """Return whether the droplet count is below the threshold, or false if it is null."""
    return F.coalesce(as_column(droplets) < threshold, F.lit(False))


def low_droplets(
    droplets: Expression, threshold: int | Column = DEFAULT_ASSAY.min_droplets
) -> Column:
    """Return the droplet count as a string if it is below the threshold, otherwise a dot."""
    return F.when(
        is_low_droplet_count(droplets, threshold), as_column(droplets).cast("string")
    ).otherwise(UNMARKED)


def month_label(timestamp: Expression) -> Column:
    """Format a ``timestamp_ntz`` as year and month, e.g. ``2024-03``, regardless of the session time zone."""
    return F.date_format(F.to_date(as_column(timestamp)), "yyyy-MM")


def format_run_time(run_time: datetime) -> Column:
    """Format the run timestamp as a string literal for reports."""
    return F.lit(run_time.strftime("%Y-%m-%d %H:%M:%S%z"))
