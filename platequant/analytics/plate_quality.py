"""Per-plate quality metrics and their rollups by site, instrument and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platequant.analysis import Analysis
from platequant.analytics.common import with_site
from platequant.functions.columns import alias_columns
from platequant.functions.labels import is_low_droplet_count, month_label
from platequant.operators.pooling import aggregate_samples
from platequant.schemas import PLATE_KEY


def build_scorecard(analysis: Analysis) -> DataFrame:
    """Summarize each plate for sign-off: outliers, low-droplet wells, excluded samples, positive blanks and control status."""
    config = analysis.config
    wells = analysis.flagged.map(
        lambda df, grouping: grouping.attach_median(df, PLATE_KEY, "droplets", "median")
    )
    samples = aggregate_samples(
        wells.rows(),
        n_low=F.count_if(is_low_droplet_count("droplets", config.min_droplets)),
        n_positive="count_if(target_conc > 0)",
        median="max(median)",
    )
    sample = F.col("sample")
    return samples.groupBy("plate_id").agg(
        *alias_columns(
            n_wells="sum(n_wells)",
            n_outliers="sum(n_wells - n_kept)",
            n_low="sum(n_low)",
            median_droplets="max(median)",
            n_samples="count(*)",
            n_lost_samples="count_if(n_kept = 0)",
            n_positive_blanks=F.sum(
                F.when(sample == config.blank_name, F.col("n_positive")).otherwise(0)
            ),
            has_kept_control=F.bool_or(
                (sample == config.control_name) & F.expr("n_kept > 0")
            ),
        )
    )


def _count_wells_per_plate(
    analysis: Analysis, plates: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Count wells per logged plate and add run and site metadata. Aggregating first avoids a well-level join."""
    return (
        analysis.flagged.rows()
        .withColumn(
            "is_low", is_low_droplet_count("droplets", analysis.config.min_droplets)
        )
        .groupBy("plate_id")
        .agg(
            *alias_columns(
                n_wells="count(*)",
                n_outliers="count_if(is_outlier)",
                n_low="count_if(is_low)",
                n_flagged="count_if(is_outlier OR is_low)",
                n_counted="count(droplets)",
                droplets="sum(double(droplets))",
            )
        )
        .join(with_site(plates, instruments), "plate_id")
    )


def build_quality_rollup(
    analysis: Analysis, plates: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Roll up outlier and low-droplet rates by site, instrument and month, labeling subtotals in ``rollup_level``."""
    group_keys = ["site", "instrument_id", "run_month"]
    metrics = {
        "n_plates": "count(*)",
        "n_wells": "sum(n_wells)",
        "outlier_share": "sum(n_outliers) / sum(n_wells)",
        "low_share": "sum(n_low) / sum(n_wells)",
        "mean_droplets": "try_divide(sum(droplets), sum(n_counted))",
    }
    level = "array('month', 'instrument', 'site', 'all')[bit_count(grouping_id())]"
    return (
        _count_wells_per_plate(analysis, plates, instruments)
        .withColumn("run_month", month_label("run_at"))
        .rollup(*group_keys)
        .agg(*alias_columns(rollup_level=level, **metrics))
        .select("rollup_level", *group_keys, *metrics)
    )


def find_worst_plates(
    analysis: Analysis, plates: DataFrame, instruments: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` plates per site and year, ranked by their fraction of outlier or low-droplet wells."""
    # Spark optimizes a row_number filter into a per-task top-k, which avoids a full sort of high-volume sites.
    rank_window = Window.partitionBy("site", "run_year").orderBy(
        F.desc("flagged_share"), F.desc("n_flagged"), "plate_id"
    )
    return (
        _count_wells_per_plate(analysis, plates, instruments)
        .where("n_flagged > 0")
        .selectExpr(
            "*",
            "bigint(year(run_at)) AS run_year",
            "n_flagged / n_wells AS flagged_share",
        )
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .selectExpr(
            "site",
            "run_year",
            "bigint(place) AS place",
            "plate_id",
            "n_wells",
            "n_flagged",
            "flagged_share",
        )
    )
