"""Predict which wells technicians would reject, using their past verdicts as labels."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platequant.config import DEFAULT_ASSAY, AssayConfig
from platequant.functions.columns import alias_columns, timestamp_literal
from platequant.models.linear import LinearModel
from platequant.operators.channels import tag_channels
from platequant.operators.outliers import flag_outliers
from platequant.operators.pairing import pair_both_ways, with_ratios
from platequant.plans.grouping import Grouping
from platequant.plans.plates import apply_per_plate
from platequant.plans.sequences import sum_before, with_running_aggregates
from platequant.plans.workspace import cached
from platequant.schemas import ROW_KEY, SAMPLE_KEY, WELL_KEY
from platequant.sources.tables import write_table

_PENALTY = 1e-3

# The features mirror a technician's review criteria. Each is bounded, and is 0 for a well with no quality issues.
FEATURES = {
    "droplet_shortfall": "least(greatest(1 - droplets / min_droplets, 0), 1)",
    "severe_shortfall": "least(greatest(0.85 - droplets / min_droplets, 0), 0.5)",
    "no_droplet_count": "droplets IS NULL",
    "no_target_value": "NOT coalesce(target_conc >= 0, false)",
    "no_reference_value": "ref_conc IS NULL",
    "no_reference_signal": "ref_conc <= 0",
    "weak_reference": "IF(ref_conc > 0, least(greatest(3 - log10(ref_conc), 0), 1), 0)",
    "stray_reference": "tanh(abs(ln(try_divide(ref_conc, median_ref))))",
    "stray_ratio": "tanh(abs(ln(try_divide(measured_pct + 0.05, median_pct + 0.05))))",
    "fails_outlier_test": "is_outlier AND pct_sd > 0",
    "signal_in_control": "IF(should_be_empty AND target_conc > 0, tanh(target_conc / 2), 0)",
}


def well_features(
    readings: DataFrame, config: AssayConfig = DEFAULT_ASSAY
) -> DataFrame:
    """Compute features for each well. Targets are matched by name because a verdict applies to the well itself."""
    context_cols = {
        "min_droplets": F.lit(max(config.min_droplets, 1)),
        "should_be_empty": F.col("sample").isin(config.control_name, config.blank_name),
        "target_conc": F.col("own_target_conc"),
        "measured_pct": F.expr("try_divide(own_target_conc, ref_conc) * 100"),
    }
    feature_cols = alias_columns(
        **{
            name: f"coalesce(nanvl(double({expr}), 0), 0)"
            for name, expr in FEATURES.items()
        }
    )

    def compute_features(df: DataFrame, grouping: Grouping) -> DataFrame:
        wells = pair_both_ways(tag_channels(df, "dye", config), grouping).withColumns(
            context_cols
        )
        wells = flag_outliers(
            with_ratios(wells, config), grouping, k=config.outlier_sds
        )
        wells = grouping.attach_median(wells, SAMPLE_KEY, "measured_pct", "median_pct")
        return grouping.attach_median(
            wells, SAMPLE_KEY, "ref_conc", "median_ref"
        ).select(*ROW_KEY, "well", *feature_cols)

    return apply_per_plate(readings, compute_features)


def well_labels(reviews: DataFrame) -> DataFrame:
    """Return the ``label`` and first review time of each well whose latest verdict is ``accept`` or ``reject``."""
    return (
        reviews.groupBy(*WELL_KEY)
        .agg(
            *alias_columns(
                label="max(struct(reviewed_at, review_id, verdict)).verdict",
                first_judged_at="min(reviewed_at)",
            )
        )
        .where("label IN ('accept', 'reject')")
    )


def train(features: DataFrame, reviews: DataFrame, cutoff: datetime) -> LinearModel:
    """Fit a logistic regression on labels from reviews made before ``cutoff``."""
    labels = well_labels(
        reviews.where(F.col("reviewed_at") < timestamp_literal(cutoff))
    )
    examples = features.join(labels, list(WELL_KEY)).withColumn(
        "label", F.expr("double(label = 'reject')")
    )
    return LinearModel.fit(examples, list(FEATURES), "binomial", _PENALTY)


def score(features: DataFrame, model: LinearModel) -> DataFrame:
    """Predict each well's rejection probability as ``reject_prob``."""
    return features.select(
        *ROW_KEY, "well", *alias_columns(reject_prob=1 / (1 + F.exp(-model.score())))
    )


def evaluate_held_out(scores: DataFrame) -> DataFrame:
    """Compute class counts and ROC AUC for the held-out wells, with ties counting half."""
    counts = (
        scores.where("held_out")
        .groupBy("held_out", "reject_prob")
        .agg(
            *alias_columns(
                n_rejected="count_if(label = 'reject')",
                n_accepted="count_if(label = 'accept')",
            )
        )
    )
    ranked = with_running_aggregates(
        counts, ["held_out"], ["reject_prob"], accepted_below=sum_before("n_accepted")
    )
    concordant_pairs = "sum(n_rejected * (accepted_below + n_accepted / 2))"
    return ranked.selectExpr(
        "coalesce(sum(n_rejected), 0) AS n_rejected",
        "coalesce(sum(n_accepted), 0) AS n_accepted",
        f"try_divide({concordant_pairs}, double(sum(n_rejected)) * sum(n_accepted)) AS auc",
    )


def train_and_score(
    readings: DataFrame,
    reviews: DataFrame,
    cutoff: datetime,
    output_dir: str,
    config: AssayConfig = DEFAULT_ASSAY,
) -> DataFrame:
    """Train on verdicts before ``cutoff``, and write the ``model``, all ``scores`` and held-out ``quality`` metrics.

    Returns the scores. A labelled well is held out if it was first reviewed at or after ``cutoff``.
    """
    spark = readings.sparkSession
    features = well_features(readings, config)
    is_held_out = F.coalesce(
        F.col("first_judged_at") >= timestamp_literal(cutoff), F.lit(False)
    )
    with cached(features):
        train(features, reviews, cutoff).save(spark, f"{output_dir}/model")
        scored = score(features, LinearModel.load(spark, f"{output_dir}/model"))
        labelled = scored.join(well_labels(reviews), list(WELL_KEY), "left")
        scores = labelled.select(
            *ROW_KEY,
            "well",
            "label",
            *alias_columns(held_out=is_held_out),
            "reject_prob",
        )
        scores = write_table(scores, f"{output_dir}/scores")
    write_table(evaluate_held_out(scores), f"{output_dir}/quality")
    return scores
