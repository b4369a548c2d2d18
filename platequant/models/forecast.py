"""Forecast a patient's next result from their history so that unexpected results can be checked before release."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platequant.analytics.patients import (
    FLOOR_LOG,
    LOG_LEVEL,
    PATIENT_KEY,
    VISIT_ORDER,
    get_visits,
)
from platequant.functions.columns import alias_columns, timestamp_literal
from platequant.models.linear import LinearModel
from platequant.plans.sequences import (
    min_before,
    previous_row,
    sum_before,
    with_running_aggregates,
)
from platequant.sources.tables import write_table

_PENALTY = 2e-3

# The features capture three effects: levels fall early in treatment, individual results vary around the
# patient's mean, and a retest after a short interval stays close to the previous result.
FEATURES = {
    "last_level": "previous_log",
    "last_level_squared": "least(previous_log * previous_log, 9)",
    "above_own_mean": "previous_log - mean_log",
    "risen_above_mean": "greatest(previous_log - mean_log, 0)",
    "above_own_lowest": "previous_log - lowest_log",
    "newness": "1 / n_earlier",
    "level_while_new": "previous_log / n_earlier",
    "was_undetected": f"double(previous_log <= {FLOOR_LOG})",
    "mean_if_undetected": f"IF(previous_log <= {FLOOR_LOG}, mean_log - previous_log, 0)",
    "promptness": "exp(-days_since / 14)",
    "prompt_after_change": "exp(-days_since / 14) * (previous_log - mean_log)",
}


def build_follow_up_features(released: DataFrame) -> DataFrame:
    """Build features for each result after a patient's first, using only prior results and its collection date."""
    history = with_running_aggregates(
        get_visits(released).withColumn("actual_log", F.expr(LOG_LEVEL)),
        PATIENT_KEY,
        VISIT_ORDER,
        before=previous_row("collected_at", "actual_log"),
        n_earlier=sum_before("1"),
        # Sum integer millionths so that the total does not depend on how a long history is partitioned.
        total_micro_log=sum_before("bigint(actual_log * 1e6)"),
        lowest_log=min_before("actual_log"),
    )
    return (
        history.where("n_earlier > 0")
        .selectExpr(
            "*",
            "before.actual_log AS previous_log",
            "total_micro_log / 1e6 / n_earlier AS mean_log",
            "datediff(collected_at, before.collected_at) AS days_since",
        )
        .select(
            "sample",
            "patient_id",
            "collected_at",
            "actual_log",
            "previous_log",
            *alias_columns(**FEATURES),
        )
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the RMSE of the forecasts and of a naive baseline that repeats the previous result."""
    return forecasts.selectExpr(
        "count(*) AS n_forecasts",
        "sqrt(avg(pow(predicted_log - actual_log, 2))) AS rmse",
        "sqrt(avg(pow(previous_log - actual_log, 2))) AS rmse_of_repeating",
    )


def train_and_forecast(
    released: DataFrame, cutoff: datetime, output_dir: str
) -> DataFrame:
    """Train on changes in log level between visits before ``cutoff``, and forecast results at or after it.

    Writes the ``model``, ``forecasts`` and ``errors`` tables, and returns the forecasts.
    """
    features = build_follow_up_features(released)
    is_training = F.col("collected_at") < timestamp_literal(cutoff)
    examples = features.where(is_training).withColumn(
        "label", F.expr("actual_log - previous_log")
    )
    model = LinearModel.fit(examples, list(FEATURES), "gaussian", _PENALTY)
    model.save(released.sparkSession, f"{output_dir}/model")

    predicted = F.greatest(
        F.col("previous_log") + model.score(), F.lit(FLOOR_LOG)
    ).alias("predicted_log")
    forecasts = features.where(~is_training).select(
        "sample", "patient_id", "actual_log", "previous_log", predicted
    )
    forecasts = write_table(forecasts, f"{output_dir}/forecasts")
    write_table(forecast_errors(forecasts), f"{output_dir}/errors")
    return forecasts
