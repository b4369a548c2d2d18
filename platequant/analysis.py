"""End-to-end corrected and uncorrected analyses that build summary, outlier and well tables from readings."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platequant.config import DEFAULT_ASSAY, DEFAULT_STAMP, AssayConfig, RunStamp
from platequant.functions.columns import alias_columns
from platequant.functions.labels import format_run_time, low_droplets, outlier_label
from platequant.functions.ratios import ratio_status
from platequant.functions.rounding import round4, round_copies, truncate_copies
from platequant.operators.channels import ChannelSource
from platequant.operators.correction import control_background, correct_background
from platequant.operators.outliers import flag_outliers
from platequant.operators.pairing import Pairing, pair_channels
from platequant.operators.pooling import number_samples, pool_samples, pooled_ratio
from platequant.plans.grouping import Grouping
from platequant.plans.plates import Plates
from platequant.schemas import (
    CORRECTED_SUMMARY_SCHEMA,
    PLATE_KEY,
    UNCORRECTED_SUMMARY_SCHEMA,
    column_names,
)


class Analysis(ABC):
    """Results of one analysis method for any number of plates. Each query plan is built lazily on first access."""

    method: ClassVar[str]
    version: ClassVar[str]
    summary_schema: ClassVar[str]

    def __init__(
        self,
        readings: Plates,
        config: AssayConfig,
        by: ChannelSource,
        pairing: Pairing = "position",
    ):
        self.config = config
        self.paired = readings.map(
            lambda df, grouping: pair_channels(
                df, grouping, by=by, pairing=pairing, config=config
            )
        )

    @cached_property
    def tested(self) -> Plates:
        """All wells with their replicate statistics and outlier flag."""
        return self.paired.map(
            lambda wells, grouping: flag_outliers(
                wells, grouping, k=self.config.outlier_sds
            )
        )

    @cached_property
    def flagged(self) -> Plates:
        """All wells with their outlier flag but no statistics. Jobs cache this, as all three tables derive from it."""
        return self.tested.map(
            lambda wells, _: wells.drop(
                "n_replicates", "pct_mean", "pct_sd", "pct_band"
            )
        )

    @cached_property
    def samples(self) -> DataFrame:
        """The summary plus any additional columns required by its report."""
        return self.flagged.map(self._summarise).rows()

    @cached_property
    def summary(self) -> DataFrame:
        """One row per plate and sample with at least one retained well."""
        return self.samples.select(*column_names(self.summary_schema))

    @cached_property
    def wells(self) -> DataFrame:
        """All wells, uncorrected, with their outlier and low-droplet flags."""
        return self._well_table(self.flagged.rows())

    @cached_property
    def outliers(self) -> DataFrame:
        """Outlier wells excluded from pooling."""
        return self._well_table(self.flagged.rows().where("is_outlier")).drop(
            "low_droplets"
        )

    def run_metadata(self, stamp: RunStamp = DEFAULT_STAMP) -> DataFrame:
        """Return one row per plate with the run's version, time and IS factor, and the plate's control statistics."""
        controls = control_background(self.flagged.rows(), self.config.control_name)
        run_cols = alias_columns(
            version=F.lit(stamp.version or self.version),
            run_time=format_run_time(stamp.at_run_time().run_time),
            is_factor=F.lit(float(self.config.is_factor)),
        )
        return controls.select("plate_id", *run_cols, *controls.columns[1:])

    def _well_table(self, flagged: DataFrame) -> DataFrame:
        flag_cols = alias_columns(
            outlier_well=outlier_label("is_outlier"),
            low_droplets=low_droplets("droplets", self.config.min_droplets),
        )
        return flagged.select(
            "plate_id",
            "row_no",
            "well",
            "sample",
            *self._well_values(),
            "droplets",
            *flag_cols,
        )

    @abstractmethod
    def _well_values(self) -> list[Column | str]:
        """Return the four measurement columns of the well tables."""

    @abstractmethod
    def _summarise(self, flagged: DataFrame, grouping: Grouping) -> DataFrame:
        """Aggregate flagged wells into summary rows."""


class CorrectedAnalysis(Analysis):
    """The current method: subtract the control background and convert to the International Scale."""

    method = "corrected"
    version = "v4"
    summary_schema = CORRECTED_SUMMARY_SCHEMA

    def correct(
        self,
        samples: DataFrame,
        grouping: Grouping,
        group_cols: Sequence[str] = PLATE_KEY,
    ) -> DataFrame:
        """Apply background correction using the configured control name and International Scale factor."""
        config = self.config
        return correct_background(
            samples,
            grouping,
            control=config.control_name,
            is_factor=config.is_factor,
            per=group_cols,
        )

    def _well_values(self) -> list[Column | str]:
        return ["target_conc", "ref_conc", "pct_ratio", "pct_is"]

    def _summarise(self, flagged: DataFrame, grouping: Grouping) -> DataFrame:
        return self.correct(pool_samples(flagged), grouping).select(
            *column_names(self.summary_schema)
        )


class UncorrectedAnalysis(Analysis):
    """The legacy method: no background correction, numbered samples, integer copy counts and four-decimal ratios."""

    method = "uncorrected"
    version = "v3.1"
    summary_schema = UNCORRECTED_SUMMARY_SCHEMA

    def _well_values(self) -> list[Column | str]:
        return alias_columns(
            target_copies=round_copies("target_conc"),
            ref_copies=round_copies("ref_conc"),
            ratio=round4("ratio"),
            pct_ratio=round4("pct_ratio"),
        )

    def _summarise(self, flagged: DataFrame, grouping: Grouping) -> DataFrame:
        report_cols = {
            "target_copies": truncate_copies("target_sum"),
            "ref_copies": truncate_copies("ref_sum"),
            "ratio": round4("pooled_ratio"),
            "pct_ratio": round4("pooled_pct"),
            "status": ratio_status("target_sum", "ref_sum"),
        }
        samples = pooled_ratio(number_samples(pool_samples(flagged), grouping))
        return samples.withColumns(report_cols).select(
            *column_names(self.summary_schema), "target_sum"
        )


def analyze_corrected(
    readings: DataFrame,
    config: AssayConfig = DEFAULT_ASSAY,
    *,
    by: ChannelSource = "dye",
    pairing: Pairing = "position",
) -> CorrectedAnalysis:
    """Analyse every plate in ``readings`` using the current, background-corrected method."""
    return CorrectedAnalysis(Plates.of(readings), config, by, pairing)


def analyze_uncorrected(
    readings: DataFrame,
    config: AssayConfig = DEFAULT_ASSAY,
    *,
    by: ChannelSource = "target",
    pairing: Pairing = "position",
) -> UncorrectedAnalysis:
    """Analyse every plate in ``readings`` using the legacy, uncorrected method."""
    return UncorrectedAnalysis(Plates.of(readings), config, by, pairing)


ANALYSIS_METHODS = {"corrected": analyze_corrected, "uncorrected": analyze_uncorrected}
