"""Headers and cell formatting for the two report layouts.

A report has four sections: the summary, the outlier wells, all wells and a footer. Each table has a title
and a header, even when empty, and is followed by two separator records that each contain a single space.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F

from platequant.config import AssayConfig
from platequant.functions.text import (
    number_cell,
    plain_cell,
    format_footer_line,
    text_cell,
)

SUMMARY, OUTLIERS, WELLS, FOOTER = range(4)
HEADER_LINE = 2
FIRST_DATA_LINE = 3

# Fixed text for both reports. The laboratories' templates depend on these exact strings.
SECTION_SEPARATOR = " "
SUMMARY_TITLE = "Summary Results:"
OUTLIER_TITLE = "Detected Outlier Values + or -{k:g} std:"
WELLS_TITLE = "Individual wells data:"
LOW_DROPLETS_HEADER = "DROPLETS<{limit}"
TIME_LABEL = "Date and Time:"
FACTOR_LABEL = "%IS correction Parameter:"
BACKGROUND_LABEL = "Negative control BCR-ABL1 background value:"


def format_csv_record(*cells: Column | str) -> Column:
    """Concatenate cells into one CSV record. Plain strings are treated as literals."""
    return F.concat_ws(",", *(F.lit(cell) for cell in cells))


class Layout(ABC):
    """Base class for report layouts. Each layout formats the tables of the analysis method with the same name."""

    name: ClassVar[str]
    summary_header: ClassVar[tuple[str, ...]]
    outlier_header: ClassVar[tuple[str, ...]]
    summary_order: ClassVar[str]

    @abstractmethod
    def summary_cells(self) -> list[Column]:
        """Format a summary row as string columns, in header order."""

    @abstractmethod
    def measured_cells(self) -> list[Column]:
        """Format a well's four measured values as string columns."""

    @abstractmethod
    def summary_title(self) -> Column:
        """Build the report's first record from a plate's run metadata."""

    @abstractmethod
    def footer(self) -> list[Column]:
        """Build the footer records from a plate's run metadata."""

    def well_cells(self) -> list[Column]:
        """Format a well as string columns, in header order. The outlier table omits the last cell."""
        quality_cells = map(plain_cell, ("droplets", "outlier_well", "low_droplets"))
        return [
            text_cell("well"),
            text_cell("sample"),
            *self.measured_cells(),
            *quality_cells,
        ]

    def well_header(self, config: AssayConfig) -> tuple[str, ...]:
        """Return the header for the table of all wells."""
        return (
            *self.outlier_header,
            LOW_DROPLETS_HEADER.format(limit=config.min_droplets),
        )


class CorrectedLayout(Layout):
    """Current report layout, with background-corrected results and control values in the title and footer."""

    name = "corrected"
    summary_header = (
        "",
        "SAMPLE",
        "BCR-ABL1",
        "corr.BCR-ABL1",
        "ABL1",
        "corr.%RATIO",
        "corr.%IS",
        "DROPLETS",
    )
    outlier_header = (
        "WELL",
        "SAMPLE",
        "BCR-ABL1",
        "ABL1",
        "%RATIO",
        "%IS",
        "DROPLETS",
        "OUTLIERWELL",
    )
    summary_order = "first_row"

    def summary_cells(self) -> list[Column]:
        not_determinable = F.when(F.expr("status = 'ND'"), "ND")
        return [
            F.lit(""),
            text_cell("sample"),
            number_cell("target_sum"),
            number_cell("corr_target"),
            number_cell("ref_sum"),
            not_determinable.otherwise(number_cell("corr_pct_ratio")),
            not_determinable.otherwise(number_cell("corr_pct_is")),
            plain_cell("droplets_sum"),
        ]

    def measured_cells(self) -> list[Column]:
        return [
            number_cell("target_conc"),
            number_cell("ref_conc"),
            number_cell("pct_ratio"),
            number_cell("pct_is"),
        ]

    def summary_title(self) -> Column:
        return format_csv_record(
            SUMMARY_TITLE,
            "",
            "",
            number_cell("background_reported"),
            "",
            "",
            number_cell("is_factor"),
        )

    def footer(self) -> list[Column]:
        return [
            text_cell("version"),
            format_csv_record(TIME_LABEL, F.col("run_time")),
            F.concat(format_footer_line(FACTOR_LABEL, "is_factor"), F.lit(" ")),
            format_footer_line(BACKGROUND_LABEL, "background_reported"),
        ]


class UncorrectedLayout(Layout):
    """Legacy report layout, with numbered samples and rounded values."""

    name = "uncorrected"
    summary_header = (
        "SAMPLE_NO",
        "SAMPLE_ID",
        "BCR_ABL1_COPIES",
        "ABL1_COPIES",
        "RATIO",
        "%_RATIO",
        "DROPLETS_SUM",
    )
    outlier_header = (
        "WELL",
        "SAMPLE_ID",
        "BCR_ABL1",
        "ABL1",
        "RATIO",
        "%_RATIO",
        "DROPLETS",
        "OUTLIER_WELL",
    )
    summary_order = "sample_no"

    def summary_cells(self) -> list[Column]:
        infinity_text = F.when(F.col("target_sum") < 0, "-inf").otherwise("inf")
        non_finite_text = F.when(F.expr("status = 'ND'"), infinity_text).when(
            F.expr("status = 'UNDEFINED'"), "nan"
        )
        return [
            plain_cell("sample_no"),
            text_cell("sample"),
            plain_cell("target_copies"),
            plain_cell("ref_copies"),
            non_finite_text.otherwise(number_cell("ratio")),
            non_finite_text.otherwise(number_cell("pct_ratio")),
            plain_cell("droplets_sum"),
        ]

    def measured_cells(self) -> list[Column]:
        return [
            plain_cell("target_copies"),
            plain_cell("ref_copies"),
            number_cell("ratio"),
            number_cell("pct_ratio"),
        ]

    def summary_title(self) -> Column:
        return format_csv_record(SUMMARY_TITLE)

    def footer(self) -> list[Column]:
        return [
            format_csv_record(TIME_LABEL),
            format_csv_record(text_cell("version"), F.col("run_time")),
        ]


LAYOUTS = {layout.name: layout for layout in (CorrectedLayout(), UncorrectedLayout())}
