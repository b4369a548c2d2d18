"""Write the three result tables of an analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame

from platequant.analysis import Analysis
from platequant.sources.tables import write_table


def write_result_tables(analysis: Analysis, folder: str) -> DataFrame:
    """Write ``wells``, ``outliers`` and ``summary`` in a single pass over the readings, and return the summary."""
    with analysis.flagged.cached():
        write_table(analysis.wells, f"{folder}/wells")
        write_table(analysis.outliers, f"{folder}/outliers")
        return write_table(analysis.summary, f"{folder}/summary")
