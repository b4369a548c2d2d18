"""Two-channel droplet assay analysis on Spark, for any number of plates."""

import sys

from pyspark import cloudpickle

from platequant.analysis import Analysis, analyze_corrected, analyze_uncorrected
from platequant.config import AssayConfig, RunStamp
from platequant.reports.writer import write_reports
from platequant.session import build_session
from platequant.sources.tables import read_table
from platequant.sources.workbooks import read_workbooks

# Pickle the few functions that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Analysis",
    "AssayConfig",
    "RunStamp",
    "analyze_corrected",
    "analyze_uncorrected",
    "build_session",
    "read_table",
    "read_workbooks",
    "write_reports",
]
