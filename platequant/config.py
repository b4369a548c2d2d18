"""Assay configuration and the run metadata (version label and timestamp) written to outputs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime


@dataclass(frozen=True)
class AssayConfig:
    """Plate analysis settings. The defaults are for the BCR-ABL1 / ABL1 assay.

    Attributes:
        target_channel: Channel that measures the target transcript.
        reference_channel: Channel that measures the reference transcript.
        outlier_sds: Outlier threshold for a well, in standard deviations from its sample's mean.
        control_name: Sample name of the negative control, whose signal is the plate's background.
        blank_name: Sample name of the no-template control wells.
        min_droplets: Wells with fewer accepted droplets are flagged, but never excluded.
        is_factor: Converts a percent ratio to the International Scale.
        sheet: Name of the worksheet that contains the readings in an export.
    """

    target_channel: str = "FAM"
    reference_channel: str = "HEX"
    outlier_sds: float = 2.0
    control_name: str = "Negative"
    blank_name: str = "NTC"
    min_droplets: int = 12000
    is_factor: float = 0.89
    sheet: str = "Sheet"

    def __post_init__(self) -> None:
        if self.target_channel == self.reference_channel:
            raise ValueError(
                f"target and reference cannot both be read from channel {self.target_channel!r}"
            )


DEFAULT_ASSAY = AssayConfig()


@dataclass(frozen=True)
class RunStamp:
    """Version label and timestamp printed on reports. Defaults to the analysis method's label and the write time."""

    version: str | None = None
    run_time: datetime | None = None

    def at_run_time(self) -> RunStamp:
        """Return a copy with ``run_time`` set to now if unset, so that multiple outputs share one timestamp."""
        return RunStamp(self.version, self.run_time or datetime.now())


DEFAULT_STAMP = RunStamp()
