"""Classify readings into the target and reference channels."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platequant.config import DEFAULT_ASSAY, AssayConfig
from platequant.functions.columns import alias_columns
from platequant.functions.ratios import finite
from platequant.schemas import READING_COLUMNS

ChannelSource = Literal["dye", "target", "either"]

# Current exports store the channel name in the dye column; legacy exports have no dye and use the target column.
_CHANNEL = {"dye": "dye", "target": "target", "either": "coalesce(dye, target)"}


def channel_column(by: ChannelSource) -> Column:
    """Return the column expression for a reading's channel name."""
    if by not in _CHANNEL:
        raise ValueError(
            f"channels are named by one of {sorted(_CHANNEL)}, not by {by!r}"
        )
    return F.expr(_CHANNEL[by])


def clean_readings(readings: DataFrame) -> DataFrame:
    """Select the reading columns and replace NaN and infinite concentrations with null."""
    return readings.select(*READING_COLUMNS).withColumn("conc", finite("conc"))


def split_channels(
    readings: DataFrame, by: ChannelSource = "dye", config: AssayConfig = DEFAULT_ASSAY
) -> tuple[DataFrame, DataFrame]:
    """Split readings into reference and target DataFrames by exact channel name, dropping other channels."""
    cleaned = clean_readings(readings)
    channel = channel_column(by)
    return cleaned.where(channel == config.reference_channel), cleaned.where(
        channel == config.target_channel
    )


def tag_channels(
    readings: DataFrame, by: ChannelSource = "dye", config: AssayConfig = DEFAULT_ASSAY
) -> DataFrame:
    """Return reference and target readings with an ``is_ref`` flag, so both channels are read in a single scan."""
    channel = channel_column(by)
    return readings.where(
        channel.isin(config.reference_channel, config.target_channel)
    ).select(
        "plate_id",
        "row_no",
        "well",
        "sample",
        "droplets",
        *alias_columns(conc=finite("conc"), is_ref=channel == config.reference_channel),
    )
