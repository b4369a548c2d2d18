"""Streaming instrument monitors for well channel pairing, low droplet counts and background drift."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platequant.analytics.common import (
    INSTRUMENT_KEY,
    compute_plate_backgrounds,
    join_run_log,
)
from platequant.analytics.contamination import smooth_backgrounds
from platequant.config import DEFAULT_ASSAY, AssayConfig
from platequant.functions.columns import alias_columns
from platequant.functions.labels import is_low_droplet_count
from platequant.functions.ratios import percent, to_is, well_ratio
from platequant.operators.channels import channel_column, tag_channels
from platequant.operators.pairing import first_readings
from platequant.plans.keys import KeySet
from platequant.plans.workspace import checkpoint
from platequant.schemas import ROW_KEY, WELL_KEY
from platequant.sources.keyed_table import KeyedTable
from platequant.streaming.runner import start_stream


@dataclass(frozen=True)
class _Monitor:
    spark: SparkSession
    folder: str
    config: AssayConfig = DEFAULT_ASSAY


class WellMonitor(_Monitor):
    """Pairs each well's two readings by well name. The well's state is NO_FAM or NO_HEX until both have arrived."""

    @property
    def table(self) -> KeyedTable:
        """Output table with one row per plate and well."""
        schema = (
            "plate_id string, well string, state string, sample string, target_conc double, ref_conc double, "
            "droplets bigint, pct_is double"
        )
        return KeyedTable(self.spark, f"{self.folder}/wells", schema, keys=WELL_KEY)

    def start(self, readings: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query over ``readings``."""
        state = "CASE WHEN target IS NULL THEN 'NO_FAM' WHEN ref IS NULL THEN 'NO_HEX' ELSE 'PAIRED' END"
        pct_is = to_is(
            percent(well_ratio("target.conc", "ref.conc")), self.config.is_factor
        )
        wells = first_readings(tag_channels(readings, "dye", self.config)).select(
            *WELL_KEY,
            "ref.sample",
            "ref.droplets",
            *alias_columns(
                state=state,
                target_conc="target.conc",
                ref_conc="ref.conc",
                pct_is=F.when(F.expr(state) == "PAIRED", pct_is),
            ),
        )
        return start_stream(
            wells, lambda batch_df, _: self.table.replace(batch_df), self.folder, every
        )


class LowDropletMonitor(_Monitor):
    """Counts each instrument's low-droplet wells in sliding event-time windows."""

    WINDOW = "24 hours"
    SLIDE = "6 hours"

    @property
    def table(self) -> KeyedTable:
        """Output table with one row per instrument and window."""
        schema = (
            "instrument_id bigint, window_start timestamp_ntz, n_wells bigint, n_low bigint, low_share double, "
            "min_droplets bigint"
        )
        return KeyedTable(
            self.spark,
            f"{self.folder}/windows",
            schema,
            keys=[*INSTRUMENT_KEY, "window_start"],
        )

    def start(
        self, readings: DataFrame, plates: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query over ``readings``. ``plates`` is a static lookup table."""
        wells = (
            readings.where(channel_column("either") == self.config.reference_channel)
            .where("read_at IS NOT NULL AND droplets IS NOT NULL")
            .select(*ROW_KEY, "read_at", "droplets")
        )
        windows = (
            join_run_log(wells, plates)
            .dropDuplicates(list(ROW_KEY))
            .groupBy(*INSTRUMENT_KEY, F.window("read_at", self.WINDOW, self.SLIDE))
            .agg(
                *alias_columns(
                    n_wells="count(*)",
                    n_low=F.count_if(
                        is_low_droplet_count("droplets", self.config.min_droplets)
                    ),
                    min_droplets="min(droplets)",
                )
            )
            .selectExpr(
                "*", "window.start AS window_start", "n_low / n_wells AS low_share"
            )
        )
        return start_stream(
            windows,
            lambda batch_df, _: self.table.replace(batch_df),
            self.folder,
            every,
        )


class BackgroundMonitor(_Monitor):
    """Maintains each instrument's smoothed control background.

    A late reading changes its plate's background and every subsequent smoothed value. The monitor therefore stores
    per-plate backgrounds and end-of-day state, and recomputes the smoothing from the earliest affected day.
    """

    _STATE = "n_plates bigint, last_plate_id string, last_background double, smoothed double, peak_smoothed double"
    _INSTRUMENT_DAY = "concat_ws(' ', day, instrument_id) AS instrument_day"

    @property
    def backgrounds(self) -> KeyedTable:
        """Background table with one row per plate that is in the run log and has a control."""
        schema = "instrument_day string, plate_id string, instrument_id bigint, run_at timestamp_ntz, background double"
        return KeyedTable(
            self.spark,
            f"{self.folder}/backgrounds",
            schema,
            keys=["instrument_day", "plate_id"],
        )

    @property
    def days(self) -> KeyedTable:
        """End-of-day state table with one row per instrument and day."""
        schema = f"instrument_id bigint, day date, {self._STATE}"
        return KeyedTable(
            self.spark, f"{self.folder}/days", schema, keys=[*INSTRUMENT_KEY, "day"]
        )

    @property
    def table(self) -> KeyedTable:
        """Output table with one row per instrument."""
        return KeyedTable(
            self.spark,
            f"{self.folder}/instruments",
            f"instrument_id bigint, {self._STATE}",
            INSTRUMENT_KEY,
        )

    def start(
        self, readings: DataFrame, plates: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query over ``readings``. ``plates`` is a static lookup table."""
        backgrounds = compute_plate_backgrounds(readings, self.config)
        return start_stream(
            backgrounds,
            lambda batch_df, _: self.update(join_run_log(batch_df, plates)),
            self.folder,
            every,
        )

    def update(self, runs: DataFrame) -> None:
        """Upsert the backgrounds of ``runs`` and recompute the smoothed state of the affected instruments."""
        runs = checkpoint(
            runs.withColumn("day", F.to_date("run_at")).selectExpr(
                "*", self._INSTRUMENT_DAY
            )
        )
        first_affected_days = checkpoint(
            runs.groupBy(*INSTRUMENT_KEY).agg(*alias_columns(first_day="min(day)"))
        )
        instruments = KeySet(first_affected_days.select(*INSTRUMENT_KEY))
        if instruments.is_empty:
            return
        self.backgrounds.replace(runs)
        daily_state = self.days.read(instruments).join(
            first_affected_days, *INSTRUMENT_KEY
        )
        stale_days = (
            daily_state.where("day >= first_day")
            .selectExpr(self._INSTRUMENT_DAY)
            .union(runs.select("instrument_day"))
        )
        affected_runs = self.backgrounds.read(
            KeySet(checkpoint(stale_days.distinct()))
        ).withColumn("day", F.to_date("run_at"))

        # Seed the smoothing with the last value before the affected days. Its row has a null time and day, so it sorts first.
        seed = (
            daily_state.where("day < first_day")
            .groupBy(*INSTRUMENT_KEY)
            .agg(*alias_columns(background="max_by(smoothed, day)"))
        )
        history = checkpoint(affected_runs.unionByName(seed, allowMissingColumns=True))
        self.days.replace(
            smooth_backgrounds(history, per=["day"]).where("day IS NOT NULL")
        )

        latest_exprs = {
            name: f"max_by({name}, day)"
            for name in ("last_plate_id", "last_background", "smoothed")
        }
        agg_exprs = alias_columns(
            n_plates="sum(n_plates)", **latest_exprs, peak_smoothed="max(peak_smoothed)"
        )
        self.table.replace(
            self.days.read(instruments).groupBy(*INSTRUMENT_KEY).agg(*agg_exprs)
        )
