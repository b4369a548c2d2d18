"""Generate a small synthetic laboratory dataset covering most row-level data quality issues."""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.builders import Reading, well_name, write_rows

EDGE_CASE_PLATE_IDS = ["", "a", "a/", "a.csv/b", "../up", "/abs//x", "_staging/.hid"]
EDGE_CASE_PLATE_IDS += ["50% [x]*?{y}:z+^", "é/検体", "😀", "～", "n" * 400]
EDGE_CASE_SAMPLES = ["", " ", "0123", "two\nlines", "cr\rlf\r\n", 'say "x", y', "a\\b"]
EDGE_CASE_SAMPLES += ["Summary Results:", "ND", "s1 ", "\tS2", "negative"]
CALIBRATORS = {"C-high": 10.0, "C-mid": 1.0, "C-low": 0.1}
CALIBRATORS |= {"C-zero": 0.0, "C-none": None, "C-nan": math.nan, "C-idle": 2.0}
SPECIMENS = [f"S{i}" for i in range(160)]
START = datetime(2024, 10, 1)


def _maybe_edge_case(
    rng: Random, default: object, *edge_cases: object, chance: float = 0.03
) -> object:
    return rng.choice(edge_cases) if rng.random() < chance else default


def _random_concentration(rng: Random, level: float) -> float | None:
    """Return a random concentration. Finite values are multiples of 1/1024, so sums are exact in any order."""
    concentration = (
        round(
            level
            * rng.uniform(0.7, 1.3)
            * _maybe_edge_case(rng, 1, 0, 20, chance=0.1)
            * 1024
        )
        / 1024
    )
    return _maybe_edge_case(
        rng, concentration, None, math.nan, math.inf, -math.inf, -1.0, 0.0
    )


def _random_plate(rng: Random, plate_id: str) -> list[Reading]:
    samples = [
        *rng.sample(SPECIMENS[:-5], 4),
        *rng.sample(list(CALIBRATORS)[:-1], 2),
        rng.choice(EDGE_CASE_SAMPLES),
    ]
    levels = {sample: 10 ** rng.uniform(-1, 2.5) for sample in samples}
    levels |= {
        _maybe_edge_case(rng, "Negative", "NEG", chance=0.1): 0.3,
        "NTC": rng.choice([0, 0.2, 0.2]),
    }
    zero_reference_sample = rng.choice([*samples, None, None])
    well_samples = [
        sample for sample in levels for _ in range(rng.choice([1, 2, 3, 3, 4, 7, 10]))
    ]
    rng.shuffle(well_samples)
    channel_format = rng.choice(["dye", "dye", "both", "both", "target"])
    error_rate = rng.choice([0, 0, 0.02])
    read_at = START + timedelta(hours=6 * rng.randrange(500))
    rows, row_no = [], rng.choice([2, 2, -5, 2**40])
    for index, sample in enumerate(well_samples):
        for channel in ("FAM", "HEX"):
            row_no += rng.choice([1, 1, 3])
            level = (
                levels[sample]
                if channel == "FAM"
                else 0 if sample == zero_reference_sample else 2000
            )
            reading = Reading(
                plate_id,
                row_no,
                _maybe_edge_case(
                    rng,
                    well_name(index),
                    None,
                    "A01",
                    "b07",
                    "A01\n",
                    chance=error_rate,
                ),
                _maybe_edge_case(rng, sample, None, chance=error_rate),
                channel if channel_format != "dye" else "ABL1",
                (
                    _maybe_edge_case(
                        rng, channel, None, "fam", "HEX ", chance=error_rate
                    )
                    if channel_format != "target"
                    else None
                ),
                _random_concentration(rng, level),
                _maybe_edge_case(
                    rng, rng.randrange(10000, 20000), None, 0, 11999, 12000, chance=0.1
                ),
                _maybe_edge_case(
                    rng,
                    read_at + timedelta(minutes=10 * index),
                    None,
                    datetime(1969, 12, 31, 23, 59),
                ),
            )
            rows += (
                [reading]
                * _maybe_edge_case(rng, 1, 2, 3)
                * _maybe_edge_case(rng, 1, 0, chance=error_rate)
            )
    return rows


def _random_changes(rng: Random, readings: list[Reading]) -> list[tuple]:
    target_rows = [
        row for row in readings if row.plate_id in ("a", "run-1", "run-2", "run-3")
    ]
    ops = ["upsert", "upsert", "delete", "UPSERT", "", None]
    edits = [(rng.choice(ops), row) for row in rng.sample(target_rows, 25) * 3]
    edits += [("delete", row) for row in readings if row.plate_id == "run-4"]
    edits += [("upsert", row) for row in _random_plate(rng, "added")]
    edits += [
        ("delete", row._replace(plate_id="never stored")) for row in target_rows[:2]
    ]
    changes = [
        (
            change_id,
            START + timedelta(days=rng.randrange(3)),
            op,
            *row._replace(conc=_random_concentration(rng, 500))[:-1],
        )
        for change_id, (op, row) in enumerate(edits)
    ]
    return changes + rng.sample(changes, 20)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every table except ``workbooks``, keyed by table name."""
    rng = Random(seed)
    plate_ids = [*EDGE_CASE_PLATE_IDS, *(f"run-{i}" for i in range(48))]
    readings = [row for plate_id in plate_ids for row in _random_plate(rng, plate_id)]
    source_rows = [row for row in readings if row.plate_id == "run-0"]
    readings += [
        row._replace(plate_id=copy_id, read_at=None)
        for copy_id in ("😀 copy", "～ copy")
        for row in source_rows
    ]
    readings += [
        row._replace(plate_id="swapped nulls", target=row.dye, dye=row.target)
        for row in source_rows
    ]
    readings += [
        row._replace(plate_id="short copy")
        for row in source_rows
        if row.row_no != source_rows[-1].row_no
    ]
    rng.shuffle(readings)

    def random_timestamp() -> datetime:
        return START + timedelta(days=10 * rng.randrange(20), hours=rng.choice([0, 23]))

    def random_patient_id() -> int | None:
        """Return a random patient ID, skewed so that patient 0 has about a third of the specimens."""
        return _maybe_edge_case(rng, max(0, rng.randrange(-12, 25)), None)

    return {
        "readings": readings,
        "reading_changes": _random_changes(rng, readings),
        "plates": [
            (
                plate_id,
                rng.choice([1, 1, 1, 1, 2, 9]),
                random_timestamp(),
                rng.choice(["L1", "L2", "l1", None]),
                None,
                None,
            )
            for plate_id in [*plate_ids[:-4], "never read"]
        ],
        "instruments": [(1, "North", None), (2, "South", "M2"), (3, "Idle", "M3")],
        "calibrators": list(CALIBRATORS.items()),
        "specimens": [
            (
                sample,
                random_patient_id(),
                _maybe_edge_case(rng, random_timestamp(), None),
                None,
            )
            for sample in [*SPECIMENS[:100], *SPECIMENS[105:], "", "0123"]
        ],
        "assay_settings": [
            (1, "North", START + timedelta(days=30), 1.1, 1.75, 15000, "NEG"),
            (2, "North", START + timedelta(days=90), 0.5, 3.0, None, None),
            (3, "North", START + timedelta(days=90), math.nan, 1.25, 11000, "NTC"),
            (4, "South", START, None, math.inf, None, None),
        ],
        "well_reviews": [
            (
                review_id,
                row.plate_id,
                row.well,
                random_timestamp(),
                rng.choice(["accept", "accept", "reject", "unsure", None]),
            )
            for review_id, row in enumerate(rng.choices(readings, k=600))
            if row.well is not None
        ],
    }


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    for table_name, rows in make_edge_case_tables(seed).items():
        write_rows(output_dir / f"{table_name}.parquet", rows, table_name)
    return str(output_dir)
