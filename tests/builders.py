"""Builders for the small synthetic plates and workbooks used in tests."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from typing import NamedTuple
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from platequant.schemas import TABLE_SCHEMAS
from platequant.sources.workbooks import HEADERS

_ARROW_TYPES = {
    "boolean": pa.bool_(),
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class Reading(NamedTuple):
    plate_id: str
    row_no: int
    well: str | None
    sample: str | None
    target: str | None
    dye: str | None
    conc: float | None
    droplets: int | None
    read_at: datetime | None = None


def well_name(index: int) -> str:
    return f"{chr(ord('A') + index // 12)}{index % 12 + 1:02d}"


def make_plate(wells: Iterable[tuple], plate_id: str = "p") -> list[Reading]:
    """Build a FAM row followed by a HEX row for each ``(sample, target, reference[, droplets])``, valid for both methods."""
    rows = []
    for index, (sample, target, reference, *droplets) in enumerate(wells):
        n_droplets = droplets[0] if droplets else 15000
        for channel, conc in [("FAM", target), ("HEX", reference)]:
            rows.append(
                Reading(
                    plate_id,
                    2 + len(rows),
                    well_name(index),
                    sample,
                    channel,
                    channel,
                    conc,
                    n_droplets,
                )
            )
    return rows


CONTROL_WELLS = [("Negative", 0.5, 1000), ("Negative", 1.5, 1000)]

ALL_BRANCH_WELLS = [
    *CONTROL_WELLS,
    ("P1", 10, 1000, 11999),
    ("P1", 10, 1000, 12000),
    *[("P1", 10, 1000)] * 3,
    ("P1", 100, 1000),
    ("Low", 0.25, 1000),
    ("Low", 0.75, 1000),
    ("NoRef", 5, 0),
    ("NoRef", 7, 0),
    *[("NTC", 0, 0)] * 2,
    ("Single", 20, 1000),
    *[("Twin", 125, 1000)] * 2,
]


def arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, TABLE_SCHEMAS.get(schema, schema).split(","))
    ]
    return pa.Table.from_struct_array(
        pa.array(list(map(tuple, rows)), pa.struct(fields))
    )


def frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = "readings"
) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a flat DDL string or the name of a known table."""
    return spark.createDataFrame(
        arrow_table(rows, schema), TABLE_SCHEMAS.get(schema, schema)
    )


def write_rows(path: Path, rows: Iterable[Sequence], schema: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, schema), path)


def index_by(df: DataFrame, key: str) -> dict[object, Row]:
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    return [tuple(row) for row in df.orderBy(*columns).select(*columns).collect()]


class RawCell(NamedTuple):
    """A cell defined by its type attribute and inner XML."""

    kind: str
    xml: str


def _relationships_xml(rels: Iterable[tuple[str, str]]) -> str:
    elements = (
        f'<Relationship Id="r{n}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(rels)
    )
    return (
        f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(elements)}</Relationships>'
    )


def make_workbook(
    sheets: Mapping[str, Mapping[int, Sequence]], shared: bool = True
) -> bytes:
    """Build an .xlsx file from cell values keyed by sheet name and row number. ``None`` cells are omitted."""
    shared_strings: list[str] = []

    def render_cell(value: object, cell_ref: str) -> str:
        if isinstance(value, str):
            text = f'<t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t>'
            shared_strings.append(f"<si>{text}</si>")
            value = (
                RawCell("s", f"<v>{len(shared_strings) - 1}</v>")
                if shared
                else RawCell("inlineStr", f"<is>{text}</is>")
            )
        elif not isinstance(value, RawCell):
            value = RawCell("n", f"<v>{value!r}</v>")
        return f'<c r="{cell_ref}" t="{value.kind}">{value.xml}</c>'

    def render_row(row_no: int, cells: Sequence) -> str:
        elements = (
            render_cell(value, f"{chr(ord('A') + n)}{row_no}")
            for n, value in enumerate(cells)
            if value is not None
        )
        return f'<row r="{row_no}">{"".join(elements)}</row>'

    entries = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{n}"/>' for n, name in enumerate(sheets)
    )
    parts = {
        "_rels/.rels": _relationships_xml([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><sheets>{entries}</sheets></workbook>',
    }
    rels = []
    for n, rows in enumerate(sheets.values()):
        sheet_data = "".join(
            render_row(row_no, cells) for row_no, cells in rows.items()
        )
        parts[f"xl/tabs/{n}.xml"] = (
            f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{sheet_data}</sheetData></worksheet>'
        )
        rels.append(("worksheet", f"tabs/{n}.xml"))
    if shared:
        parts["xl/texts.xml"] = (
            f'<sst xmlns="{_MAIN_NS}">{"".join(shared_strings)}</sst>'
        )
        rels.append(("sharedStrings", "/xl/texts.xml"))
    parts["xl/_rels/workbook.xml.rels"] = _relationships_xml(rels)

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_plate_export(
    readings: Iterable[Reading],
    columns: Sequence[str] = tuple(HEADERS),
    shared: bool = True,
) -> bytes:
    """Build a plate's workbook in the instrument's export format."""
    rows = {
        reading.row_no: [getattr(reading, name) for name in columns]
        for reading in readings
    }
    return make_workbook(
        {
            "Sheet": {
                1: [HEADERS[name] for name in columns],
                **dict(sorted(rows.items())),
            }
        },
        shared,
    )


def write_files(folder: Path, files: Mapping[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def read_reports(folder: str | Path) -> dict[str, bytes]:
    """Read all files under ``folder`` recursively, skipping the ``.crc`` checksums that Hadoop writes on local disks."""
    files = (
        file
        for file in Path(folder).rglob("*")
        if file.is_file() and file.suffix != ".crc"
    )
    return {str(file.relative_to(folder)): file.read_bytes() for file in files}
