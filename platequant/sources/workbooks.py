"""Parse plate export workbooks into typed readings, and report every rejected file."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platequant.config import DEFAULT_ASSAY
from platequant.functions.text import parse_count, parse_number
from platequant.plans.workspace import scratch_table
from platequant.schemas import READING_COLUMNS
from platequant.sources.files import BATCH_BYTES, map_files, to_spark_schema
from platequant.sources.folders import list_folder, read_listed_files
from platequant.sources.hadoop_files import tasks_can_open
from platequant.sources.xlsx import MissingSheet, SheetColumns, UnreadableWorkbook

FILE_EXTENSION = ".xlsx"

# Maps column names to the instrument's export headers. The micro sign is U+00B5. Older exports have no dye column.
HEADERS = {
    "well": "Well",
    "sample": "Sample",
    "target": "Target",
    "conc": "Conc(copies/µL)",
    "droplets": "Accepted Droplets",
    "dye": "DyeName(s)",
}

PART_ROWS = 10_000
_BATCH_ROWS = 50_000
_DECODED_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("modified_at", pa.timestamp("us")),
        ("plate_id", pa.string()),
        ("status", pa.string()),
        ("reason", pa.string()),
        ("missing_headers", pa.string()),
        ("has_dye", pa.bool_()),
        ("n_rows", pa.int64()),
        (
            "rows",
            pa.list_(
                pa.struct(
                    [("row_no", pa.int64()), *((name, pa.string()) for name in HEADERS)]
                )
            ),
        ),
        ("content", pa.binary()),
    ]
)


def _decode_file(file: dict, sheet: str, require_dye: bool) -> Iterator[dict]:
    """Decode one file in chunks. The whole sheet is validated first, so a corrupt file yields no partial data."""
    if not file["path"].endswith(FILE_EXTENSION):
        yield {
            **file,
            "status": "IGNORED",
            "reason": f"not an {FILE_EXTENSION} file",
            "content": None,
        }
        return
    plate_id = file["path"].removesuffix(FILE_EXTENSION)
    columns = SheetColumns(file["content"], sheet, list(HEADERS.values()))
    validation_result = _validate_sheet(columns, require_dye)
    yield {**file, "plate_id": plate_id, **validation_result}
    if validation_result.get("n_rows", 0) > PART_ROWS:
        remaining_rows = islice(columns, PART_ROWS, None)
        while chunk := list(islice(remaining_rows, PART_ROWS)):
            yield {"plate_id": plate_id, "rows": chunk}


def _validate_sheet(columns: SheetColumns, require_dye: bool) -> dict:
    rows = iter(columns)
    try:
        first_chunk = list(islice(rows, PART_ROWS))
        n_rows = len(first_chunk) + sum(1 for _ in rows)
    except UnreadableWorkbook as error:
        return {"status": "UNREADABLE", "reason": str(error)}
    except MissingSheet as error:
        return {"status": "NO_SHEET", "reason": str(error)}
    required_headers = [
        header for name, header in HEADERS.items() if require_dye or name != "dye"
    ]
    if missing := "|".join(
        header for header in required_headers if header not in columns.found
    ):
        return {
            "status": "MISSING_HEADER",
            "reason": f"row 1 lacks {missing}",
            "missing_headers": missing,
        }
    has_dye = HEADERS["dye"] in columns.found
    return {
        "status": "OK",
        "has_dye": has_dye,
        "n_rows": n_rows,
        "rows": first_chunk,
        "content": None,
    }


def _decode_files(
    sheet: str, require_dye: bool, files: Iterable[dict]
) -> Iterator[pa.RecordBatch]:
    """Decode files into batches bounded by sheet row count and by the bytes retained for invalid files.

    A file with no rows counts as one row.
    """
    batch, n_rows, n_bytes = [], 0, 0
    for record in (
        record for file in files for record in _decode_file(file, sheet, require_dye)
    ):
        batch.append(record)
        n_rows += len(record.get("rows", ())) or 1
        n_bytes += len(record.get("content") or b"")
        if n_rows >= _BATCH_ROWS or n_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, _DECODED_SCHEMA)
            batch, n_rows, n_bytes = [], 0, 0
    yield pa.RecordBatch.from_pylist(batch, _DECODED_SCHEMA)


def _decode_partition(
    sheet: str, require_dye: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    files = (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    )
    return _decode_files(sheet, require_dye, files)


def decode_workbooks(
    files: DataFrame, sheet: str = DEFAULT_ASSAY.sheet, *, require_dye: bool = False
) -> DataFrame:
    """Decode ``files`` (path, modified_at, content) on the executors. Errors are isolated per file.

    Each file has one row with a ``status``: IGNORED (wrong extension), UNREADABLE, NO_SHEET, MISSING_HEADER or OK.
    Invalid workbooks retain their ``content``. Valid ones have ``n_rows``, and the raw text of the first
    ``PART_ROWS`` rows in ``rows``. Longer sheets produce additional chunks with only ``plate_id`` and ``rows`` set.
    """
    decode = partial(_decode_partition, sheet, require_dye)
    return files.select("path", "modified_at", "content").mapInArrow(
        decode, to_spark_schema(_DECODED_SCHEMA)
    )


def decode_listed_files(
    listing: DataFrame,
    folder: str,
    sheet: str = DEFAULT_ASSAY.sheet,
    *,
    require_dye: bool = False,
) -> DataFrame:
    """Read and decode the files in ``listing`` from ``folder``. See ``decode_workbooks`` for the output.

    Tasks with direct folder access decode each file before reading the next, so they never buffer a whole partition.
    """
    if tasks_can_open(listing.sparkSession, folder):
        return map_files(
            listing,
            folder,
            FILE_EXTENSION,
            partial(_decode_files, sheet, require_dye),
            _DECODED_SCHEMA,
        )
    return decode_workbooks(
        read_listed_files(listing, folder, FILE_EXTENSION),
        sheet,
        require_dye=require_dye,
    )


def normalize(raw_df: DataFrame) -> DataFrame:
    """Parse raw sheet text into typed readings. Non-numeric or non-finite values, such as ``No Call``, become null."""
    return raw_df.withColumns(
        {"conc": parse_number("conc"), "droplets": parse_count("droplets")}
    ).select(*READING_COLUMNS)


def workbook_readings(decoded_df: DataFrame) -> DataFrame:
    """Return the readings from valid files. ``plate_id`` comes from the file path and ``row_no`` from the sheet row."""
    return normalize(decoded_df.select("plate_id", F.inline("rows")))


def workbook_files(decoded_df: DataFrame) -> DataFrame:
    """Return one row per file, without the sheet data."""
    return decoded_df.where("status IS NOT NULL").drop("rows")


def workbook_status(decoded_df: DataFrame) -> DataFrame:
    """Return the validation status, missing headers, dye flag and row count of each file."""
    return workbook_files(decoded_df).select(
        "path", "status", "missing_headers", "has_dye", "n_rows"
    )


def rejected_files(decoded_df: DataFrame) -> DataFrame:
    """Return the path, status and rejection reason of each ignored or invalid file."""
    return decoded_df.where("status != 'OK'").select("path", "status", "reason")


def decode_folder(
    spark: SparkSession, folder: str, sheet: str = DEFAULT_ASSAY.sheet
) -> DataFrame:
    """Decode every file under a folder recursively. See ``decode_workbooks`` for the output."""
    return decode_listed_files(list_folder(spark, folder), folder, sheet)


def read_workbooks(
    spark: SparkSession, folder: str, sheet: str = DEFAULT_ASSAY.sheet
) -> DataFrame:
    """Return the readings from all valid workbooks under a folder, materialized as a table to avoid decoding again."""
    return scratch_table(workbook_readings(decode_folder(spark, folder, sheet)))
