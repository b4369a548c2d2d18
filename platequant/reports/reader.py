"""Read folders of CSV reports into DataFrames.

Spark's CSV source can neither number a file's records nor preserve ragged and blank ones,
so Python tasks parse the files into records. Cell values are then interpreted with Spark expressions.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platequant.config import DEFAULT_ASSAY
from platequant.functions.columns import Expression, as_column, alias_columns
from platequant.plans.keys import KeySet
from platequant.reports import layouts
from platequant.reports.layouts import (
    FIRST_DATA_LINE,
    FOOTER,
    HEADER_LINE,
    LAYOUTS,
    OUTLIERS,
    SUMMARY,
)
from platequant.reports.names import parse_plate_id, report_path
from platequant.sources.files import (
    AUXILIARY_FILE_PATTERN,
    repartition_by_file_count,
    to_spark_schema,
)
from platequant.sources.folders import list_folder, read_listed_files
from platequant.sources.hadoop_files import tasks_can_open
from platequant.sources.paths import resolve_arrow_path, qualify_path

_BATCH_RECORDS = 10_000
_MAX_CELL_CHARACTERS = 2**31 - 1
_RECORD_TYPE = pa.struct(
    [
        ("path", pa.string()),
        ("plate_id", pa.string()),
        ("fault", pa.string()),
        ("layout", pa.string()),
        ("record_no", pa.int64()),
        ("part", pa.int32()),
        ("line_no", pa.int64()),
        ("cells", pa.list_(pa.string())),
    ]
)

# Maps each summary header to its layout name and the column counts of that layout's three tables.
_LAYOUTS_BY_HEADER = {
    layout.summary_header: (
        layout.name,
        (
            len(layout.summary_header),
            len(layout.outlier_header),
            len(layout.well_header(DEFAULT_ASSAY)),
        ),
    )
    for layout in LAYOUTS.values()
}
_SEPARATOR_RECORD = [layouts.SECTION_SEPARATOR]


def _parse_report_records(lines: Iterable[str], last_part: int) -> Iterator[tuple]:
    """Yield (layout, record number, section, line in section, cells). Raise ValueError for an invalid report.

    Sections are delimited by separator records, so a sample named like a title cannot start a new section.
    """
    records = csv.reader(lines, strict=True)
    first_records = list(islice(records, 2))
    if len(first_records) < 2 or tuple(first_records[1]) not in _LAYOUTS_BY_HEADER:
        raise ValueError("fits neither report layout")
    layout, column_counts = _LAYOUTS_BY_HEADER[tuple(first_records[1])]
    part = SUMMARY
    line_no = 0
    prev_is_separator = False
    for record_no, cells in enumerate(chain(first_records, records), start=1):
        is_separator = part < FOOTER and cells == _SEPARATOR_RECORD
        if prev_is_separator and not is_separator:
            part, line_no = part + 1, 0
        prev_is_separator = is_separator
        line_no = line_no + 1
        if (
            part < FOOTER
            and line_no > 1
            and not is_separator
            and len(cells) != column_counts[part]
        ):
            raise ValueError(
                f"record {record_no} has {len(cells)} cells instead of {column_counts[part]}"
            )
        if part <= last_part:
            yield layout, record_no, part, None if is_separator else line_no, cells
    if part != FOOTER:
        raise ValueError("ends before its footer")


def _parse_files(
    folder: str, files: Iterable[tuple[str, pa.NativeFile]], last_part: int
) -> Iterator[tuple]:
    for path, content in files:
        file_metadata = (f"{folder}/{path}", parse_plate_id(path))
        with io.TextIOWrapper(content, encoding="utf-8", newline="") as text_stream:
            try:
                yield from (
                    (*file_metadata, None, *record)
                    for record in _parse_report_records(text_stream, last_part)
                )
            except (csv.Error, ValueError) as error:
                yield (*file_metadata, str(error), None, None, None, None, None)


def _open_files(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[str, pa.NativeFile]]:
    """Yield (path, file) pairs, using ``content`` if present and otherwise opening by ``path`` or ``plate_id``."""
    for batch in batches:
        if "content" in batch.schema.names:
            yield from zip(
                batch["path"].to_pylist(),
                (pa.BufferReader(data.as_buffer()) for data in batch["content"]),
            )
            continue
        filesystem, root = resolve_arrow_path(folder)
        identifiers = batch.column(0).to_pylist()
        for path in (
            map(report_path, identifiers)
            if "plate_id" in batch.schema.names
            else identifiers
        ):
            yield path, filesystem.open_input_file(f"{root}/{path}")


def _parse_to_batches(
    folder: str, last_part: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(_MAX_CELL_CHARACTERS)
    records = _parse_files(folder, _open_files(folder, batches), last_part)
    while batch := list(islice(records, _BATCH_RECORDS)):
        yield pa.RecordBatch.from_struct_array(pa.array(batch, _RECORD_TYPE))


def _read_file_records(files_df: DataFrame, folder: str, last_part: int) -> DataFrame:
    parse_batches = partial(
        _parse_to_batches, qualify_path(files_df.sparkSession, folder), last_part
    )
    return files_df.mapInArrow(parse_batches, to_spark_schema(pa.schema(_RECORD_TYPE)))


def _find_report_files(spark: SparkSession, folder: str) -> DataFrame:
    files_df = list_folder(spark, folder).where(
        ~F.col("path").rlike(AUXILIARY_FILE_PATTERN)
    )
    return (
        repartition_by_file_count(files_df)
        if tasks_can_open(spark, folder)
        else read_listed_files(files_df, folder)
    )


def read_records(
    spark: SparkSession, *folders: str, last_part: int = FOOTER
) -> DataFrame:
    """Read every file in the folders as one row per CSV record, with its plate, layout, position and ``cells``.

    Separator records have a null ``line_no``. An invalid file ends with an error row that has ``fault`` set and no
    record data. Records after ``last_part`` are validated but not returned.
    """
    return reduce(
        DataFrame.unionByName,
        (
            _read_file_records(_find_report_files(spark, folder), folder, last_part)
            for folder in folders
        ),
    )


def read_plate_reports(
    plates_df: DataFrame, folder: str, last_part: int = FOOTER
) -> DataFrame:
    """Read the given plates' reports like ``read_records``, skipping the folder listing if tasks can open the files."""
    if not tasks_can_open(plates_df.sparkSession, folder):
        records_df = read_records(plates_df.sparkSession, folder, last_part=last_part)
        return (
            KeySet(plates_df.select("plate_id"))
            .keep(records_df)
            .select(records_df.columns)
        )
    return _read_file_records(
        repartition_by_file_count(plates_df, "plate_id"), folder, last_part
    )


def _parse_number(cell: Expression, data_type: str = "double") -> Column:
    """Parse a cell as a finite number. Placeholders such as ``.`` are skipped first because failed casts are slow."""
    cell = as_column(cell)
    return F.when(F.substring(cell, -1, 1).between("0", "9"), cell.try_cast(data_type))


def report_cells(records_df: DataFrame) -> DataFrame:
    """Explode records into one row per non-empty cell, with numbers in ``cell_number`` and the rest in ``cell_text``.

    Names remain text even if they are all digits. The footer's background line is split into its label and value.
    """
    cells_df = records_df.selectExpr("*", "posexplode(cells) AS (offset, cell)").where(
        "cell != ''"
    )
    is_text = F.expr(
        f"part = {FOOTER} OR line_no = {HEADER_LINE} OR offset = 1 OR (offset = 0 AND part != {SUMMARY})"
    )
    is_background = F.expr(f"layout = 'corrected' AND part = {FOOTER} AND line_no = 4")
    label_length = len(layouts.BACKGROUND_LABEL)
    raw_number = F.when(
        is_background, F.expr(f"substr(cell, {label_length + 1})")
    ).when(~is_text, F.col("cell"))
    text = F.when(is_background, F.expr(f"left(cell, {label_length})")).when(
        F.isnull("cell_number"), F.col("cell")
    )
    return cells_df.withColumn("cell_number", _parse_number(raw_number)).select(
        "plate_id",
        "record_no",
        *alias_columns(cell_no="offset + 1L", cell_text=text),
        "cell_number",
    )


def _summary_cell(layout: str, header: str) -> str:
    return f"cells[{LAYOUTS[layout].summary_header.index(header)}]"


def _status_expr(pct_cell: str) -> str:
    return f"""CASE {pct_cell} WHEN 'ND' THEN 'ND' WHEN 'inf' THEN 'ND' WHEN '-inf' THEN 'ND'
                               WHEN 'nan' THEN 'UNDEFINED' WHEN '' THEN 'NO_CONTROL' ELSE 'OK' END"""


def _filter_data_records(records_df: DataFrame, *parts: int) -> DataFrame:
    return records_df.where(F.col("part").isin(*parts)).where(
        f"line_no >= {FIRST_DATA_LINE}"
    )


def corrected_summaries(records_df: DataFrame) -> DataFrame:
    """Parse the summary rows of corrected reports, with ``sample_no`` as each row's position in the summary."""
    cell_expr = partial(_summary_cell, "corrected")
    return _filter_data_records(
        records_df.where("layout = 'corrected'"), SUMMARY
    ).select(
        "plate_id",
        *alias_columns(
            sample=cell_expr("SAMPLE"),
            sample_no=f"line_no - {FIRST_DATA_LINE - 1}",
            target_sum=_parse_number(cell_expr("BCR-ABL1")),
            corr_target=_parse_number(cell_expr("corr.BCR-ABL1")),
            ref_sum=_parse_number(cell_expr("ABL1")),
            corr_pct_ratio=_parse_number(cell_expr("corr.%RATIO")),
            corr_pct_is=_parse_number(cell_expr("corr.%IS")),
            droplets_sum=_parse_number(cell_expr("DROPLETS"), "bigint"),
            status=_status_expr(cell_expr("corr.%RATIO")),
        ),
    )


def uncorrected_summaries(records_df: DataFrame) -> DataFrame:
    """Parse the summary rows of uncorrected reports."""
    cell_expr = partial(_summary_cell, "uncorrected")
    return _filter_data_records(
        records_df.where("layout = 'uncorrected'"), SUMMARY
    ).select(
        "plate_id",
        *alias_columns(
            sample=cell_expr("SAMPLE_ID"),
            sample_no=_parse_number(cell_expr("SAMPLE_NO"), "bigint"),
            target_copies=_parse_number(cell_expr("BCR_ABL1_COPIES"), "bigint"),
            ref_copies=_parse_number(cell_expr("ABL1_COPIES"), "bigint"),
            ratio=_parse_number(cell_expr("RATIO")),
            pct_ratio=_parse_number(cell_expr("%_RATIO")),
            droplets_sum=_parse_number(cell_expr("DROPLETS_SUM"), "bigint"),
            status=_status_expr(cell_expr("%_RATIO")),
        ),
    )


def unrecognised_files(records_df: DataFrame) -> DataFrame:
    """Return the path and failure reason of each file that is not a complete report in either layout."""
    return records_df.where("fault IS NOT NULL").selectExpr("path", "fault AS reason")


def reported_results(records_df: DataFrame) -> DataFrame:
    """Normalize the summary rows of both layouts to a common schema, with each sample's outlier well count.

    Invalid or incomplete reports are excluded.
    """

    def cell_expr(corrected_header: str, uncorrected_header: str | None) -> str:
        uncorrected_expr = (
            _summary_cell("uncorrected", uncorrected_header)
            if uncorrected_header
            else "NULL"
        )
        return f"IF(layout = 'corrected', {_summary_cell('corrected', corrected_header)}, {uncorrected_expr})"

    # In both layouts, the sample name is the second cell of summary and outlier records.
    samples_df = (
        _filter_data_records(records_df, SUMMARY, OUTLIERS)
        .join(unrecognised_files(records_df), "path", "left_anti")
        .groupBy("path", "plate_id", "layout", *alias_columns(sample="cells[1]"))
        .agg(
            *alias_columns(
                cells=f"max(IF(part = {SUMMARY}, cells, NULL))",
                n_outliers=f"count_if(part = {OUTLIERS})",
            )
        )
    )
    return samples_df.where("cells IS NOT NULL").select(
        "plate_id",
        "layout",
        "sample",
        *alias_columns(
            target_copies=_parse_number(cell_expr("BCR-ABL1", "BCR_ABL1_COPIES")),
            ref_copies=_parse_number(cell_expr("ABL1", "ABL1_COPIES")),
            pct_ratio=_parse_number(cell_expr("corr.%RATIO", "%_RATIO")),
            pct_is=_parse_number(cell_expr("corr.%IS", None)),
            droplets_sum=_parse_number(cell_expr("DROPLETS", "DROPLETS_SUM"), "bigint"),
            status=_status_expr(cell_expr("corr.%RATIO", "%_RATIO")),
        ),
        "n_outliers",
    )
