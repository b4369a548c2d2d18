"""Write one CSV report per plate. Spark formats and sorts the records; tasks only write them to files."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platequant.analysis import Analysis
from platequant.config import DEFAULT_STAMP, AssayConfig, RunStamp
from platequant.functions.columns import alias_columns
from platequant.plans.workspace import checkpoint
from platequant.reports import layouts
from platequant.reports.layouts import (
    LAYOUTS,
    OUTLIERS,
    SUMMARY,
    WELLS,
    Layout,
    format_csv_record,
)
from platequant.reports.names import report_path
from platequant.sources.files import FILES_PER_TASK, FileDelivery
from platequant.sources.hadoop_files import write_files_with_spark, tasks_can_open
from platequant.sources.paths import qualify_path

LINE_ORDER = ("part", "line_no")


def _section_header_lines(
    metadata: DataFrame, layout: Layout, config: AssayConfig
) -> DataFrame:
    """Build the section headers for each plate. Their ``line_no`` is null, so they sort before the data rows."""
    separator = [layouts.SECTION_SEPARATOR, layouts.SECTION_SEPARATOR]
    section_headers = [
        [layout.summary_title(), ",".join(layout.summary_header)],
        [
            *separator,
            layouts.OUTLIER_TITLE.format(k=config.outlier_sds),
            ",".join(layout.outlier_header),
        ],
        [*separator, layouts.WELLS_TITLE, ",".join(layout.well_header(config))],
        [*separator, *layout.footer()],
    ]
    header_texts = F.array(
        *(F.concat_ws("\n", *map(F.lit, lines)) for lines in section_headers)
    )
    return metadata.select(
        "plate_id",
        F.posexplode(header_texts).alias("part", "text"),
        *alias_columns(line_no="bigint(NULL)"),
    )


def _data_lines(
    df: DataFrame, part: int, order_col: str, cells: Iterable[Column]
) -> DataFrame:
    return df.select(
        "plate_id",
        *alias_columns(
            part=F.lit(part), line_no=order_col, text=format_csv_record(*cells)
        ),
    )


def report_lines(analysis: Analysis, stamp: RunStamp) -> DataFrame:
    """Return the lines of all reports. Sorting a plate's rows by ``part`` and ``line_no`` gives the file order."""
    layout = LAYOUTS[analysis.method]
    well_cells = layout.well_cells()
    return reduce(
        DataFrame.unionByName,
        [
            _section_header_lines(
                analysis.run_metadata(stamp), layout, analysis.config
            ),
            _data_lines(
                analysis.samples, SUMMARY, layout.summary_order, layout.summary_cells()
            ),
            _data_lines(analysis.outliers, OUTLIERS, "row_no", well_cells[:-1]),
            _data_lines(analysis.wells, WELLS, "row_no", well_cells),
        ],
    )


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[tuple[dict, bytes]]:
    """Yield the first row and concatenated lines of each run of equal keys. A long report spans several batches."""
    for batch in batches:
        offsets = [0, *pc.run_end_encode(batch[key_col]).run_ends.to_pylist()]
        lines = pa.ListArray.from_arrays(
            offsets, pc.binary_join_element_wise(batch["text"], "", "\n").fill_null("")
        )
        texts = pc.binary_join(lines, "").cast(pa.binary())
        yield from zip(
            batch.take(offsets[:-1]).to_pylist(), texts.to_pylist(), strict=True
        )


def iter_reports(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[tuple[dict, Iterator[bytes]]]:
    """Yield the first row and an iterator of text chunks for each key in a sorted partition."""
    for _, chunks in groupby(
        _iter_chunks(batches, key_col), key=lambda chunk: chunk[0][key_col]
    ):
        first_row, first_text = next(chunks)
        yield first_row, chain([first_text], map(itemgetter(1), chunks))


def _write_partition(
    delivery: FileDelivery, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def write_plate_reports() -> Iterator[str]:
        for row, chunks in iter_reports(batches, "plate_id"):
            delivery.deliver(report_path(row["plate_id"]), chunks)
            yield row["plate_id"]

    plate_ids = write_plate_reports()
    while batch := list(islice(plate_ids, FILES_PER_TASK)):
        yield pa.record_batch({"plate_id": batch})


def deliver_reports(
    analysis: Analysis, folder: str, stamp: RunStamp = DEFAULT_STAMP
) -> DataFrame:
    """Write ``<folder>/<plate_id>.csv`` for each plate with at least one well, and return those plate IDs.

    Each report is written atomically and overwrites the plate's previous report. Reports for other plates are
    unchanged. The folder may be on any file system that Spark can write to.
    """
    with analysis.flagged.cached():
        lines = report_lines(analysis, stamp)
        if not tasks_can_open(lines.sparkSession, folder):
            plates = checkpoint(analysis.wells.select("plate_id").distinct())
            manifest = plates.selectExpr("plate_id AS name", "false AS only_replaces")
            write_files_with_spark(
                lines.withColumnRenamed("plate_id", "name"),
                LINE_ORDER,
                manifest,
                folder,
                report_path,
            )
            return plates
        delivery = FileDelivery(qualify_path(lines.sparkSession, folder))
        sorted_lines = lines.repartition("plate_id").sortWithinPartitions(
            "plate_id", *LINE_ORDER
        )
        return checkpoint(
            sorted_lines.select("plate_id", "text").mapInArrow(
                partial(_write_partition, delivery), "plate_id string"
            )
        )


def write_reports(
    analysis: Analysis, folder: str, stamp: RunStamp = DEFAULT_STAMP
) -> int:
    """Call ``deliver_reports`` and return the number of reports written."""
    return deliver_reports(analysis, folder, stamp).count()
