"""Distributed reader and writer for folders of WARC files. Each task streams whole files, record by record."""

from __future__ import annotations

import io
import math
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platequant.functions.columns import alias_columns
from platequant.llm.blocks import (
    Batches,
    batch_by_size,
    get_num_shuffle_partitions,
    split_text_batches,
)
from platequant.llm.warc_format import (
    INLINE_BYTES,
    encode_record,
    iter_payload,
    read_records,
)
from platequant.plans.keys import salted_lookup
from platequant.plans.workspace import scratch_table
from platequant.sources.files import (
    FileDelivery,
    iter_column_values,
    list_files,
    to_spark_schema,
)
from platequant.sources.paths import exists, resolve_arrow_path, qualify_path

MIN_REVISIT_BYTES = 100
FILE_BYTES = 1 << 30
GZIP_LEVEL = 4
PAGE_ID_HEADER = "WARC-Page-ID"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BATCH_BYTES = 4 << 20
_RECORD_OVERHEAD = 1024
_URL_CHARACTERS = "!#$%&'()*+,/:;=?@[]"
_RECORDS_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("offset", pa.int64()),
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("url", pa.string()),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("error", pa.string()),
    ]
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archived_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: pages with the lowest ID are written as responses and the rest as
    revisits that reference that response. A page with a null ID is always a response, and a missing URL defaults
    to ``about:blank``. Duplicate rows are not dropped.

    Writes one file per shuffle partition, or more if needed to limit each to about ``file_bytes`` uncompressed,
    since a file must be read by a single task. A retried task overwrites its entire file.
    """
    spark = pages.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "url",
        "cast(coalesce(html, '') AS binary) AS payload",
    )
    payloads = payloads.withColumn("digest", F.sha2("payload", 256))

    payload_sizes = scratch_table(
        payloads.selectExpr("page_id", "digest", "bigint(length(payload)) AS n_bytes")
    )
    (total_bytes,) = payload_sizes.agg(
        F.sum(F.col("n_bytes") + _RECORD_OVERHEAD)
    ).first()
    n_files = max(
        get_num_shuffle_partitions(pages), math.ceil((total_bytes or 0) / file_bytes)
    )

    candidates = payload_sizes.where(F.col("n_bytes") >= min_revisit_bytes).drop(
        "n_bytes"
    )
    id_ranges = candidates.groupBy("digest").agg(
        *alias_columns(first_id="min(page_id)", last_id="max(page_id)")
    )
    duplicates = salted_lookup(
        candidates,
        id_ranges.where("last_id > first_id").drop("last_id"),
        "digest",
        "page_id",
    )
    revisits = duplicates.where("page_id > first_id").distinct()

    join_keys = ["page_id", "digest"]
    records = payloads.repartition(n_files, *join_keys).join(
        revisits, join_keys, "left"
    )
    warc_date = (
        (archived_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_file, FileDelivery(qualify_path(spark, folder)), warc_date
    )
    records.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()


def read_warc(
    spark: SparkSession, folder: str, inline_bytes: int = INLINE_BYTES
) -> DataFrame:
    """Read all records, regardless of size, from the ``.warc.gz`` files under a folder.

    Returns ``path``, ``offset``, ``record_type``, ``record_id``, ``url``, ``headers`` (keyed by lowercase name),
    ``payload``, ``payload_bytes``, ``payload_digest`` (SHA-256) and ``error``. ``error`` is null unless the gzip
    member, the framing or a digest is invalid. Corruption does not affect the other records in the file.
    Payloads larger than ``inline_bytes`` are measured and verified but returned as null; use ``read_payloads``
    to read them.
    """
    files = (
        list_files(spark, folder)
        .where(F.col("path").endswith(".warc.gz"))
        .select("path")
    )
    # Archives are large and not splittable, so use one task per file.
    partitioned_files = files.repartitionByRange(max(1, files.count()), "path")
    read_partition = partial(_read_files, qualify_path(spark, folder), inline_bytes)
    return partitioned_files.mapInArrow(
        read_partition, to_spark_schema(_RECORDS_SCHEMA)
    )


def read_payloads(
    records: DataFrame, folder: str, part_bytes: int = _BATCH_BYTES
) -> DataFrame:
    """Read the payloads of valid ``read_warc`` records in parts of about ``part_bytes``, to support any size.

    Returns one row per part: the record's ``path`` and ``offset``, the ``start`` position and the ``part`` bytes.
    Empty payloads produce no rows, and duplicate records are read once.
    """
    locations = (
        records.select("path", "offset")
        .repartition(get_num_shuffle_partitions(records), "path", "offset")
        .distinct()
    )
    read_partition = partial(
        _read_parts, qualify_path(records.sparkSession, folder), part_bytes
    )
    return locations.mapInArrow(
        read_partition, "path string, offset bigint, start bigint, part binary"
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct to each revisit, holding ``columns`` from the response it references.

    The struct is null for other record types and when the response is missing. ``records`` is scanned several times.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = records.where("record_type = 'response'").groupBy(
        F.col("record_id").alias("_response")
    )
    originals = responses.agg(F.min(F.struct(*columns)).alias("original"))
    revisits = (
        records.where(is_revisit)
        .drop("original")
        .withColumn("_response", F.col("headers")["warc-refers-to"])
    )
    resolved = salted_lookup(
        revisits, originals, "_response", "record_id", "left"
    ).drop("_response")
    return (
        records.where(~is_revisit)
        .drop("original")
        .unionByName(resolved, allowMissingColumns=True)
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}').urn}>"


def _encode_page(page: dict, moment: str) -> bytes:
    is_revisit = page["first_id"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": moment,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URL_CHARACTERS),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers[PAGE_ID_HEADER] = page["page_id"]
    if is_revisit:
        headers["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = _record_id(page["first_id"], page["digest"])
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}"
    return encode_record(
        headers,
        f"{http_head}\r\n\r\n".encode() + (b"" if is_revisit else page["payload"]),
        GZIP_LEVEL,
    )


def _write_file(delivery: FileDelivery, moment: str, batches: Batches) -> Batches:
    pages = (
        page
        for batch in split_text_batches(batches, column="payload")
        for page in batch.to_pylist()
    )
    if first_page := next(pages, None):
        path = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
        delivery.deliver(
            path, (_encode_page(page, moment) for page in chain([first_page], pages))
        )
        yield pa.record_batch({"path": [path]})


def _read_files(folder: str, inline_bytes: int, batches: Batches) -> Batches:
    rows = (
        row
        for path in iter_column_values(batches, "path")
        for row in _read_file(folder, path, inline_bytes)
    )
    for batch_rows in batch_by_size(
        rows, _BATCH_BYTES, lambda row: len(row["payload"] or b"") + _RECORD_OVERHEAD
    ):
        yield pa.RecordBatch.from_pylist(batch_rows, _RECORDS_SCHEMA)


def _read_file(folder: str, path: str, inline_bytes: int) -> Iterator[dict]:
    with _open_file(folder, path) as file:
        for record in read_records(file, inline_bytes):
            yield {
                **vars(record),
                "path": path,
                "record_type": record.headers.get("warc-type"),
                "record_id": record.headers.get("warc-record-id"),
                "url": record.headers.get("warc-target-uri"),
            }


def _read_parts(folder: str, part_bytes: int, batches: Batches) -> Batches:
    for location in (location for batch in batches for location in batch.to_pylist()):
        with _open_file(folder, location["path"]) as file:
            start = 0
            for part in map(
                b"".join,
                batch_by_size(
                    filter(None, iter_payload(file, location["offset"])), part_bytes
                ),
            ):
                yield pa.RecordBatch.from_pylist(
                    [{**location, "start": start, "part": part}]
                )
                start += len(part)


def _open_file(folder: str, path: str) -> io.BufferedReader:
    filesystem, root = resolve_arrow_path(folder)
    return io.BufferedReader(filesystem.open_input_file(f"{root}/{path}"), _BATCH_BYTES)
