"""Tests for WARC reading and writing. The archives are synthetic, and some are intentionally corrupted."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import tracemalloc
from collections import Counter
from dataclasses import astuple
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platequant.llm.queries import archived_pages
from platequant.llm.warc import read_payloads, read_warc, write_warc
from platequant.llm.warc_format import (
    CorruptRecordError,
    encode_record,
    iter_payload,
    read_records,
)
from tests.builders import values, write_rows
from tests.llm.corpora import (
    collect_multiset,
    make_documents_df,
    edge_case_documents,
    read_stored_rows,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
VALID_RECORD = encode_record({"WARC-Type": "resource"}, b"good", 1)
EDGE_CASE_BLOCKS = [
    VALID_RECORD,
    b"\r\n\r\nWARC/1.1\r\n",
    bytes(10**6),
    Random(0).randbytes(10**5),
]


def _make_gzip_member(headers, block=b"body", ending=b"\r\n\r\n"):
    return gzip.compress(f"WARC/1.0\r\n{headers}\r\n\r\n".encode() + block + ending)


def _expected_records(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    first_id_by_payload = {
        data: page_id
        for page_id, data in sorted(
            (p for p in payloads if p[0] is not None), reverse=True
        )
    }
    for page_id, data in payloads:
        is_revisit = (
            page_id is not None
            and len(data) >= 100
            and first_id_by_payload[data] < page_id
        )
        type_and_original_id = (
            ("revisit", first_id_by_payload[data]) if is_revisit else ("response", None)
        )
        yield page_id, len(data), hashlib.sha256(
            data
        ).hexdigest(), *type_and_original_id


@settings(max_examples=50, deadline=None)
@given(st.lists(st.binary() | st.sampled_from(EDGE_CASE_BLOCKS)))
def test_arbitrary_blocks_round_trip(blocks):
    members = [encode_record({"WARC-Type": "resource"}, block, 1) for block in blocks]
    records = list(read_records(io.BytesIO(b"".join(members))))
    assert [(record.payload, record.error) for record in records] == [
        (block, None) for block in blocks
    ]
    assert [record.offset for record in records] == [
        sum(map(len, members[:n])) for n in range(len(members))
    ]


def test_reads_record_from_third_party_writer():
    digest = base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    block = b"HTTP/1.1 200 OK\r\n\r\nbody"
    headers = f"content-length: {len(block)}\r\nContent-Type: application/http;\r\n msgtype=response"
    (record,) = read_records(
        io.BytesIO(
            _make_gzip_member(f"{headers}\r\nWARC-Payload-Digest: sha1:{digest}", block)
        )
    )
    assert (record.payload, record.error) == (b"body", None)


@pytest.mark.parametrize("digested", ["as sent", "joined up"])
@pytest.mark.parametrize(
    ("sent", "payload"),
    [
        (
            b"2\r\nbo\r\nA;note=x\r\ndy\r\n0\r\n\r\n.\r\n0\r\nExpires: never\r\n\r\n",
            b"body\r\n0\r\n\r\n.",
        ),
        (b"0\r\n\r\n", b""),
        (b"joined by the crawler", b"joined by the crawler"),
        (b"face\r\nto face", b"face\r\nto face"),
    ],
)
def test_decodes_chunked_transfer_encoding(sent, payload, digested):
    digest = hashlib.sha1(sent if digested == "as sent" else payload).hexdigest()
    headers = {
        "Content-Type": "application/http",
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    member = encode_record(
        headers, b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n" + sent, 1
    )
    (record,) = read_records(io.BytesIO(member))
    assert (record.payload, record.payload_bytes, record.error) == (
        payload,
        len(payload),
        None,
    )
    assert (
        b"".join(iter_payload(io.BytesIO(VALID_RECORD + member), len(VALID_RECORD)))
        == payload
    )


def test_verifies_consecutive_large_records_in_bounded_memory():
    block = bytes((256 << 20) + 1)
    stream = io.BytesIO(
        2 * encode_record({"WARC-Type": "resource"}, block, 1) + VALID_RECORD
    )
    tracemalloc.start()
    records = [
        (*fields[2:5], fields[-1])
        for fields in map(astuple, read_records(stream, inline_bytes=1000))
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    large_record = (None, len(block), hashlib.sha256(block).hexdigest(), None)
    assert records == [
        large_record,
        large_record,
        (b"good", 4, hashlib.sha256(b"good").hexdigest(), None),
    ]
    assert peak_bytes < 2 << 20


def test_verifies_digest_of_payload_above_inline_limit():
    member = encode_record({"WARC-Payload-Digest": "sha256:00"}, b"a long payload", 1)
    (record,) = read_records(io.BytesIO(member), inline_bytes=3)
    assert (record.payload, record.error) == (
        None,
        "warc-payload-digest does not match",
    )
    with pytest.raises(CorruptRecordError):
        next(iter_payload(io.BytesIO(member), 0))


def test_reads_large_payload_in_chunks(spark, tmp_path):
    archive_dir = str(tmp_path / "archive")
    large_payload = Random(1).randbytes(500_000).hex()
    write_warc(
        make_documents_df(
            spark, [(1, "long", large_payload), (2, "short", "<p>")], PAGES_SCHEMA
        ),
        archive_dir,
    )
    records_df = read_warc(spark, archive_dir, inline_bytes=1000)
    assert values(records_df, "url", "payload", "payload_bytes") == [
        ("long", None, len(large_payload)),
        ("short", b"<p>", 3),
    ]
    chunks = values(
        read_payloads(records_df.where("payload IS NULL"), archive_dir, 100_000),
        "start",
        "part",
    )
    assert b"".join(chunk for _, chunk in chunks).decode() == large_payload
    assert all(
        len(chunk) < 200_000 and large_payload.startswith(chunk.decode(), start)
        for start, chunk in chunks
    )


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (_make_gzip_member("Content-Length: 3"), "does not end where"),
        (_make_gzip_member("Content-Length: 5"), "does not end where"),
        (
            _make_gzip_member("Content-Length: 4", ending=b"\r\n\r\nmore"),
            "does not end where",
        ),
        (_make_gzip_member("Content-Length: -4"), "no number"),
        (_make_gzip_member("Content-Length: 999999999999"), "does not end where"),
        (
            _make_gzip_member("Content-Length: 4\r\nWARC-Block-Digest: sha256:00"),
            "block-digest does not match",
        ),
        (
            _make_gzip_member("Content-Length: 4\r\nWARC-Payload-Digest: sha1:AAAA"),
            "payload-digest does not match",
        ),
        (
            _make_gzip_member("Content-Length: 4\r\nWARC-Block-Digest: other:00"),
            "unknown algorithm",
        ),
        (gzip.compress(b"plain\r\n\r\n"), "no WARC record"),
        (VALID_RECORD[:-8] + bytes(8), "incorrect data check"),
        (VALID_RECORD[:30], ""),
        (b"junk\x1f\x8b\x08junk" * 5000, "header check"),
    ],
    ids=range(12),
)
def test_corrupt_record_does_not_affect_adjacent_records(damaged, error):
    before, corrupt, after = read_records(
        io.BytesIO(VALID_RECORD + damaged + VALID_RECORD)
    )
    assert (before.error, after.error, after.payload) == (None, None, b"good")
    assert error in corrupt.error


def test_pages_round_trip_alongside_truncated_file(spark, tmp_path):
    archive_dir = tmp_path / "archive [1]"
    html = "<p>é</p>" * 20
    pages_df = make_documents_df(
        spark,
        [(1, "http://a.example/é x\r\n", html), (2, None, html), (3, "u", None)],
        PAGES_SCHEMA,
    )
    write_warc(pages_df, str(archive_dir))
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in archive_dir.glob("*.gz")
    )
    (archive_dir / "cut.warc.gz").write_bytes(VALID_RECORD[:-10])
    records_df = read_warc(spark, str(archive_dir))
    assert values(records_df, "url", "record_type", "payload", "error") == [
        (None, None, b"", "the file ends inside a member"),
        ("about:blank", "revisit", b"", None),
        ("http://a.example/%C3%A9%20x%0D%0A", "response", html.encode(), None),
        ("u", "response", b"", None),
    ]
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(archive_dir))


def test_splits_output_by_target_file_size(spark, tmp_path):
    archive_dir = tmp_path / "archive"
    pages_df = make_documents_df(
        spark,
        [(page_id, None, f"{page_id:04d}" * 250) for page_id in range(1200)],
        PAGES_SCHEMA,
    )
    write_warc(pages_df, str(archive_dir), file_bytes=200_000)
    assert (
        max(
            len(gzip.decompress(path.read_bytes())) for path in archive_dir.glob("*.gz")
        )
        < 220_000
    )
    assert read_warc(spark, str(archive_dir)).where("error IS NULL").count() == 1200


@pytest.mark.parametrize(
    "texts", [[], [*edge_case_documents(), *enumerate(["é" * 50, "x" * 99] * 3)]]
)
def test_edge_case_pages_round_trip(spark, tmp_path, texts):
    pages = [(page_id, None, html) for page_id, html in texts]
    write_rows(tmp_path / "pages.parquet", pages, PAGES_SCHEMA)
    assert collect_multiset(archived_pages(spark, str(tmp_path))) == Counter(
        _expected_records(pages)
    )


def test_sample_pages_round_trip(spark, data_dir):
    pages = read_stored_rows(data_dir, "pages", "page_id", "url", "html")
    assert collect_multiset(archived_pages(spark, data_dir)) == Counter(
        _expected_records(pages)
    )
