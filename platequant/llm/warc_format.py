"""Record encoder and sequential reader for the WARC format (ISO 28500), with one gzip member per record.

Blocks are measured and hashed during decompression, so a record of any size is verified in constant memory.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from typing import BinaryIO

CHUNK_BYTES = 1 << 14
MAX_HEADER_BYTES = 1 << 20
INLINE_BYTES = 1 << 26

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}
_IS_CHUNKED = re.compile(rb"(?im)^transfer-encoding:.*\bchunked\b")
_CHUNK_HEAD = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")


class CorruptRecordError(Exception):
    """Raised when a gzip member does not contain exactly one well-formed record."""


class _NotChunkedError(Exception):
    """Raised when an HTTP body is declared as chunked but is not, e.g. because the crawler already decoded it."""


@dataclass(frozen=True)
class Record:
    """A WARC record starting at ``offset`` in its file, with lowercase header names.

    Attributes:
        payload: The block without HTTP headers, dechunked if ``is_chunked``. None if it exceeds the inline limit.
        payload_bytes: Length of the full payload.
        payload_digest: Hex SHA-256 of the full payload.
        error: Why validation failed. If only a digest check fails, the other fields are still populated.
    """

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = b""
    payload_bytes: int | None = None
    payload_digest: str | None = None
    is_chunked: bool = False
    error: str | None = None


def labelled_digest(data: bytes) -> str:
    """Return the SHA-256 of ``data`` formatted as a digest header value."""
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def encode_record(
    headers: Mapping[str, str], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as one gzip member, adding the block's length and digest to the headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header_text = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return gzip.compress(
        b"".join([f"WARC/1.1\r\n{header_text}\r\n".encode(), block, _BLANK_LINE]),
        compression_level,
        mtime=0,
    )


def read_records(file: BinaryIO, inline_bytes: int = INLINE_BYTES) -> Iterator[Record]:
    """Yield the records of a seekable file in order, including payloads of at most ``inline_bytes``.

    A corrupt region yields a single error record, and reading resumes at the next intact member.
    """
    offset, in_corrupt_region = 0, False
    while offset is not None and (member := _GzipMember(file, offset)).exists:
        try:
            record = _read_record(member, inline_bytes)
        except (CorruptRecordError, zlib.error) as exc:
            if not in_corrupt_region:
                yield Record(offset, error=str(exc))
            offset, in_corrupt_region = _find_next_member(file, offset + 1), True
        else:
            yield record
            offset, in_corrupt_region = member.end, False


def iter_payload(file: BinaryIO, offset: int) -> Iterator[bytes]:
    """Stream the full payload of the record at ``offset``. Raises before yielding if the record is corrupt."""
    record = _read_record(_GzipMember(file, offset), inline_bytes=0)
    if record.error:
        raise CorruptRecordError(record.error)
    stream = _ByteStream(_GzipMember(file, offset))
    block = _ByteStream(stream.pieces(int(_read_headers(stream)["content-length"])))
    _read_http_head(record.headers, block)
    yield from _decode_chunked(block) if record.is_chunked else block


class _GzipMember:
    """A lazily decompressed gzip member. Once it is fully consumed, ``end`` is the offset of the next member."""

    def __init__(self, file: BinaryIO, offset: int) -> None:
        file.seek(offset)
        self._file = file
        self._opening = file.read(CHUNK_BYTES)
        self.offset, self.end, self.exists = offset, None, bool(self._opening)

    def __iter__(self) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(wbits=zlib.MAX_WBITS | 16)
        compressed = self._opening
        while not decompressor.eof:
            compressed = compressed or self._file.read(CHUNK_BYTES)
            decompressed = decompressor.decompress(compressed, 4 * CHUNK_BYTES)
            if not (compressed or decompressed):
                raise CorruptRecordError("the file ends inside a member")
            yield decompressed
            compressed = decompressor.unconsumed_tail
        self.end = self._file.tell() - len(decompressor.unused_data)


class _ByteStream:
    """A buffered reader over an iterable of byte chunks. Iterating yields all unread bytes."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        self._source = filter(None, pieces)
        self._ahead = b""

    def __iter__(self) -> Iterator[bytes]:
        buffered, self._ahead = self._ahead, b""
        yield buffered
        yield from self._source

    def pieces(self, n_bytes: int) -> Iterator[bytes]:
        """Yield the next ``n_bytes`` bytes in chunks, or fewer if the stream ends."""
        while n_bytes and (available := self._ahead or next(self._source, b"")):
            chunk, self._ahead = available[:n_bytes], available[n_bytes:]
            n_bytes -= len(chunk)
            yield chunk

    def read(self, n_bytes: int) -> bytes:
        """Read the next ``n_bytes`` bytes, or fewer if the stream ends."""
        return b"".join(self.pieces(n_bytes))

    def read_through(self, delimiter: bytes) -> bytes:
        """Read up to and including ``delimiter``. Returns empty bytes if it is not found within the header size limit."""
        while (index := self._ahead.find(delimiter)) < 0:
            if len(self._ahead) > MAX_HEADER_BYTES or not (
                chunk := next(self._source, b"")
            ):
                return b""
            self._ahead += chunk
        return self.read(index + len(delimiter))


class _DigestAccumulator:
    """Tracks the length and digests of a byte stream, buffering its contents up to ``inline_bytes``."""

    def __init__(self, digest_header: str | None, inline_bytes: int) -> None:
        self._is_stated = digest_header is not None
        self._algorithm, _, self._stated = (
            (digest_header or "").lower().replace("-", "").partition(":")
        )
        self._hashes = {
            name: hashlib.new(name)
            for name in {"sha256", self._algorithm} & _ALGORITHMS
        }
        self._inline_bytes = inline_bytes
        self._held = []
        self._n_bytes = 0

    def passing(self, pieces: Iterable[bytes]) -> Iterator[bytes]:
        """Yield each chunk unchanged while updating the length, buffer and digests."""
        for chunk in pieces:
            self._n_bytes += len(chunk)
            if self._n_bytes <= self._inline_bytes:
                self._held.append(chunk)
            for hasher in self._hashes.values():
                hasher.update(chunk)
            yield chunk

    def summary(self) -> tuple[bytes | None, int, str]:
        """Return the data (None if it exceeds the inline limit), its length and its SHA-256."""
        data = b"".join(self._held) if self._n_bytes <= self._inline_bytes else None
        return data, self._n_bytes, self._hashes["sha256"].hexdigest()

    def fault(self) -> str | None:
        """Verify the declared digest, which may be hex or Base32, and return an error message or None."""
        if not self._is_stated:
            return None
        if self._algorithm not in _ALGORITHMS:
            return f"has the unknown algorithm {self._algorithm}"
        digest = self._hashes[self._algorithm].digest()
        expected = self._stated.rstrip("=")
        if expected == digest.hex() or expected == base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            return None
        return "does not match"


def _read_record(member: _GzipMember, inline_bytes: int) -> Record:
    """Parse and verify a record in one pass. Reading to the end of the member makes zlib verify its checksum.

    Some crawlers hash a chunked body before decoding it and others after, so either digest is accepted.
    A revisit's payload digest is not checked because it describes another record.
    """
    stream = _ByteStream(member)
    headers = _read_headers(stream)
    expected_digest = (
        None
        if headers.get("warc-type") == "revisit"
        else headers.get("warc-payload-digest")
    )
    block_acc = _DigestAccumulator(headers.get("warc-block-digest"), 0)
    raw_acc = _DigestAccumulator(expected_digest, inline_bytes)

    block = _ByteStream(
        block_acc.passing(stream.pieces(int(headers["content-length"])))
    )
    http_head = _read_http_head(headers, block)
    body = _ByteStream(raw_acc.passing(block))
    payload_acc = raw_acc
    if _IS_CHUNKED.search(http_head):
        with suppress(_NotChunkedError):
            decoded_acc = _DigestAccumulator(expected_digest, inline_bytes)
            _drain(decoded_acc.passing(_decode_chunked(body)))
            payload_acc = decoded_acc
    _drain(body)
    if stream.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise CorruptRecordError("the member does not end where Content-Length says")

    digest_errors = {
        "warc-block-digest": block_acc.fault(),
        "warc-payload-digest": raw_acc.fault() and payload_acc.fault(),
    }
    error = next(
        (f"{header} {message}" for header, message in digest_errors.items() if message),
        None,
    )
    return Record(
        member.offset,
        headers,
        *payload_acc.summary(),
        is_chunked=payload_acc is not raw_acc,
        error=error,
    )


def _read_headers(stream: _ByteStream) -> dict[str, str]:
    if not (raw_headers := stream.read_through(_BLANK_LINE)):
        raise CorruptRecordError("the headers do not end")
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded.rstrip("\r\n").split("\r\n")
    if not version.startswith("WARC/"):
        raise CorruptRecordError("the member holds no WARC record")
    headers = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = headers.get("content-length", "")
    if not (
        content_length.isascii()
        and content_length.isdigit()
        and len(content_length) < 20
    ):
        raise CorruptRecordError("Content-Length is missing or no number")
    return headers


def _read_http_head(headers: Mapping[str, str], block: _ByteStream) -> bytes:
    """Read the HTTP headers if the block is an HTTP message. If they are unterminated, the body is treated as empty."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return b""
    if not (http_head := block.read_through(_BLANK_LINE)):
        _drain(block)
    return http_head


def _decode_chunked(body: _ByteStream) -> Iterator[bytes]:
    while chunk_header := _CHUNK_HEAD.fullmatch(body.read_through(b"\r\n")):
        if not (n_bytes := int(chunk_header[1], 16)):
            return
        yield from body.pieces(n_bytes)
        if body.read(2) != b"\r\n":
            break
    raise _NotChunkedError


def _drain(pieces: Iterable[bytes]) -> None:
    deque(pieces, maxlen=0)


def _find_next_member(file: BinaryIO, offset: int) -> int | None:
    """Return the position of the first gzip magic number at or after ``offset``, or None if there is none."""
    file.seek(offset)
    overlap = b""
    while chunk := file.read(CHUNK_BYTES):
        if (index := (overlap + chunk).find(_GZIP_MAGIC)) >= 0:
            return file.tell() - len(chunk) - len(overlap) + index
        overlap = chunk[1 - len(_GZIP_MAGIC) :]
    return None
