"""The cell text of one worksheet of an ``.xlsx`` file. Runs inside tasks, on one file at a time."""

from __future__ import annotations

import io
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from typing import IO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element, ParseError

# What the zip and XML readers raise on a file that is cut short, encrypted or otherwise not a workbook.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    struct.error,
    ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# The format writes characters that XML cannot hold, such as a carriage return, as _x000D_.
_ESCAPE_PATTERN = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")
_BOOLEANS = {"0": "FALSE", "1": "TRUE"}

# Element names, in the namespaces of the transitional and the strict form of the format.
_NAMESPACES = (
    "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "http://purl.oclc.org/ooxml/spreadsheetml/main",
)
_ROW, _VALUE, _INLINE_STRING, _TEXT, _PIECE = (
    {name, *(f"{{{namespace}}}{name}" for namespace in _NAMESPACES)}
    for name in ("row", "v", "is", "t", "r")
)


class UnreadableWorkbook(Exception):
    """The content is not an intact workbook."""


class MissingSheet(Exception):
    """The workbook has no sheet of the wanted name."""


class SheetColumns:
    """Iterates over ``(row_no, text under each header...)`` for the rows after the first that have any such text.

    Each iteration reads the sheet anew, as a stream. Of a repeated header the leftmost counts. Absent and empty
    cells are ``None``.

    Attributes:
        found: Which of the headers row 1 holds, once an iteration has passed it.
    """

    def __init__(self, content: bytes, sheet: str, headers: Sequence[str]) -> None:
        self._content = content
        self._sheet = sheet
        self._headers = headers
        self.found: set[str] = set()

    def __iter__(self) -> Iterator[tuple]:
        try:
            # The XML parser leaves reference cycles behind, which would keep an unclosed buffer and its content alive.
            with io.BytesIO(self._content) as buffer, zipfile.ZipFile(
                buffer
            ) as archive:
                if damaged := archive.testzip():
                    raise zipfile.BadZipFile(f"bad checksum in {damaged}")
                part, strings = _find_sheet(archive, self._sheet)
                with archive.open(part) as stream:
                    yield from self._select(_iter_sheet_rows(stream), strings)
        except _CORRUPT_FILE_ERRORS as error:
            raise UnreadableWorkbook(f"not an intact workbook: {error}") from error

    def _select(
        self, rows: Iterator[tuple[int, dict[str, Element]]], strings: list[str]
    ) -> Iterator[tuple]:
        columns: dict[str | None, str] = {}
        wanted = []
        for row_no, cells in rows:
            if row_no == 1:
                for column in sorted(
                    cells, key=lambda letters: (len(letters), letters)
                ):
                    columns.setdefault(_cell_text(cells[column], strings), column)
                wanted = [columns.get(header) for header in self._headers]
                self.found = set(self._headers) & set(columns)
                continue
            values = [
                _cell_text(cells[column], strings) if column in cells else None
                for column in wanted
            ]
            if any(values):
                yield row_no, *values


def _find_sheet(archive: zipfile.ZipFile, sheet: str) -> tuple[str, list[str]]:
    """The archive member that holds the sheet, and the workbook's shared strings."""
    book = {kind: part for _, kind, part in _iter_relationships(archive, "")}[
        "officeDocument"
    ]
    links = list(_iter_relationships(archive, book))
    strings = [
        text
        for _, kind, part in links
        if kind == "sharedStrings"
        for text in _iter_shared_strings(archive, part)
    ]
    for entry in ElementTree.fromstring(archive.read(book)).iterfind(
        "{*}sheets/{*}sheet"
    ):
        if entry.get("name") == sheet:
            link_id = {key.rpartition("}")[2]: value for key, value in entry.items()}[
                "id"
            ]
            return {name: part for name, _, part in links}[link_id], strings
    raise MissingSheet(f"no sheet named {sheet!r}")


def _iter_shared_strings(archive: zipfile.ZipFile, part: str) -> Iterator[str]:
    """The strings in order, read as a stream, since their markup takes many times the memory of their text."""
    with archive.open(part) as stream:
        for _, item in ElementTree.iterparse(stream):
            if item.tag.rpartition("}")[2] == "si":
                yield _rich_text(item)
                item.clear()


def _iter_relationships(
    archive: zipfile.ZipFile, part: str
) -> Iterator[tuple[str, str, str]]:
    """The id, kind and archive member of everything that a part links to."""
    folder, name = posixpath.split(part)
    for link in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, link.attrib["Target"])
        ).lstrip("/")
        yield link.attrib["Id"], posixpath.basename(link.attrib["Type"]), target


def _iter_sheet_rows(stream: IO[bytes]) -> Iterator[tuple[int, dict[str, Element]]]:
    """Each row's number and its cells by column letters. A row or cell without a position follows the one before."""
    # The parser hands out its tree only at the end. Built below an element of ours, it can be pruned as it grows.
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    row_no = 0
    sheet_data = None
    for _, row in ElementTree.iterparse(
        stream, parser=ElementTree.XMLParser(target=builder)
    ):
        if row.tag not in _ROW:
            continue
        row_no = int(row.get("r", row_no + 1))
        if not 0 < row_no < 2**63:
            raise ValueError(f"impossible row number {row_no}")
        cells, column = {}, ""
        for cell in row:
            column = cell.get("r", "").rstrip("0123456789") or _next_column(column)
            cells[column] = cell
        yield row_no, cells
        sheet_data = sheet_data or document.findall("*/{*}sheetData")
        for read in (row, *sheet_data):
            read.clear()


def _next_column(letters: str) -> str:
    if not letters:
        return "A"
    return (
        _next_column(letters[:-1]) + "A"
        if letters[-1] == "Z"
        else letters[:-1] + chr(ord(letters[-1]) + 1)
    )


def _cell_text(cell: Element, strings: list[str]) -> str | None:
    for child in cell:
        if child.tag in _VALUE and (stored := child.text):
            kind = cell.get("t", "n")
            if kind == "s":
                return strings[int(stored)] or None
            if kind == "n":
                return _number_text(stored)
            return _BOOLEANS.get(stored, stored) if kind == "b" else _unescape(stored)
        if child.tag in _INLINE_STRING:
            return _rich_text(child) or None
    return None


def _number_text(stored: str) -> str:
    """A whole number as its digits, even if stored as ``12.0`` or ``1.2E1``, since it may be a sample's name."""
    if stored.isdigit():
        return stored
    try:
        number = float(stored)
    except ValueError:
        return stored
    return str(int(number)) if number.is_integer() else stored


def _rich_text(item: Element) -> str:
    """A string that is stored whole or in formatted pieces, without its phonetic hints."""
    text = ""
    for child in item:
        if child.tag in _TEXT:
            text += _unescape(child.text or "")
        elif child.tag in _PIECE:
            text += _rich_text(child)
    return text


def _unescape(text: str) -> str:
    return (
        _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )
