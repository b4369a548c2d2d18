"""Conversion between plate IDs and report paths.

IDs are export paths, so their slashes become subfolders and ordinary names stay readable. Characters that could
cause path traversal, hidden files, collisions between plates or file system errors are percent-encoded.
"""

from __future__ import annotations

import re
from urllib.parse import quote, unquote

FILE_EXTENSION = ".csv"

_MAX_NAME_LENGTH = 200
# These markers cannot collide with an ID, because "+" and "^" in IDs are percent-encoded.
_CONTINUATION_MARKER = "+/+"
_EMPTY_NAME_MARKER = "^"


def report_path(plate_id: str) -> str:
    """Return the relative path of a plate's report. The path is unique per plate."""
    return "/".join(map(_encode_name, plate_id.split("/"))) + FILE_EXTENSION


def parse_plate_id(path: str) -> str:
    """Decode the plate ID from a report's relative path."""
    return unquote(
        path.removesuffix(FILE_EXTENSION)
        .replace(_CONTINUATION_MARKER, "")
        .replace(_EMPTY_NAME_MARKER, "")
    )


def _encode_name(name: str) -> str:
    encoded = re.sub(
        r"^[._]|\.(?=csv$)",
        lambda match: f"%{ord(match[0]):02X}",
        quote(name, safe=" (),"),
    )
    chunks = [
        encoded[start : start + _MAX_NAME_LENGTH]
        for start in range(0, len(encoded), _MAX_NAME_LENGTH)
    ]
    return _CONTINUATION_MARKER.join(chunks) or _EMPTY_NAME_MARKER
