from __future__ import annotations

import os
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError

from platequant.sources.folders import list_folder, read_listed_files
from tests.builders import frame, values, write_files

NAMES = [
    "top.x",
    "a/b/é %20[1]{x,y}*.x",
    "year=1/k.x",
    "_old/plain.x",
    "a/_under.x",
    "a/.dot.x",
    "upload._COPYING_",
]
FILES = {name: name.encode() for name in NAMES} | {"empty.x": b"", "a/_empty.x": b""}
SAVED_AT = datetime(1970, 1, 2)


def test_remote_and_local_folders_are_listed_and_read_identically(remote, tmp_path):
    session, root = remote
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    local_dir = write_files(tmp_path / "in [1]", FILES)
    for name in FILES:
        os.utime(f"{local_dir}/{name}", (0, 86_400))
    for folder in (local_dir, f"{root}/in [1]/"):
        listing_df = list_folder(session, folder, batch_files=5)
        assert sorted(listing_df.collect()) == sorted(
            (name, SAVED_AT, len(content)) for name, content in FILES.items()
        )
        files_df = read_listed_files(listing_df, folder, batch_files=5)
        assert sorted(files_df.collect()) == sorted(
            (name, SAVED_AT, content) for name, content in FILES.items()
        )


def test_missing_file_raises_only_when_suffix_matches(remote, tmp_path):
    session, root = remote
    write_files(tmp_path, {"droplets.raw": b"raw data"})
    listing_df = frame(session, [("droplets.raw",), ("upload.tmp",)], "path string")
    assert values(read_listed_files(listing_df, root, ".x"), "path", "content") == [
        ("droplets.raw", None),
        ("upload.tmp", None),
    ]
    with pytest.raises(Py4JJavaError, match="upload.tmp"):
        read_listed_files(listing_df, root, ".tmp")


def test_missing_folder_raises_and_empty_folder_returns_no_rows(remote):
    session, root = remote
    with pytest.raises(FileNotFoundError, match="typo"):
        list_folder(session, f"{root}/typo")
    assert read_listed_files(list_folder(session, root), root).isEmpty()
