"""Files that tasks write to and read from storage that all executors share.

The place is a URI that pyarrow can open, such as a mounted folder, HDFS or an
object store.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyarrow import NativeFile, fs


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    parts = urlparse(uri)
    return (fs.LocalFileSystem(), parts.path) if parts.scheme in ("", "file") else fs.FileSystem.from_uri(uri)


@contextmanager
def new_file(uri: str) -> Iterator[NativeFile]:
    """Write a file that appears under its name when it is complete.

    A task that runs again replaces the file with an equal one; one that is
    lost half-way leaves only a file with another name.
    """
    store, path = _located(uri)
    store.create_dir(posixpath.dirname(path), recursive=True)
    unfinished = f"{path}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(unfinished) as out:
        yield out
    store.move(unfinished, path)


def open_file(uri: str) -> NativeFile:
    """Open a file for reading at any place."""
    store, path = _located(uri)
    return store.open_input_file(path)
