"""Files that tasks write and read themselves, in a folder all executors share.

A path may name any store that pyarrow knows (local or mounted folders, HDFS,
object stores).  Every task attempt writes a file of its own, and only files
listed in a table written by Spark are read again, so repeated or lost
attempts leave no wrong data behind.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def resolve(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path within it, for a URI or a plain path."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def new_file(folder: str, suffix: str) -> str:
    """A path below ``folder`` that no other task attempt uses."""
    store, inner = resolve(folder)
    store.create_dir(inner, recursive=True)
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def open_output(path: str):
    store, inner = resolve(path)
    return store.open_output_stream(inner, compression=None)  # as it is, whatever the suffix


def open_input(path: str):
    store, inner = resolve(path)
    return store.open_input_stream(inner, compression=None)
