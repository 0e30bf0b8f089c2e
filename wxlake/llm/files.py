"""Binary files in the shared folder, written and read by tasks."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``folder`` (local, HDFS, S3, ...) and the path in it."""
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("/") else folder.replace(":", "://", 1))


@contextmanager
def new_file(folder: str, name: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """A new file to write to, and its name; it gets that name only when complete.

    Every attempt of a task has a name of its own, so a repeated or
    speculative attempt never touches another one's file.
    """
    files, path = store(folder)
    files.create_dir(path)
    name = f"{name}-{uuid.uuid4().hex}"
    with files.open_output_stream(f"{path}/.{name}.part") as out:
        yield name, out
    files.move(f"{path}/.{name}.part", f"{path}/{name}")


def write_file(folder: str, name: str, chunks: Iterable[bytes]) -> str:
    """Write ``chunks`` to a new file; returns its name."""
    with new_file(folder, name) as (name, out):
        for chunk in chunks:
            out.write(chunk)
    return name
