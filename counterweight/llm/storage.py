"""Binary files that tasks read and write themselves, on any storage that Arrow can reach."""

import gzip
import io
import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    local = re.sub(r"^file:(//)?", "", path)
    if "://" not in local:
        return fs.LocalFileSystem(), os.path.abspath(local)
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", path))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading and seeking."""
    system, name = _resolve_filesystem(path)
    return system.open_input_file(name)


def list_file_names(folder: str) -> set[str]:
    """The names in a folder; none if there is no such folder."""
    system, name = _resolve_filesystem(folder)
    return {
        info.base_name
        for info in system.get_file_info(fs.FileSelector(name, allow_not_found=True))
    }


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write under a hidden name and rename when complete, so that a lost or repeated task leaves no partial file."""
    system, name = _resolve_filesystem(path)
    folder = posixpath.dirname(name)
    system.create_dir(folder)
    draft = f"{folder}/.{uuid.uuid4().hex}.draft"
    stream = system.open_output_stream(draft, compression=None, buffer_size=2**20)
    try:
        with stream:
            yield stream
    except BaseException:
        system.delete_file(draft)
        raise
    system.move(draft, name)


@contextmanager
def open_unzipped(path: str) -> Iterator[BinaryIO]:
    """Read a file as a stream, through gzip if that is how it begins."""
    with io.BufferedReader(open_file(path), 2**20) as stream:
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2).startswith(b"\x1f\x8b")
            else stream
        )
