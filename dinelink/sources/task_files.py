"""Opening files inside tasks, on a mounted file system or any other that pyarrow reaches."""

import io
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow.fs

from dinelink.session import register_module_by_value

register_module_by_value(__name__)

_BUFFER_BYTES = 1 << 16
_TEMP_FILE_PREFIX = "_draft-"

# By scheme and host, since setting up the client of an object store costs far more than a small file.
_file_system_cache: dict[str, tuple[pyarrow.fs.FileSystem, str]] = {}


def list_files(uri: str) -> Iterator[tuple[str, int]]:
    """The name of each finished file in a folder, and when it was modified, in microseconds since the epoch."""
    file_system, path = _resolve_uri(uri)
    if isinstance(file_system, pyarrow.fs.LocalFileSystem):
        entries = os.scandir(path) if os.path.isdir(path) else []
        files = (
            (entry.name, entry.stat().st_mtime_ns)
            for entry in entries
            if entry.is_file()
        )
    else:
        entries = file_system.get_file_info(
            pyarrow.fs.FileSelector(path, allow_not_found=True)
        )
        files = (
            (entry.base_name, entry.mtime_ns) for entry in entries if entry.is_file
        )
    return (
        (name, nanoseconds // 1000)
        for name, nanoseconds in files
        if not name.startswith(_TEMP_FILE_PREFIX)
    )


def open_input_file(uri: str) -> BinaryIO:
    """A file to read and seek in."""
    file_system, path = _resolve_uri(uri)
    return io.BufferedReader(file_system.open_input_file(path), _BUFFER_BYTES)


@contextmanager
def published(uri: str) -> Iterator[BinaryIO]:
    """A file to write, which takes its name only when it is complete. If writing fails, the draft is removed.

    Its folder must exist. So a task fails, rather than writing where nobody else can read, if the folder is local
    to another machine.
    """
    file_system, path = _resolve_uri(uri)
    draft = f"{path.rpartition('/')[0]}/{_TEMP_FILE_PREFIX}{uuid.uuid4().hex}"
    stream = file_system.open_output_stream(
        draft, compression=None, buffer_size=_BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except Exception:
        file_system.delete_file(draft)
        raise
    file_system.move(draft, path)


def _resolve_uri(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if uri.startswith(("file:", "/")):
        return pyarrow.fs.LocalFileSystem(), uri.removeprefix("file:")
    scheme, _, host, path = uri.replace("s3a://", "s3://", 1).split("/", 3)
    store = f"{scheme}//{host}/"
    if store not in _file_system_cache:
        _file_system_cache[store] = pyarrow.fs.FileSystem.from_uri(store)
    file_system, root = _file_system_cache[store]
    return file_system, f"{root.rstrip('/')}/{path}"
