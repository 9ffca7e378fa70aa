"""Direct binary file I/O from tasks, on any filesystem that Arrow supports."""

from __future__ import annotations

import io
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

_BUFFER_BYTES = 2**18
_GZIP_MAGIC = b"\x1f\x8b"


@contextmanager
def publish(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to `uri` on success, so task retries are safe."""
    fs, path = FileSystem.from_uri(uri)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)


@contextmanager
def open_unzipped(uri: str) -> Iterator[io.BufferedReader]:
    """Open a file as a stream, decompressing gzip (detected by magic bytes; may be multi-member)."""
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_file(path) as file:
        is_gzip = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        file.seek(0)
        stream = pa.CompressedInputStream(file, "gzip") if is_gzip else file
        yield io.BufferedReader(stream, _BUFFER_BYTES)


def memory_map(uri: str) -> pa.Buffer:
    """Return a file's contents, memory-mapped if it is local and downloaded if it is remote."""
    fs, path = FileSystem.from_uri(uri)
    is_local = isinstance(fs, LocalFileSystem)
    with pa.memory_map(path) if is_local else fs.open_input_file(path) as file:
        return file.read_buffer()
