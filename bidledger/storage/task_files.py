"""Executor-side file I/O for cases that Spark's built-in readers and writers do not cover."""

import io
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import IO

import pyarrow as pa
import pyarrow.fs

CHUNK_BYTES = 4 * 1024 * 1024
BUFFER_BYTES = 1024 * 1024


class StorageError(Exception):
    """A storage read failed. This may be transient, unlike the OSError that a codec raises on corrupt data."""


def open_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI."""
    encoded_uri = re.sub(
        r"[^\x00-\x7f]+", lambda match: "%" + match[0].encode().hex("%"), uri
    )
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", encoded_uri))


@contextmanager
def open_file(uri: str) -> Iterator[IO[bytes]]:
    """Open a buffered, seekable reader whose reads fail only with ``StorageError``."""
    filesystem, path = open_filesystem(uri)
    with filesystem.open_input_file(path) as file:
        yield io.BufferedReader(_StoredFile(file), BUFFER_BYTES)


@contextmanager
def new_file(
    filesystem: pyarrow.fs.FileSystem, root: str, path: str
) -> Iterator[pa.NativeFile]:
    """Write a temp file in ``root``, then rename it to ``root/path``, so a failed task leaves no partial output."""
    temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
    target_path = f"{root}/{path}"
    filesystem.create_dir(posixpath.dirname(target_path))
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, target_path)


def chunks(stream: IO[bytes]) -> Iterator[bytes]:
    while chunk := stream.read(CHUNK_BYTES):
        yield chunk


def read_line_chunks(stream: IO[bytes]) -> Iterator[list[str]]:
    """Yield lines from a UTF-8 stream with LF or CRLF line endings, in batches of a few megabytes."""
    for chunk in chunks(stream):
        data = (chunk + stream.readline()).removesuffix(b"\n") + b"\n"
        yield data.replace(b"\r\n", b"\n").decode(errors="replace").split("\n")[:-1]


class _StoredFile(io.RawIOBase):
    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("Seek before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer) -> int:
        bytes_to_read = min(len(buffer), self._size - self._position)
        try:
            data = (
                self._file.read_at(bytes_to_read, self._position)
                if bytes_to_read > 0
                else b""
            )
        except OSError as error:
            raise StorageError(str(error)) from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)
