"""Executor-side ZIP processing, since Spark has no ZIP codec. Members are streamed, never fully buffered.

Tasks receive *pieces*: rows that identify an archive by its ``zip_uri`` and a subset of its entries.
"""

import hashlib
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from typing import IO

import pyarrow as pa

from bidledger.storage.task_files import (
    chunks,
    read_line_chunks,
    new_file,
    open_file,
    open_filesystem,
)

STAGED_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "country": pa.string(),
        "zip_uri": pa.string(),
        "length": pa.int64(),
    }
)
_ENTRY_TYPE = pa.struct({"entry_no": pa.int32(), "member": pa.string()})
CHECKED_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "piece": pa.int32(),
        "country": pa.string(),
        "zip_uri": pa.string(),
        "intact": pa.bool_(),
        "unpacked_bytes": pa.int64(),
        "entries": pa.list_(_ENTRY_TYPE),
    }
)
LINES_SCHEMA = pa.schema(
    {
        "country": pa.string(),
        "member": pa.string(),
        "archive_id": pa.int64(),
        "file_path": pa.string(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    }
)
LANDED_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "country": pa.string(),
        "archive_id": pa.int64(),
        "size_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)

# Exceptions raised by zipfile and its codecs for corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def stage_archives(
    batches: Iterable[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    """Write each download's ``zip_bytes`` to a staging file so that multiple tasks can read it."""
    filesystem, folder = open_filesystem(folder_uri)
    for batch in batches:
        staged_rows = []
        for download, body in zip(
            batch.drop_columns("zip_bytes").to_pylist(), batch["zip_bytes"]
        ):
            name = f"{download['archive_id']}.zip"
            with new_file(filesystem, folder, name) as target:
                length = target.write(body.as_buffer() or b"")
            staged_rows.append(
                {**download, "zip_uri": f"{folder_uri}/{name}", "length": length}
            )
        yield pa.RecordBatch.from_pylist(staged_rows, STAGED_SCHEMA)


def check_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decompress each piece's entries to verify their checksums, and list the file entries."""
    for piece in _iter_rows(batches):
        with open_file(piece["zip_uri"]) as source:
            try:
                result = {"intact": True, **_validate_archive_piece(source, piece)}
            except _CORRUPT_ARCHIVE_ERRORS:
                result = {"intact": False}
        yield pa.RecordBatch.from_pylist([{**piece, **result}], CHECKED_SCHEMA)


def _validate_archive_piece(source: IO[bytes], piece: dict) -> dict:
    entries, uncompressed_bytes = [], 0
    with zipfile.ZipFile(source) as archive:
        for entry_no, entry in list(enumerate(archive.infolist()))[
            piece["piece"] :: piece["pieces"]
        ]:
            with archive.open(entry) as stream:
                size = sum(len(chunk) for chunk in chunks(stream))
            if not entry.is_dir():
                entries.append({"entry_no": entry_no, "member": entry.filename})
                uncompressed_bytes += size
    return {"entries": entries, "unpacked_bytes": uncompressed_bytes}


def stream_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield numbered lines from each piece's selected entries, read as UTF-8 with LF or CRLF line endings."""
    for member, stream in _open_selected_members(batches):
        line_no = 1
        for lines in read_line_chunks(stream):
            metadata_columns = [
                pa.repeat(member[name], len(lines)) for name in LINES_SCHEMA.names[:-2]
            ]
            yield pa.record_batch(
                [*metadata_columns, range(line_no, line_no + len(lines)), lines],
                schema=LINES_SCHEMA,
            )
            line_no += len(lines)


def write_members(
    batches: Iterable[pa.RecordBatch], raw_zone_uri: str
) -> Iterator[pa.RecordBatch]:
    """Extract each piece's selected entries into the raw zone, byte for byte, and yield file metadata."""
    filesystem, raw_zone = open_filesystem(raw_zone_uri)
    for member, stream in _open_selected_members(batches):
        digest, size = hashlib.sha256(), 0
        with new_file(filesystem, raw_zone, member["file_path"]) as target:
            for chunk in chunks(stream):
                digest.update(chunk)
                size += target.write(chunk)
        file_metadata = {**member, "size_bytes": size, "sha256": digest.hexdigest()}
        yield pa.RecordBatch.from_pylist([file_metadata], LANDED_SCHEMA)


def _open_selected_members(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, IO[bytes]]]:
    for piece in _iter_rows(batches):
        with open_file(piece["zip_uri"]) as source, zipfile.ZipFile(source) as archive:
            for entry in piece["chosen"]:
                with archive.open(archive.infolist()[entry["entry_no"]]) as stream:
                    yield {**piece, **entry}, stream


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())
