"""Path helpers for the raw zone.

A large file may be stored as several parts, ``<name>``, ``<name>.part-00001`` and so on, each starting with
a header line. Part names are percent-encoded, which also supports file names that Spark would skip or reject.
"""

import re
from urllib.parse import quote

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidledger.schema import COUNTRY_DATA

_PART_SUFFIX = r"\.part-(\d{5,})\z"
_PLAIN_PATH = re.compile(r"(?:[A-Za-z0-9][\w.-]*/)*[A-Za-z0-9][\w.-]*\.csv", re.ASCII)


def is_safe_relative_path(path: Column) -> Column:
    """Check that a path is relative and has no ``..`` segments, to prevent path traversal."""
    return ~path.rlike(r"^/|(?:^|/)\.\.(?:/|\z)")


def normalize_path(path: Column) -> Column:
    """Remove redundant empty and ``.`` segments from a relative path."""
    return F.array_join(
        F.filter(F.split(path, "/"), lambda segment: ~segment.isin("", ".")), "/"
    )


def is_export_file(path: Column) -> Column:
    """Check whether a raw-zone file belongs to the export. A country's subfolders contain stale copies."""
    return path.rlike(rf"^{COUNTRY_DATA}/(?:[^/]++/)?+[^/]++\z")


def part_path(file_path: str, part_index: int) -> str:
    """Return the storage path for the given part of a file."""
    if part_index == 0 and _PLAIN_PATH.fullmatch(file_path):
        return file_path
    encoded_path = re.sub(
        r"(?<![^/])[._]", lambda match: f"%{ord(match[0]):X}", quote(file_path)
    )
    return f"{encoded_path}.part-{part_index:05d}"


def part_number(stored_path: Column) -> Column:
    """Extract the zero-based part number from a stored path."""
    return F.coalesce(
        F.regexp_extract(stored_path, _PART_SUFFIX, 1).try_cast("bigint"), F.lit(0)
    )


def source_file_path(stored_path: Column) -> Column:
    """Return the source file path for a stored file or part. This is the inverse of ``part_path``."""
    is_part = stored_path.contains(".part-") & stored_path.rlike(_PART_SUFFIX)
    original_path = percent_decode(F.regexp_replace(stored_path, _PART_SUFFIX, ""))
    return F.when(is_part, original_path).otherwise(stored_path)


def percent_decode(text: Column) -> Column:
    """Decode a percent-encoded path. Unlike form decoding, this preserves plus signs."""
    decoded = F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.when(text.contains("%"), decoded).otherwise(text)
