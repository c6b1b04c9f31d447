"""Versioned outputs, so that an interrupted job never corrupts the data visible to readers."""

import re
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from bidledger.storage import folders

_FINISHED = "_FINISHED"


class Version(NamedTuple):
    number: int
    folder: str
    note: dict


class VersionStore:
    """The folders ``edition-000001``, ``edition-000002``, ... below one root, with one writer at a time.

    An edition counts only once its marker file exists, and is never overwritten. A writer can remove the
    editions that it made itself. Those of earlier runs are left to the storage's retention rules.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root.rstrip("/")
        self._own: dict[int, folders.ManagedFolder] = {}

    def newest_first(self) -> Iterator[Version]:
        """Yield committed versions, newest first. Markers are read lazily, so stopping early is cheap."""
        for number in sorted(self._numbers(), reverse=True):
            metadata = folders.read_marker(
                self._spark, f"{self.folder(number)}/{_FINISHED}"
            )
            if metadata is not None:
                yield Version(number, self.folder(number), metadata)

    def latest(self) -> Version | None:
        return next(self.newest_first(), None)

    def folder(self, number: int) -> str:
        return f"{self._root}/edition-{number:06d}"

    @contextmanager
    def new(self, **metadata) -> Iterator[str]:
        """Yield a new, empty version folder and commit it with ``metadata`` if the block succeeds."""
        number = max(self._numbers(), default=0) + 1
        self._own[number] = folders.ManagedFolder(self._spark, self.folder(number))
        yield self.folder(number)
        folders.write_marker(
            self._spark, f"{self.folder(number)}/{_FINISHED}", metadata
        )

    def expire_own(self, keep: Collection[int]) -> None:
        """Delete the versions created by this instance, except those whose numbers are in ``keep``."""
        for number in self._own.keys() - set(keep):
            self._own.pop(number).remove()

    def _numbers(self) -> list[int]:
        names = folders.list_child_names(self._spark, self._root)
        return [
            int(match[1])
            for name in names
            if (match := re.fullmatch(r"edition-(\d+)", name))
        ]
