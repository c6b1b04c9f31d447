"""Folder and marker file utilities for any Hadoop file system that Spark is configured to use."""

import json
import uuid

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop file system and fully qualified path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(hadoop_path)


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to an absolute, percent-encoded URI that resolves identically on every node."""
    return _resolve(spark, path)[1].toUri().toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str, what: str) -> None:
    """Raise if an input path is missing, so that the job fails before writing any output."""
    if not exists(spark, path):
        raise FileNotFoundError(f"The {what} is missing: {path}")


def require_no_overlap(spark: SparkSession, source: str, target: str) -> None:
    """Raise if the input and output paths overlap, so that a job cannot overwrite its own input."""
    source_uri, target_uri = (to_uri(spark, path) + "/" for path in (source, target))
    if source_uri.startswith(target_uri) or target_uri.startswith(source_uri):
        raise ValueError(f"The output {target} overlaps the input {source}")


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _resolve(spark, path)
    filesystem.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def matches_any(spark: SparkSession, pattern: str) -> bool:
    filesystem, hadoop_path = _resolve(spark, pattern)
    return bool(filesystem.globStatus(hadoop_path))


def glob_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the URIs of files matching a glob pattern, excluding folders."""
    filesystem, hadoop_path = _resolve(spark, pattern)
    matches = filesystem.globStatus(hadoop_path) or ()
    return [
        status.getPath().toUri().toString() for status in matches if status.isFile()
    ]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    filesystem, hadoop_path = _resolve(spark, path)
    if exists(spark, target) or not filesystem.rename(
        hadoop_path, _resolve(spark, target)[1]
    ):
        raise OSError(f"Could not rename {path} to {target}")


def write_marker(spark: SparkSession, path: str, note: dict) -> None:
    """Atomically write ``note`` to a small JSON marker file."""
    filesystem, hadoop_path = _resolve(spark, path)
    folder, _, name = path.rpartition("/")
    _, temp_path = _resolve(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(json.dumps(note).encode())
    finally:
        stream.close()
    if not filesystem.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


def read_marker(spark: SparkSession, path: str) -> dict | None:
    """Return the JSON metadata in a marker file, or None if the file does not exist."""
    filesystem, hadoop_path = _resolve(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


class ManagedFolder:
    """A folder created and owned by this instance. As a context manager, it deletes the folder on exit."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._filesystem, self._location = _resolve(spark, path)
        if self._filesystem.exists(self._location):
            raise FileExistsError(path)
        self._filesystem.mkdirs(self._location)

    def remove(self) -> None:
        self._filesystem.delete(self._location, True)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_) -> None:
        self.remove()
