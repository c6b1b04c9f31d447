"""Materialize intermediate results to shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from bidledger.storage.folders import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_TABLE_FOLDER: ContextVar[str | None] = ContextVar("table_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="bidledger-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def unique_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def intermediate_path(spark: SparkSession, label: str) -> str:
    """Return a unique path scoped to the enclosing ``intermediates`` block, if there is one."""
    return f"{_table_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete all tables materialized inside the ``with`` block on exit.

    Yields a function that persists a result in the parent scope, for use after the block. Blocks can be nested.
    """
    parent_folder = _table_folder(spark)
    with ManagedFolder(spark, unique_folder_path(spark, "scratch")) as folder:
        token = _TABLE_FOLDER.set(folder)
        try:
            yield lambda df: stored(df, f"{parent_folder}/table-{uuid.uuid4().hex}")
        finally:
            _TABLE_FOLDER.reset(token)


def _table_folder(spark: SparkSession) -> str:
    return _TABLE_FOLDER.get() or shared_folder(spark)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new table scoped to the enclosing ``intermediates`` block and read it back.

    This truncates the lineage, freezes nondeterministic values, and gives the optimizer accurate
    size statistics.
    """
    return stored(df, intermediate_path(df.sparkSession, "table"))


def materialize_measuring(df: DataFrame, **measures: Column) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and also return the named aggregate metrics, observed in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(measure.alias(name) for name, measure in measures.items())
    )
    return materialize(observed_df), observation.get
