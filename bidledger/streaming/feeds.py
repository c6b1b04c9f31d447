"""File stream sources for the export, and a helper to start streaming queries."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bidledger.schema import COUNTRY_DATA
from bidledger.sources.raw_zone import (
    LINE_END,
    list_hidden_files,
    parse_scan,
    normalize_text_scan,
)

BATCH_BYTES_PER_CORE = 512 * 1024 * 1024


def read_csv_stream(
    spark: SparkSession, raw_zone: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream typed records from new files in the country folders. Files must be added atomically.

    File streams treat names starting with ``_`` or ``.`` as in-progress uploads and skip them, so this raises
    ``ValueError`` if a ``.csv`` file has such a name.
    """
    folder = f"{raw_zone}/{COUNTRY_DATA}"
    if hidden_csvs := [
        uri for uri in list_hidden_files(spark, folder) if uri.lower().endswith(".csv")
    ]:
        raise ValueError(
            f"A stream would pass over these files; rename them: {', '.join(hidden_csvs)}"
        )
    scan = spark.readStream.options(**_rate_limit_options(spark, batch_bytes)).text(
        f"{folder}/*", lineSep=LINE_END
    )
    return parse_scan(normalize_text_scan(scan), "file_uri")


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet rows from ``path``, which may be a folder or a single file."""
    parent, name = posixpath.split(path.rstrip("/"))
    reader = spark.readStream.schema(schema).options(
        **_rate_limit_options(spark, batch_bytes)
    )
    # A file stream source requires a directory unless the path is a glob pattern.
    return reader.parquet(posixpath.join(parent, "{" + name + "}"))


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start or resume a query with trigger interval ``every`` (e.g. ``"1 hour"``), or ``availableNow`` if None."""
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def _rate_limit_options(spark: SparkSession, batch_bytes: int | None) -> dict:
    """Return options that cap batch size (default: a few file splits per core) to process a backlog incrementally."""
    batch_bytes = (
        batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    # The default maxFileAge skips files last modified more than a week before the newest one.
    return {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "36500d"}
