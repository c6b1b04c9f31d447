"""The raw zone: semicolon-separated export files in ``<raw zone>/country_data/<country>/``.

Files are scanned as text and parsed by the same expressions as the members of archives. Spark's CSV reader
would fail on a line of over 20,480 fields, split one at a lone CR, and take a record for a blank header.
"""

from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidledger.functions.csv_text import parse_header, is_blank, split_fields
from bidledger.functions.paths import part_number, percent_decode, source_file_path
from bidledger.operators.joins import sized_join
from bidledger.schema import COUNTRY_DATA
from bidledger.sources.line_tables import bind_fields, expected_header_names
from bidledger.storage import folders
from bidledger.storage.task_files import read_line_chunks, open_file
from bidledger.storage.workspace import materialize

LINE_END = "\n"
# Output schema of a text scan. Each split's lines are contiguous and ordered within a single task.
SCAN_SCHEMA = "file_uri string, split_start long, split_length long, line_text string"


def country_data_folder(spark: SparkSession, raw_zone: str) -> str:
    """Return the parent path of the country folders, raising if it does not exist."""
    folder = f"{raw_zone}/{COUNTRY_DATA}"
    folders.require_exists(spark, folder, "raw zone")
    return folder


def read_csv_files(
    spark: SparkSession, paths: str | list[str], check_header: bool = False
) -> DataFrame:
    """Read files, folders or globs into one DataFrame with ``file_uri`` and the 138 typed columns."""
    return parse_scan(
        normalize_text_scan(spark.read.text(paths, lineSep=LINE_END)),
        "file_uri",
        check_header,
    )


def read_raw_zone(
    spark: SparkSession, raw_zone: str, check_header: bool = False
) -> DataFrame:
    """Read every country folder non-recursively, with ``file_path`` relative to the raw zone."""
    return parse_scan(scan_raw_zone(spark, raw_zone), "file_path", check_header)


def normalize_text_scan(scan: DataFrame) -> DataFrame:
    """Project a batch or streaming text scan to ``SCAN_SCHEMA``, stripping the CR from CRLF line endings."""
    text = F.col("value")
    return scan.select(
        F.col("_metadata.file_path").alias("file_uri"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_block_length").alias("split_length"),
        F.when(text.endswith("\r"), F.left(text, F.length(text) - 1))
        .otherwise(text)
        .alias("line_text"),
    )


def split_id() -> Column:
    return F.xxhash64("file_uri", "split_start", "split_length")


def parse_scan(
    lines: DataFrame, lineage_col: str, check_header: bool = False
) -> DataFrame:
    """Parse scanned lines into ``lineage_col`` and the 138 typed columns, without a shuffle.

    Each non-blank line after a file's header is one record, with fields mapped by position. Malformed
    records are kept: missing and unparsable fields are null and extra fields are dropped. The header is
    ignored unless ``check_header`` is set, in which case a mismatch raises an error.
    """
    text = F.col("line_text")
    is_header = F.col("opens_split") & (F.col("split_start") == 0)
    is_split_start = F.arrow_udf(_flag_run_starts, "boolean").asNondeterministic()(
        split_id()
    )
    is_record = ~is_header & ~is_blank(text)
    if check_header:
        header_error = F.raise_error(
            F.concat(F.lit("The header does not conform in "), "file_uri")
        )
        is_record = F.when(
            is_header & (parse_header(text) != expected_header_names()), header_error
        ).otherwise(is_record)
    records = lines.withColumn("opens_split", is_split_start).filter(is_record)
    return bind_fields(
        records.withColumn("fields", split_fields(text)), keep=[lineage_col]
    )


def scan_raw_zone(
    spark: SparkSession, raw_zone: str, subfolders: bool = False
) -> DataFrame:
    """Scan the country folders as text, adding each line's source ``file_path`` and ``part``."""
    folder = country_data_folder(spark, raw_zone)
    paths = [f"{folder}/*"] if folders.list_child_names(spark, folder) else []
    lines = normalize_text_scan(
        spark.read.text(paths, lineSep=LINE_END, recursiveFileLookup=subfolders)
    )
    if hidden_files := list_hidden_files(spark, folder, subfolders):
        uris = spark.createDataFrame(pa.table({"uri": hidden_files})).repartition(
            len(hidden_files)
        )
        lines = lines.union(uris.mapInArrow(_read_whole_files, SCAN_SCHEMA))
    relative_path = _relative_file_path(spark, folder, F.col("file_uri"))
    return lines.withColumns(
        {
            "file_path": source_file_path(relative_path),
            "part": part_number(relative_path),
        }
    )


def list_hidden_files(
    spark: SparkSession, folder: str, subfolders: bool = False
) -> list[str]:
    """List the URIs of files in the country folders that Spark skips because of a leading ``.`` or ``_``."""
    patterns = [folder, f"{folder}/*"]
    while subfolders and folders.matches_any(spark, f"{patterns[-1]}/*/*"):
        patterns.append(f"{patterns[-1]}/*")
    uris = (
        uri
        for pattern in patterns
        for uri in folders.glob_files(spark, f"{pattern}/[._]*")
    )
    # Spark does not treat names like _a=b as hidden.
    return [
        uri
        for uri in uris
        if (name := unquote(uri.rpartition("/")[2]))[0] == "." or "=" not in name
    ]


def read_lines(spark: SparkSession, raw_zone: str) -> DataFrame:
    """Recursively read all files in the raw zone as a line table.

    Tasks number the lines within each file split, and those numbers are then offset by the line counts
    of preceding splits. Split boundaries can differ between scans, so a single scan is materialized.
    """
    lines = scan_raw_zone(spark, raw_zone, subfolders=True).drop(
        "file_uri", "split_length"
    )
    lines = materialize(lines.withColumn("position", F.monotonically_increasing_id()))
    split_key = ["file_path", "part", "split_start"]
    header_offset = ((F.col("part") > 0) & (F.col("split_start") == 0)).cast("int")
    file_window = Window.partitionBy("file_path").orderBy("part", "split_start")
    splits = (
        lines.groupBy(*split_key)
        .agg(F.min("position").alias("first"), F.max("position").alias("last"))
        .withColumn("first", F.col("first") + header_offset)
        .withColumn(
            "last_line_no", F.sum(F.col("last") - F.col("first") + 1).over(file_window)
        )
    )
    line_no = F.col("last_line_no") - (F.col("last") - F.col("position"))
    return (
        sized_join(lines, splits, split_key)
        .filter(F.col("position") >= F.col("first"))
        .select("file_path", line_no.alias("line_no"), "line_text")
    )


def _flag_run_starts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Flag values that differ from the previous one in a task. Needed because text scans have no row index."""
    previous = None
    for batch in filter(len, batches):
        values = batch.to_numpy()
        yield pa.array(np.append(values[0] != previous, values[1:] != values[:-1]))
        previous = values[-1]


def _read_whole_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        with open_file(uri) as stream:
            for lines in read_line_chunks(stream):
                metadata_columns = [
                    pa.repeat(value, len(lines)) for value in (uri, 0, 0)
                ]
                yield pa.record_batch(
                    [*metadata_columns, lines],
                    ["file_uri", "split_start", "split_length", "line_text"],
                )


def _relative_file_path(spark: SparkSession, folder: str, file_uri: Column) -> Column:
    """Return a scanned file's path relative to the raw zone, starting with ``country_data``."""
    uri_parts = urlsplit(folders.to_uri(spark, folder))
    prefix = f"{uri_parts.netloc}{uri_parts.path}/"
    encoded_subpath = F.substr(file_uri, F.instr(file_uri, prefix) + len(prefix))
    return F.concat(F.lit(f"{COUNTRY_DATA}/"), percent_decode(encoded_subpath))
