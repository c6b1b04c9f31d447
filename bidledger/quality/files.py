"""Checks on export files, given as a line table. They detect problems that permissive parsing would hide."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidledger.functions.csv_text import parse_header
from bidledger.functions.paths import is_export_file
from bidledger.operators.joins import lookup_join
from bidledger.schema import RAW_COLUMNS, RAW_NAMES, TEXT
from bidledger.sources.line_tables import (
    LINEAGE_COLUMNS,
    bind_fields,
    expected_header_names,
    is_record_line,
    split_lines,
)


class QuarantineResult(NamedTuple):
    """The valid and quarantined records of a load. Every record is in exactly one of the two tables."""

    loaded: DataFrame
    quarantined: DataFrame


def check_headers(lines: DataFrame) -> DataFrame:
    """Compare each file's header with the expected schema and count its data lines, at any folder depth."""
    # The header text is null on all other lines, so a hash aggregate reduces each file to two rows without a sort.
    header = F.when(F.col("line_no") == 1, F.col("line_text")).alias("header")
    has_data = (F.col("line_no") > 1) & (F.ltrim("line_text") != "")
    files = (
        lines.groupBy("file_path", header)
        .agg(F.count_if(has_data).alias("data_lines"))
        .groupBy("file_path")
        .agg(
            parse_header(F.max("header")).alias("names"),
            F.sum("data_lines").alias("data_lines"),
        )
    )
    actual = F.col("names")
    expected = expected_header_names()
    first_difference = F.array_position(
        F.zip_with(actual, expected, F.equal_null), False
    ).cast("int")
    return files.select(
        "file_path",
        F.size(actual).alias("header_fields"),
        F.nullifzero(first_difference).alias("first_difference"),
        (first_difference == 0).alias("conforms"),
        F.size(F.array_except(expected, actual)).alias("missing_columns"),
        F.size(F.filter(actual, lambda name: ~F.array_contains(expected, name))).alias(
            "unknown_columns"
        ),
        "data_lines",
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find export files whose records duplicate another file's line for line, causing double counting.

    Among duplicates, the file with the shortest path is treated as the ``original``. A file's fingerprint
    combines the hashes of its numbered lines in any order, so no task has to read a whole file.
    """
    fingerprint_columns = ["records", "text_bytes", "line_hashes"]
    files = (
        lines.filter(is_export_file(F.col("file_path")) & is_record_line())
        .groupBy("file_path")
        .agg(
            F.count("*").alias("records"),
            F.sum(F.octet_length("line_text")).alias("text_bytes"),
            F.bit_xor(F.xxhash64("line_no", "line_text")).alias("line_hashes"),
        )
    )
    shortest_path = F.min(F.struct(F.length("file_path"), "file_path"))["file_path"]
    originals = files.groupBy(*fingerprint_columns).agg(shortest_path.alias("original"))
    duplicates = lookup_join(files, originals, fingerprint_columns).filter(
        F.col("file_path") != F.col("original")
    )
    return duplicates.select("file_path", "original", "records")


def diagnose_records(lines: DataFrame) -> DataFrame:
    """Parse lines into typed records with a ``field_count`` and, if malformed, a ``reason`` and ``bad_column``."""
    cast_failure_cases = " ".join(
        f"WHEN {column.name} IS NULL AND fields[{position}] <> '' THEN '{column.name}'"
        for position, column in enumerate(RAW_COLUMNS)
        if column.type != TEXT
    )
    field_count = F.size("fields")
    expected_count = len(RAW_COLUMNS)
    reason = (
        F.when(field_count < expected_count, "too_few_fields")
        .when(field_count > expected_count, "too_many_fields")
        .when(F.col("bad_column").isNotNull(), "bad_value")
    )
    return (
        bind_fields(split_lines(lines), keep=(*LINEAGE_COLUMNS, "line_text", "fields"))
        .withColumn(
            "bad_column",
            F.when(
                field_count == expected_count, F.expr(f"CASE {cast_failure_cases} END")
            ),
        )
        .withColumns({"field_count": field_count, "reason": reason})
        .drop("fields")
    )


def load_with_quarantine(lines: DataFrame, output_path: str) -> QuarantineResult:
    """Overwrite ``output_path`` with the partitions ``outcome=loaded`` and ``outcome=quarantined``.

    Valid records are loaded as typed columns; malformed ones keep their original text and the failure reason.
    Both partitions come from one write, so the text is parsed once and they are committed together.
    """
    is_malformed = F.col("reason").isNotNull()
    records = diagnose_records(lines).withColumns(
        {
            "line_text": F.when(is_malformed, F.col("line_text")),
            "outcome": F.when(is_malformed, "quarantined").otherwise("loaded"),
        }
    )
    records.write.mode("overwrite").partitionBy("outcome").parquet(output_path)

    written = lines.sparkSession.read.schema(records.schema).parquet(output_path)
    diagnostic_columns = ("reason", "field_count", "bad_column", "line_text")
    return QuarantineResult(
        loaded=written.filter(F.col("outcome") == "loaded").select(
            *LINEAGE_COLUMNS, *RAW_NAMES
        ),
        quarantined=written.filter(F.col("outcome") == "quarantined").select(
            *LINEAGE_COLUMNS, *diagnostic_columns
        ),
    )
