"""Parse typed records from a line table, which stores export files as (file_path, line_no, line_text) rows.

Line tables come from ``raw_zone.read_lines``, from archive members, or from storage.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidledger.functions.csv_text import (
    parse_header,
    is_blank,
    parse_field_sql,
    split_fields,
)
from bidledger.functions.paths import is_export_file
from bidledger.operators.joins import sized_join
from bidledger.schema import HEADER_LINE, RAW_COLUMNS

LINEAGE_COLUMNS = ("file_path", "line_no")


def is_record_line() -> Column:
    """Return whether a line is a data record, i.e. a non-blank line after the header."""
    return (F.col("line_no") > 1) & ~is_blank(F.col("line_text"))


def expected_header_names() -> Column:
    """Return the expected column names in the format produced by ``parse_header``."""
    return F.split(F.lit(HEADER_LINE.lower()), ";")


def split_lines(lines: DataFrame) -> DataFrame:
    """Filter to the record lines of export files and split each into a ``fields`` array."""
    records = lines.filter(is_export_file(F.col("file_path")) & is_record_line())
    return records.withColumn("fields", split_fields(F.col("line_text")))


def bind_fields(records: DataFrame, keep: Sequence[str] = LINEAGE_COLUMNS) -> DataFrame:
    """Select the ``keep`` columns, followed by the 138 typed columns parsed from ``fields`` by position."""
    typed_exprs = (
        f"{parse_field_sql(f'get(fields, {position})', column.type)} AS {column.name}"
        for position, column in enumerate(RAW_COLUMNS)
    )
    return records.selectExpr(*keep, *typed_exprs)


def parse_by_position(
    lines: DataFrame, keep: Sequence[str] = LINEAGE_COLUMNS
) -> DataFrame:
    """Parse each line into a typed record by position, exactly as ``raw_zone.read_csv_files`` does for files."""
    return bind_fields(split_lines(lines), keep)


def parse_by_header(lines: DataFrame) -> DataFrame:
    """Parse each line into a typed record, mapping fields to columns using its file's header.

    This handles schema drift (added, dropped or reordered columns), where a positional read would
    silently misalign values. Unknown columns are ignored, duplicate names resolve to the first
    occurrence, and columns missing from the header are null.
    """
    names = F.col("names")
    positions = F.transform(
        expected_header_names(),
        lambda name: F.array_position(names, name).cast("int") - 1,
    )
    layouts = (
        lines.filter(F.col("line_no") == 1)
        .select("file_path", parse_header(F.col("line_text")).alias("names"))
        .withColumn("conforms", names == expected_header_names())
        .select(
            "file_path",
            "conforms",
            F.when(~F.col("conforms"), positions).alias("positions"),
        )
    )
    reordered_fields = F.transform(
        "positions", lambda position: F.get("fields", position)
    )
    records = split_lines(sized_join(lines, layouts, ["file_path"], "left"))
    fields = F.when(F.col("conforms"), F.col("fields")).otherwise(reordered_fields)
    return bind_fields(records.withColumn("fields", fields))
