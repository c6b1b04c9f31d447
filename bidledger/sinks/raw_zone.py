"""Restore raw zone files from a line table."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidledger.functions.paths import part_path, is_safe_relative_path
from bidledger.schema import COUNTRY_DATA
from bidledger.storage import folders
from bidledger.storage.task_files import new_file, open_filesystem
from bidledger.storage.workspace import unique_folder_path

MAX_LINES_PER_PART = 50_000


def write_line_files(
    lines: DataFrame, raw_zone: str, part_lines: int = MAX_LINES_PER_PART
) -> int:
    """Write a line table as text files under an empty ``raw_zone`` and return the number of files written.

    A file longer than ``part_lines`` lines is split into parts written by separate tasks; raw zone readers
    treat them as one file. Each part starts with the file's header, or with an empty line if it has none.
    """
    spark = lines.sparkSession
    if folders.list_child_names(spark, raw_zone):
        raise FileExistsError(f"The raw zone already holds files: {raw_zone}")
    folders.make_folder(spark, f"{raw_zone}/{COUNTRY_DATA}")
    uri = folders.to_uri(spark, raw_zone)

    def write_part(key, table):
        path = part_path(*(value.as_py() for value in key))
        sorted_table = table.sort_by("line_no")
        text_lines = sorted_table["line_text"].to_numpy().tolist()
        if sorted_table["line_no"][0].as_py() != 1:
            text_lines.insert(0, "")
        with new_file(*open_filesystem(uri), path) as output_file:
            # A trailing CR in the line text is preserved only if the line terminator is CRLF.
            output_file.write(
                "\n".join([*text_lines, ""]).encode().replace(b"\r\n", b"\r\r\n")
            )
        return pa.table({"path": [path]})

    line_no = F.col("line_no")
    lines = lines.filter(is_safe_relative_path(F.col("file_path"))).withColumn(
        "part", F.floor((line_no - 1) / part_lines)
    )
    continuation_parts = (
        lines.filter(line_no > part_lines).select("file_path", "part").distinct()
    )
    headers = continuation_parts.join(
        lines.filter(line_no == 1).drop("part"), "file_path"
    )
    return (
        lines.unionByName(headers)
        .groupBy("file_path", "part")
        .applyInArrow(write_part, "path string")
        .count()
    )


def restore_raw_zone(lines: DataFrame) -> str:
    """Write a line table as a new raw zone in the shared directory and return its path."""
    raw_zone = unique_folder_path(lines.sparkSession, "raw-zone")
    write_line_files(lines, raw_zone)
    return raw_zone
