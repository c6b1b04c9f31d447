"""Validate downloaded country archives, deduplicate their members and extract the contents.

Archives are read in two passes. The first checks their integrity and lists their members, which is enough
to select the latest version of each member. The second extracts only the selected members. Tasks open
archives as files and split the members of a large archive between them, so only names are shuffled.
Archives supplied in a table are first staged in the shared directory, directly from the scan.
"""

import logging
import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bidledger.functions.paths import normalize_path, is_safe_relative_path
from bidledger.operators.joins import (
    explode_salt_buckets,
    lookup_join,
    num_salt_buckets,
)
from bidledger.operators.ordering import add_global_rank
from bidledger.schema import COUNTRY_DATA
from bidledger.sources import zip_tasks
from bidledger.sources.countries import (
    ARCHIVE_NAME,
    expected_archives,
    is_successful_download,
)
from bidledger.sources.line_tables import parse_by_position
from bidledger.storage import folders
from bidledger.storage.workspace import intermediate_path, materialize_measuring, stored

log = logging.getLogger(__name__)

PIECE_BYTES = 32 * 1024 * 1024
TASK_TEXT_BYTES = 256 * 1024 * 1024
SPREAD_LINES = 5_000


def read_downloads(
    spark: SparkSession, location: str, piece_bytes: int = PIECE_BYTES
) -> DataFrame:
    """Read downloads from ZIP files under ``location``, falling back to a Parquet table of HTTP responses.

    The table has ``archive_id``, ``archive_name``, ``http_status`` and ``zip_bytes``. ZIP files are
    assigned IDs from oldest to newest and are not loaded here: tasks open them in place, one task
    per ``piece_bytes``, so they can be of any size.
    """
    folders.require_exists(spark, location, "archive location")
    scan = spark.read.load(
        location, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.zip"
    )
    zip_files = scan.select(
        F.col("_metadata.file_name").alias("archive_name"),
        F.col("modificationTime").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("_metadata.file_path").alias("zip_uri"),
        num_salt_buckets(F.col("length"), piece_bytes).alias("pieces"),
    )
    if zip_files.isEmpty():
        return spark.read.parquet(location)
    return add_global_rank(zip_files, ["fetched_at", "zip_uri"]).withColumnRenamed(
        "place", "archive_id"
    )


class Archives:
    """A run's downloads, validated once against the country list. Invalid downloads never fail the run."""

    def __init__(self, countries: DataFrame, downloads: DataFrame):
        self._expected = expected_archives(countries).select("country", "archive_name")
        # Two-letter country codes are few enough to collect, and a literal filter is pushed down to the scan.
        is_expected = F.col("archive_name").isin(
            [row.archive_name for row in self._expected.collect()]
        )
        country = F.regexp_extract("archive_name", "(?s)" + ARCHIVE_NAME % "(.*)", 1)
        self._downloads = downloads.withColumn("country", F.when(is_expected, country))
        zip_files = _stage_downloads(
            self._downloads.where(is_expected & is_successful_download())
        )
        splits = zip_files.select("archive_id", "country", "zip_uri", "pieces")
        splits = splits.withColumn("piece", explode_salt_buckets(F.col("pieces")))

        self._width = int(
            downloads.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._checked, size_stats = materialize_measuring(
            _repartition_pieces(splits, self._width).mapInArrow(
                zip_tasks.check_pieces, from_arrow_schema(zip_tasks.CHECKED_SCHEMA)
            ),
            total=F.sum("unpacked_bytes"),
            largest=F.max("unpacked_bytes"),
        )
        self._total_bytes = size_stats["total"] or 0
        self._largest_piece_bytes = size_stats["largest"] or 0

    def audit(self) -> DataFrame:
        """Return each download's ``status``: unavailable, unlisted, corrupt or ok.

        The member count and uncompressed size are populated only for valid archives.
        """
        status = (
            F.when(~is_successful_download(), "unavailable")
            .when(F.col("country").isNull(), "unlisted")
            .when(~F.col("intact"), "corrupt")
            .otherwise("ok")
        )
        return self._downloads.join(self._verdicts(), "archive_id", "left").select(
            "country",
            "archive_id",
            "archive_name",
            status.alias("status"),
            *(
                F.when(F.col("intact"), F.col(name)).alias(name)
                for name in ("members", "unpacked_bytes")
            ),
        )

    def report_skipped(self, path: str) -> DataFrame:
        """Write and log the skipped downloads and the countries with no valid archive."""
        invalid_downloads = (
            self.audit()
            .where(F.col("status") != "ok")
            .drop("members", "unpacked_bytes")
        )
        covered_countries = (
            self._verdicts("country").where("intact").select("country").distinct()
        )
        missing_countries = self._expected.join(
            covered_countries, "country", "left_anti"
        )
        missing_countries = missing_countries.withColumn(
            "status", F.lit("no usable archive")
        )
        skipped = stored(
            invalid_downloads.unionByName(missing_countries, allowMissingColumns=True),
            path,
        )

        country_codes = F.array_join(F.sort_array(F.collect_set("country")), " ")
        for status, count, countries in sorted(
            skipped.groupBy("status").agg(F.count("*"), country_codes).collect()
        ):
            log.warning(
                "Skipped as %s: %d [%s]; details in %s", status, count, countries, path
            )
        return skipped

    def members(self, path: Column) -> DataFrame:
        """Deduplicate members by country and ``path``, keeping the last entry in the latest valid archive."""
        valid_archives = self._verdicts().where("intact").select("archive_id")
        entries = lookup_join(self._checked, valid_archives, ["archive_id"]).select(
            "*", F.inline("entries")
        )
        latest = F.max(
            F.struct("archive_id", "entry_no", "piece", "zip_uri", "member")
        ).alias("latest")
        file_path = F.concat_ws("/", F.lit(COUNTRY_DATA), "country", path).alias(
            "file_path"
        )
        latest_members = (
            entries.where(path.isNotNull()).groupBy("country", file_path).agg(latest)
        )
        return latest_members.select("country", "file_path", "latest.*")

    def lines(self) -> DataFrame:
        """Read top-level archive members into a line table with country, member and archive_id columns."""
        member_name = F.col("member")
        members = self.members(F.when(~member_name.contains("/"), member_name))
        lines = self._unpack(members, zip_tasks.stream_lines, zip_tasks.LINES_SCHEMA)
        if self._largest_piece_bytes > max(
            PIECE_BYTES, 2 * self._total_bytes / self._tasks()
        ):
            # Parsing costs far more than decompression, so one skewed split justifies shuffling the text.
            line_bucket = F.floor(F.col("line_no") / SPREAD_LINES)
            return lines.repartition(self._tasks(), "file_path", line_bucket)
        return lines

    def records(self) -> DataFrame:
        """Parse each record into 138 typed columns, preceded by its source country, member and archive_id."""
        return parse_by_position(self.lines(), keep=("country", "member", "archive_id"))

    def copy_members(self, raw_zone: str, listing: str) -> DataFrame:
        """Extract members to ``raw_zone``, skipping paths that escape it, and write a manifest to ``listing``."""
        uri = folders.to_uri(self._checked.sparkSession, raw_zone)
        name = F.col("member")
        members = self.members(
            F.when(
                is_safe_relative_path(name), F.nullif(normalize_path(name), F.lit(""))
            )
        )
        manifest = self._unpack(
            members,
            lambda batches: zip_tasks.write_members(batches, uri),
            zip_tasks.LANDED_SCHEMA,
        )
        return stored(manifest, listing)

    def _verdicts(self, *keep: str) -> DataFrame:
        """Aggregate the per-split validation results by archive."""
        return self._checked.groupBy("archive_id", *keep).agg(
            F.bool_and("intact").alias("intact"),
            F.sum(F.array_size("entries")).alias("members"),
            F.sum("unpacked_bytes").alias("unpacked_bytes"),
        )

    def _tasks(self) -> int:
        return max(self._width, math.ceil(self._total_bytes / TASK_TEXT_BYTES))

    def _unpack(
        self, members: DataFrame, map_func: Callable, schema: pa.Schema
    ) -> DataFrame:
        """Group ``members`` by archive split and apply ``map_func`` to the splits."""
        entries = F.sort_array(
            F.collect_list(F.struct("entry_no", "member", "file_path"))
        )
        splits = _repartition_pieces(members, self._tasks()).groupBy(
            "archive_id", "piece", "country", "zip_uri"
        )
        return splits.agg(entries.alias("chosen")).mapInArrow(
            map_func, from_arrow_schema(schema)
        )


def _stage_downloads(downloads: DataFrame) -> DataFrame:
    """Stage downloads as files if needed and return them with a ``zip_uri`` and split count (``pieces``)."""
    if "zip_uri" in downloads.columns:
        return downloads
    uri = folders.to_uri(
        downloads.sparkSession, intermediate_path(downloads.sparkSession, "archives")
    )
    staged = downloads.select("archive_id", "country", "zip_bytes").mapInArrow(
        lambda batches: zip_tasks.stage_archives(batches, uri),
        from_arrow_schema(zip_tasks.STAGED_SCHEMA),
    )
    return staged.withColumn("pieces", num_salt_buckets(F.col("length"), PIECE_BYTES))


def _repartition_pieces(splits: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition archive splits into a fixed number of partitions.

    Spark would otherwise size partitions by the small metadata rows rather than the data they refer to.
    """
    return splits.repartition(num_partitions, "archive_id", "piece")
