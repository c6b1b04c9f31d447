"""The ingestion stage of a refresh: extract the country archives into the raw zone."""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from bidledger.schema import COUNTRY_DATA
from bidledger.sources.archives import Archives
from bidledger.storage import folders
from bidledger.storage.editions import VersionStore
from bidledger.storage.workspace import intermediates

INGEST_REPORTS_DIR = "_ingest"
_STAGING_PREFIX = "_landing-"


class LandingResult(NamedTuple):
    """The landed files with their sizes and checksums, and the skipped inputs."""

    files: DataFrame
    skipped: DataFrame


def land_archives(
    countries: DataFrame,
    downloads: DataFrame,
    raw_zone: str,
    history_path: str | None = None,
) -> LandingResult:
    """Unpack each listed country's intact archives into ``<raw zone>/country_data/<country>/``, byte for byte.

    The files are staged and then switched in by renaming, so a failed run leaves the raw zone as it was, and a
    finished one leaves no file of an earlier run in it. The earlier landing is kept, as an edition of
    ``history`` on the same storage, by default ``<raw zone>-history``.
    """
    spark, raw_zone = downloads.sparkSession, raw_zone.rstrip("/")
    history_path = history_path or f"{raw_zone}-history"
    folders.require_no_overlap(spark, raw_zone, history_path)
    with intermediates(spark), folders.ManagedFolder(
        spark, f"{raw_zone}/{_STAGING_PREFIX}{uuid.uuid4().hex}"
    ) as staging_path:
        archives = Archives(countries, downloads)
        folders.make_folder(spark, f"{staging_path}/{COUNTRY_DATA}")
        reports = LandingResult(
            archives.copy_members(
                staging_path, listing=f"{staging_path}/{INGEST_REPORTS_DIR}/files"
            ),
            archives.report_skipped(f"{staging_path}/{INGEST_REPORTS_DIR}/skipped"),
        )
        _archive_previous_landing(spark, raw_zone, staging_path, history_path)
        for name in (COUNTRY_DATA, INGEST_REPORTS_DIR):
            folders.rename(spark, f"{staging_path}/{name}", f"{raw_zone}/{name}")
    readers = (spark.read.schema(report.schema) for report in reports)
    return LandingResult(
        *(
            reader.parquet(f"{raw_zone}/{INGEST_REPORTS_DIR}/{name}")
            for reader, name in zip(readers, LandingResult._fields)
        )
    )


def _archive_previous_landing(
    spark: SparkSession, raw_zone: str, staging_path: str, history_path: str
) -> None:
    """Archive the complete or partial output of previous landings, leaving other raw zone contents untouched."""
    names = (
        name
        for name in folders.list_child_names(spark, raw_zone)
        if f"{raw_zone}/{name}" != staging_path
    )
    if stale_names := [
        name
        for name in names
        if name in (COUNTRY_DATA, INGEST_REPORTS_DIR)
        or name.startswith(_STAGING_PREFIX)
    ]:
        with VersionStore(spark, history_path).new() as version_path:
            for name in stale_names:
                folders.rename(spark, f"{raw_zone}/{name}", f"{version_path}/{name}")
