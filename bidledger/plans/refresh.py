"""The monthly refresh and its two stages: transform raw data into the snapshot, then publish from it.

Raw text is parsed exactly once. Every report reads only the columns it needs from the Parquet snapshot.
"""

from pyspark.sql import Column, DataFrame, SparkSession

from bidledger.concurrency import run_concurrently
from bidledger.operators.curation import curate
from bidledger.reports.spending import PUBLISHED_REPORTS
from bidledger.sinks.catalog import ensure_namespace, publish_table, read_published
from bidledger.sinks.snapshot import write_snapshot
from bidledger.sources.archives import Archives, read_downloads
from bidledger.sources.countries import read_country_list
from bidledger.sources.raw_zone import country_data_folder, read_raw_zone
from bidledger.sources.snapshot import read_snapshot
from bidledger.storage import folders
from bidledger.storage.workspace import intermediates


def transform(
    spark: SparkSession,
    raw_zone: str,
    snapshot: str,
    files: int | None = None,
    **metrics: Column,
) -> dict:
    """Overwrite the snapshot with curated raw zone records, including malformed ones; see ``write_snapshot``."""
    folders.require_no_overlap(spark, country_data_folder(spark, raw_zone), snapshot)
    return write_snapshot(
        curate(read_raw_zone(spark, raw_zone)), snapshot, files, **metrics
    )


def publish(spark: SparkSession, snapshot: str, namespace: str) -> None:
    """Overwrite the six published tables using only the stored snapshot."""
    publish_reports(read_snapshot(spark, snapshot), namespace)


def publish_reports(curated: DataFrame, namespace: str) -> None:
    """Overwrite the six published tables from any stored table with the curated schema."""

    def publish_report(name: str) -> None:
        publish_table(PUBLISHED_REPORTS[name].build(curated), namespace, name)

    ensure_namespace(curated.sparkSession, namespace)
    run_concurrently(curated.sparkSession, publish_report, PUBLISHED_REPORTS)


def read_published_tables(spark: SparkSession, namespace: str) -> dict[str, DataFrame]:
    """Return the six published tables, keyed by name."""
    return {name: read_published(spark, namespace, name) for name in PUBLISHED_REPORTS}


def refresh_from_csv(
    spark: SparkSession,
    raw_zone: str,
    snapshot: str,
    namespace: str,
    files: int | None = None,
) -> None:
    """Rebuild the snapshot and the six tables from raw zone CSVs. ``files`` sets the snapshot's file count."""
    transform(spark, raw_zone, snapshot, files)
    publish(spark, snapshot, namespace)


def refresh_from_archives(
    spark: SparkSession,
    country_list: str,
    archive_location: str,
    snapshot: str,
    namespace: str,
    files: int | None = None,
) -> DataFrame:
    """Rebuild the snapshot and the six tables from the downloaded archives, without writing out the CSV files.

    Nothing is written if an input is missing. Returns the countries and archives that were skipped, which
    are also logged and stored with the snapshot.
    """
    countries = read_country_list(spark, country_list)
    downloads = read_downloads(spark, archive_location)
    for source in (country_list, archive_location):
        folders.require_no_overlap(spark, source, snapshot)

    with intermediates(spark):
        archives = Archives(countries, downloads)
        write_snapshot(curate(archives.records()), snapshot, files)
        skipped = archives.report_skipped(f"{snapshot}/_ingest/skipped")
    publish(spark, snapshot, namespace)
    return skipped
