"""End-to-end jobs run against a data directory. Each writes to new folders and returns its stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidledger.functions.money import cast_decimals_to_double
from bidledger.operators.curation import curate
from bidledger.plans import refresh
from bidledger.plans.explore import explore
from bidledger.plans.landing import land_archives
from bidledger.plans.reconciliation import run_and_reconcile
from bidledger.plans.resume import ResumableRefresh
from bidledger.reports.spending import build_overview
from bidledger.sinks.catalog import create_unique_namespace
from bidledger.sinks.raw_zone import restore_raw_zone
from bidledger.sinks.snapshot import write_snapshot
from bidledger.sources import tables
from bidledger.sources.countries import write_country_list
from bidledger.sources.snapshot import read_snapshot
from bidledger.storage.workspace import unique_folder_path


def monthly_refresh_from_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly refresh from the country list and downloads, and return the six published tables' rows."""
    country_list = unique_folder_path(spark, "country-list")
    namespace = create_unique_namespace(spark)
    write_country_list(tables.country_list(spark, data_dir), country_list)
    archive_location = tables.table_path(data_dir, "country_archives")
    refresh.refresh_from_archives(
        spark,
        country_list,
        archive_location,
        unique_folder_path(spark, "snapshot"),
        namespace,
    )
    return build_overview(refresh.read_published_tables(spark, namespace))


def reconcile_monthly_run(
    spark: SparkSession, data_dir: str, files: int = 48
) -> DataFrame:
    """Run the monthly refresh through the raw zone and return the reconciliation table for its outputs."""
    country_list, raw_zone, snapshot = (
        unique_folder_path(spark, name)
        for name in ("country-list", "raw-zone", "snapshot")
    )
    write_country_list(tables.country_list(spark, data_dir), country_list)
    archive_location = tables.table_path(data_dir, "country_archives")
    return run_and_reconcile(
        spark,
        country_list,
        archive_location,
        raw_zone,
        snapshot,
        files,
        create_unique_namespace(spark),
    )


def refresh_reports_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch refresh from the raw zone and return the six published tables' rows."""
    raw_zone = restore_raw_zone(tables.csv_lines(spark, data_dir))
    namespace = create_unique_namespace(spark)
    refresh.refresh_from_csv(
        spark, raw_zone, unique_folder_path(spark, "snapshot"), namespace
    )
    return build_overview(refresh.read_published_tables(spark, namespace))


def publish_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load stage: publish the six tables from a snapshot of ``tender_rows`` and return their rows."""
    snapshot = unique_folder_path(spark, "snapshot")
    namespace = create_unique_namespace(spark)
    write_snapshot(curate(tables.tender_rows(spark, data_dir)), snapshot)
    refresh.publish(spark, snapshot, namespace)
    return build_overview(refresh.read_published_tables(spark, namespace))


def resume_failed_publish(
    spark: SparkSession, data_dir: str, stop_after: str = "procedures"
) -> DataFrame:
    """Simulate a failure after step ``stop_after``, resume, and tag each row with the attempt that wrote it."""
    raw_zone = restore_raw_zone(tables.csv_lines(spark, data_dir))
    namespace = create_unique_namespace(spark)
    locations = (
        raw_zone,
        unique_folder_path(spark, "snapshot"),
        namespace,
        unique_folder_path(spark, "run"),
    )
    for step in ResumableRefresh(spark, *locations).attempt():
        if step == stop_after:
            break

    resumed_refresh = ResumableRefresh(spark, *locations)
    resumed_refresh.run()
    attempt_by_step = F.create_map(
        *(F.lit(item) for entry in resumed_refresh.finished().items() for item in entry)
    )
    overview = build_overview(refresh.read_published_tables(spark, namespace))
    return overview.withColumn("attempt", attempt_by_step[F.col("report")])


def land_country_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingestion stage: extract the listed countries' archives into a raw zone and list the files."""
    countries = tables.country_list(spark, data_dir)
    downloads = tables.country_archives(spark, data_dir)
    return land_archives(
        countries, downloads, unique_folder_path(spark, "raw-zone")
    ).files


def csv_to_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform stage: write the raw zone's records to a curated snapshot and read it back."""
    return cast_decimals_to_double(
        read_snapshot(spark, _build_snapshot_from_lines(spark, data_dir))
    )


def explore_snapshot_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all nine SQL reports against a snapshot of the raw zone and return their rows."""
    return build_overview(explore(spark, _build_snapshot_from_lines(spark, data_dir)))


def curate_snapshot(spark: SparkSession, data_dir: str, files: int = 48) -> DataFrame:
    """Write the 13 report columns of ``tender_rows`` to a snapshot of ``files`` files and read it back."""
    snapshot = unique_folder_path(spark, "snapshot")
    write_snapshot(curate(tables.tender_rows(spark, data_dir)), snapshot, files)
    return cast_decimals_to_double(read_snapshot(spark, snapshot))


def _build_snapshot_from_lines(spark: SparkSession, data_dir: str) -> str:
    snapshot = unique_folder_path(spark, "snapshot")
    refresh.transform(
        spark, restore_raw_zone(tables.csv_lines(spark, data_dir)), snapshot
    )
    return snapshot
