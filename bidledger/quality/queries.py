"""Data quality checks and cleanup queries that run on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from bidledger.quality import coverage, fields, files, normalize, prices
from bidledger.schema import ROW_POSITION
from bidledger.sources.archives import Archives
from bidledger.sources.tables import (
    country_archives,
    country_list,
    csv_lines,
    tender_rows,
)
from bidledger.storage.workspace import intermediates, unique_folder_path, stored


def archive_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each download: ok, unavailable, unlisted or corrupt."""
    with intermediates(spark) as persist_result:
        archives = Archives(
            country_list(spark, data_dir), country_archives(spark, data_dir)
        )
        return persist_result(archives.audit().drop("country"))


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file's header against the expected schema."""
    return files.check_headers(csv_lines(spark, data_dir))


def csv_quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid records and return the quarantined records with their rejection reasons."""
    records = files.load_with_quarantine(
        csv_lines(spark, data_dir), unique_folder_path(spark, "records")
    )
    return records.quarantined.drop("line_text")


def duplicate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files in the raw zone, which cause double counting in the reports."""
    return files.find_duplicate_files(csv_lines(spark, data_dir))


def export_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find years in which a country has no tenders or fewer than half its typical count."""
    return coverage.find_coverage_gaps(tender_rows(spark, data_dir))


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of each column by country."""
    return fields.column_completeness(tender_rows(spark, data_dir))


def tender_field_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tenders whose rows have conflicting values for a tender-level field."""
    return fields.tender_field_conflicts(tender_rows(spark, data_dir))


def tender_date_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tenders with mistyped award years or out-of-order stage dates."""
    return fields.tender_date_checks(tender_rows(spark, data_dir))


def eur_conversion_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find euro prices that are inconsistent with the national currency price."""
    return prices.eur_conversion_check(tender_rows(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tender prices that are outliers within their market."""
    return prices.price_outliers(tender_rows(spark, data_dir))


def drop_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated export and return the retained rows with their occurrence counts."""
    deduped = stored(
        normalize.drop_repeated_rows(tender_rows(spark, data_dir)),
        unique_folder_path(spark, "rows"),
    )
    return deduped.select(*ROW_POSITION, "bidder_name", "copies")


def split_tender_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export as five normalized tables and return their row counts per tender."""
    tables = normalize.split_hierarchy(
        tender_rows(spark, data_dir), unique_folder_path(spark, "hierarchy")
    )
    return normalize.count_hierarchy_rows(tables)
