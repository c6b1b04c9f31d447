"""Queries that run each export reader against a data directory and return a few representative columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidledger.functions.fields import award_date, tender_year
from bidledger.functions.money import cast_decimals_to_double, final_price
from bidledger.operators.curation import curate
from bidledger.schema import RAW_NAMES
from bidledger.sinks.raw_zone import restore_raw_zone
from bidledger.sinks.snapshot import write_snapshot
from bidledger.sources import tables
from bidledger.sources.archives import Archives
from bidledger.sources.countries import (
    build_manifest,
    read_country_list,
    log_unavailable_countries,
    write_country_list,
)
from bidledger.sources.line_tables import parse_by_header
from bidledger.sources.multiline import read_multiline
from bidledger.sources.raw_zone import read_raw_zone
from bidledger.sources.snapshot import read_snapshot, register_view
from bidledger.storage.workspace import intermediates, unique_folder_path, stored

YEARS_WITHIN_COUNTRY_TOTALS = """
WITH years AS (
    SELECT tender_country, tender_year, sum(final_price) AS amount FROM data GROUP BY ALL
), countries AS (
    SELECT tender_country, sum(amount) AS amount FROM years GROUP BY ALL
)
SELECT years.tender_country, years.tender_year,
       CAST(years.amount AS DOUBLE) AS amount, CAST(countries.amount AS DOUBLE) AS country_amount
FROM years JOIN countries ON years.tender_country = countries.tender_country
"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw zone with the fixed schema and count how many of each record's 138 fields are non-null."""
    records = read_raw_zone(spark, restore_raw_zone(tables.csv_lines(spark, data_dir)))
    not_null_sql = ", ".join(f"{name} IS NOT NULL" for name in RAW_NAMES)
    return records.select(
        "file_path",
        "tender_row_nr",
        "tender_id",
        tender_year().alias("tender_year"),
        award_date().alias("award_date"),
        "tender_finalprice_eur",
        "tender_awardcriteria_count",
        "buyer_name",
        "lot_bidscount",
        "bidder_name",
        F.expr(f"size(array_remove(array({not_null_sql}), false))").alias(
            "filled_fields"
        ),
    )


def csv_glob_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files and records by folder and ``tender_country`` in a single scan of all country folders."""
    records = read_raw_zone(spark, restore_raw_zone(tables.csv_lines(spark, data_dir)))
    counts_by_file = records.groupBy("file_path", "tender_country").count()
    folder = F.regexp_extract("file_path", "(?s)^(.*)/", 1).alias("folder")
    return counts_by_file.groupBy(folder, "tender_country").agg(
        F.count("*").alias("files"), F.sum("count").alias("records")
    )


def csv_multiline_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw zone, preserving quoted line breaks so that a multiline title stays in one record."""
    records = read_multiline(spark, restore_raw_zone(tables.csv_lines(spark, data_dir)))
    output_columns = [
        "file_path",
        "tender_id",
        "tender_title",
        "tender_year",
        "bidder_name",
        "final_price",
    ]
    return _with_year_and_price(records).select(*output_columns)


def csv_read_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse files of any column layout by header name and materialize them as a single typed table."""
    records = stored(
        parse_by_header(tables.csv_lines(spark, data_dir)),
        unique_folder_path(spark, "records"),
    )
    output_columns = [
        "file_path",
        "line_no",
        "tender_id",
        "tender_year",
        "buyer_name",
        "bidder_name",
        "final_price",
    ]
    return _with_year_and_price(records).select(*output_columns)


def country_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the archive manifest from the country list file and log the countries that a run must skip."""
    country_list_path = unique_folder_path(spark, "country-list")
    write_country_list(tables.country_list(spark, data_dir), country_list_path)
    manifest = build_manifest(
        read_country_list(spark, country_list_path),
        tables.country_archives(spark, data_dir),
    )
    log_unavailable_countries(manifest)
    return manifest


def archive_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and materialize the full records from valid archives, with their country and archive member."""
    folder = unique_folder_path(spark, "extract")
    with intermediates(spark):
        archives = Archives(
            tables.country_list(spark, data_dir),
            tables.country_archives(spark, data_dir),
        )
        archives.report_skipped(f"{folder}/skipped")
        records = _with_year_and_price(stored(archives.records(), f"{folder}/records"))
    output_columns = [
        "tender_id",
        "tender_country",
        "tender_year",
        "buyer_name",
        "bidder_name",
        "final_price",
    ]
    return records.select("country", "member", "archive_id", *output_columns)


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot's row count, award date range and total by year, preserving mistyped ancient dates."""
    snapshot_path = unique_folder_path(spark, "snapshot")
    write_snapshot(curate(tables.tender_rows(spark, data_dir)), snapshot_path)
    by_year = read_snapshot(spark, snapshot_path).groupBy("tender_year")
    return cast_decimals_to_double(
        by_year.agg(
            F.count("*").alias("row_count"),
            F.min("tender_date").alias("first_award"),
            F.max("tender_date").alias("last_award"),
            F.sum("final_price").alias("amount"),
        )
    )


def sql_view(
    spark: SparkSession, data_dir: str, statement: str = YEARS_WITHIN_COUNTRY_TOTALS
) -> DataFrame:
    """Run SQL against the curated view ``data``. Defaults to yearly and overall totals per country."""
    register_view(curate(tables.tender_rows(spark, data_dir)))
    return spark.sql(statement)


def _with_year_and_price(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {"tender_year": tender_year(), "final_price": final_price().cast("double")}
    )
