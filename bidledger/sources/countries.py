"""Country list I/O and the manifest of export archives for each country."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidledger.storage import folders

log = logging.getLogger(__name__)

ARCHIVE_NAME = "data-%s-csv.zip"
FIRST_ERROR_STATUS = 400


def read_country_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``iso2`` codes from a CSV file with a header. Other columns are ignored."""
    folders.require_exists(spark, path, "country list")
    countries = spark.read.csv(path, header=True, escape='"', multiLine=True)
    return countries.select(F.coalesce("iso2", F.lit("")).alias("iso2"))


def write_country_list(countries: DataFrame, path: str) -> None:
    """Write the country list in the CSV format that the jobs expect."""
    countries.coalesce(1).write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def is_successful_download() -> Column:
    """Return whether a download has a non-error HTTP status."""
    return F.col("http_status") < FIRST_ERROR_STATUS


def expected_archives(countries: DataFrame) -> DataFrame:
    """Return each ``iso2`` with its lowercase ``country`` code and expected ``archive_name``."""
    country = F.lower("iso2")
    archive_name = F.format_string(ARCHIVE_NAME, country)
    return countries.select(
        "iso2", country.alias("country"), archive_name.alias("archive_name")
    )


def build_manifest(countries: DataFrame, downloads: DataFrame) -> DataFrame:
    """Count successful downloads of each country's archive. Runs skip countries that are not ``available``."""
    download_counts = (
        downloads.filter(is_successful_download()).groupBy("archive_name").count()
    )
    return (
        expected_archives(countries)
        .join(download_counts, "archive_name", "left")
        .select(
            "iso2",
            "country",
            "archive_name",
            F.coalesce("count", F.lit(0)).alias("downloads"),
        )
        .withColumn("available", F.col("downloads") > 0)
    )


def log_unavailable_countries(manifest: DataFrame) -> list[str]:
    """Log and return the country codes in a manifest that have no successful download."""
    codes = sorted(row.iso2 for row in manifest.filter(~F.col("available")).collect())
    if codes:
        log.warning("Skipping countries without a download: %s", " ".join(codes))
    return codes
