"""Readers for the five Parquet tables in a data directory, each a file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from bidledger.schema import LINE_SCHEMA, RAW_SCHEMA, UPDATE_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def tender_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed export, with one row per tender, buyer, lot, bid and bidder."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, "tender_rows"))


def tender_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read rows from later monthly exports, with ``exported_at`` and ``landed_at`` timestamps."""
    return spark.read.schema(UPDATE_SCHEMA).parquet(
        table_path(data_dir, "tender_updates")
    )


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw zone's line table."""
    return spark.read.schema(LINE_SCHEMA).parquet(table_path(data_dir, "csv_lines"))


def country_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive downloads, one per row, with their HTTP status and response body."""
    return spark.read.parquet(table_path(data_dir, "country_archives"))


def country_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the list of countries to download."""
    return spark.read.parquet(table_path(data_dir, "country_list"))
