"""Queries that run each writer on a data directory's ``tender_rows`` table and read the output back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidledger.functions.money import cast_decimals_to_double
from bidledger.operators.curation import curate
from bidledger.reports.spending import values_by_country
from bidledger.sinks import catalog
from bidledger.sinks.snapshot import write_snapshot
from bidledger.sources.snapshot import read_snapshot
from bidledger.sources.tables import tender_rows
from bidledger.storage.workspace import unique_folder_path


def parquet_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated rows as a snapshot without a shuffle and read them back."""
    return cast_decimals_to_double(_snapshot(spark, data_dir, files=None))


def repartition_write(spark: SparkSession, data_dir: str, files: int = 48) -> DataFrame:
    """Write the snapshot repartitioned into ``files`` files and return the row count per file."""
    row_counts = (
        _snapshot(spark, data_dir, files)
        .groupBy(F.col("_metadata.file_name").alias("name"))
        .count()
    )
    file_no = F.regexp_extract("name", r"^part-(\d+)", 1).cast("int")
    return row_counts.select(
        file_no.alias("file_no"), F.col("count").alias("row_count")
    )


def publish_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the yearly country totals as a catalog table and read them back."""
    namespace = catalog.create_unique_namespace(spark)
    table_name = "values_by_country"
    catalog.publish_table(
        values_by_country(curate(tender_rows(spark, data_dir))), namespace, table_name
    )
    return catalog.read_published(spark, namespace, table_name)


def _snapshot(spark: SparkSession, data_dir: str, files: int | None) -> DataFrame:
    path = unique_folder_path(spark, "snapshot")
    write_snapshot(curate(tender_rows(spark, data_dir)), path, files)
    return read_snapshot(spark, path)
