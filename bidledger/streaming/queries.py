"""Run the streaming jobs on the tables in a data folder until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from bidledger.functions.money import cast_decimals_to_double
from bidledger.operators.curation import CURATED_SCHEMA
from bidledger.schema import RAW_SCHEMA, ROW_POSITION, UPDATE_SCHEMA
from bidledger.sinks.catalog import create_unique_namespace, read_published
from bidledger.sinks.raw_zone import restore_raw_zone
from bidledger.sources.tables import csv_lines, table_path, tender_rows
from bidledger.storage.workspace import unique_folder_path
from bidledger.streaming import ingest, totals
from bidledger.streaming.feeds import read_csv_stream, read_parquet_stream
from bidledger.updates.deliveries import curate_with_timestamps
from bidledger.updates.merged_snapshot import MergedSnapshot


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw zone's CSV files into a curated table and return it."""
    records = read_csv_stream(spark, restore_raw_zone(csv_lines(spark, data_dir)))
    output_path = unique_folder_path(spark, "curated")
    ingest.append_curated(
        records, output_path, unique_folder_path(spark, "checkpoint")
    ).awaitTermination()
    return cast_decimals_to_double(
        spark.read.schema(CURATED_SCHEMA).parquet(output_path)
    )


def stream_values_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly country totals published after the last batch."""
    namespace = create_unique_namespace(spark)
    checkpoint = unique_folder_path(spark, "checkpoint")
    totals.follow_values_by_country(
        _read_row_stream(spark, data_dir), namespace, checkpoint
    ).awaitTermination()
    return read_published(spark, namespace, "values_by_country")


def stream_largest_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 largest suppliers published after the last batch."""
    namespace = create_unique_namespace(spark)
    checkpoint = unique_folder_path(spark, "checkpoint")
    totals.follow_largest_suppliers(
        _read_row_stream(spark, data_dir), namespace, checkpoint
    ).awaitTermination()
    return read_published(spark, namespace, "largest_suppliers")


def stream_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the update feed's row counts and delays by landing date and country."""
    namespace = create_unique_namespace(spark)
    checkpoint = unique_folder_path(spark, "checkpoint")
    totals.follow_deliveries(
        _read_update_stream(spark, data_dir), namespace, checkpoint
    ).awaitTermination()
    return read_published(spark, namespace, "delivery_monitor")


def stream_merge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update stream into a snapshot of the full export and return the result."""
    snapshot = MergedSnapshot(spark, unique_folder_path(spark, "snapshot"))
    snapshot.replace(curate_with_timestamps(tender_rows(spark, data_dir)))
    ingest.merge_updates(
        _read_update_stream(spark, data_dir), snapshot
    ).awaitTermination()
    return cast_decimals_to_double(snapshot.read().drop("landed_at"))


def stream_drop_redelivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the update feed with duplicates from retried deliveries removed."""
    output_path = unique_folder_path(spark, "updates")
    checkpoint = unique_folder_path(spark, "checkpoint")
    ingest.append_deduplicated(
        _read_update_stream(spark, data_dir), output_path, checkpoint
    ).awaitTermination()
    return ingest.read_deduplicated(spark, output_path).select(
        "exported_at", *ROW_POSITION, "bidder_name"
    )


def _read_row_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_stream(spark, table_path(data_dir, "tender_rows"), RAW_SCHEMA)


def _read_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, "tender_updates"), UPDATE_SCHEMA
    )
