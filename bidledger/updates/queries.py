"""Run the update jobs on the ``tender_rows`` and ``tender_updates`` tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from bidledger.functions.money import cast_decimals_to_double
from bidledger.sources.tables import tender_rows, tender_updates
from bidledger.storage.workspace import unique_folder_path, stored
from bidledger.updates import history
from bidledger.updates.deliveries import curate_with_timestamps
from bidledger.updates.merged_snapshot import MergedSnapshot
from bidledger.updates.partitioned_snapshot import (
    refresh_changed_partitions,
    write_partitioned,
)
from bidledger.updates.restated_totals import restate_totals


def merge_monthly_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incremental exports into a snapshot and return it with each row's export timestamp."""
    snapshot = MergedSnapshot(spark, unique_folder_path(spark, "snapshot"))
    snapshot.replace(curate_with_timestamps(tender_rows(spark, data_dir)))
    snapshot.merge(curate_with_timestamps(tender_updates(spark, data_dir)))
    return cast_decimals_to_double(snapshot.read().drop("landed_at"))


def refresh_changed_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each country/year partition before and after the updates, including whether it was rewritten."""
    snapshot_path = unique_folder_path(spark, "snapshot")
    write_partitioned(
        curate_with_timestamps(tender_rows(spark, data_dir)), snapshot_path
    )
    return refresh_changed_partitions(
        curate_with_timestamps(tender_updates(spark, data_dir)), snapshot_path
    )


def tender_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each updated tender as new, changed or unchanged."""
    return history.build_change_log(
        tender_rows(spark, data_dir), tender_updates(spark, data_dir)
    )


def tender_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of each tender's price, award date and procedure type."""
    versions = history.build_version_history(
        tender_rows(spark, data_dir), tender_updates(spark, data_dir)
    )
    return stored(versions, unique_folder_path(spark, "history"))


def incremental_values_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the yearly country totals, with one version per monthly export."""
    base_rows = tender_rows(spark, data_dir)
    updates = tender_updates(spark, data_dir)
    return restate_totals(base_rows, updates, unique_folder_path(spark, "totals"))
