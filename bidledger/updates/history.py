"""Tender change log and version history, preserving changes that a monthly overwrite would lose."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidledger.functions.money import cast_decimals_to_double
from bidledger.operators.curation import CURATED_COLUMNS
from bidledger.operators.totals import filter_not_null, top_n_per_group
from bidledger.schema import DELIVERY_TIMESTAMPS
from bidledger.updates.deliveries import (
    curate_with_timestamps,
    get_latest_deliveries,
    filter_to_delivered_tenders,
)

TRACKED = ("final_price", "tender_date", "procedure_type")


def build_change_log(base_rows: DataFrame, updates: DataFrame) -> DataFrame:
    """Diff each updated tender's latest delivery against its original curated rows, counting duplicates."""
    latest_deliveries = get_latest_deliveries(curate_with_timestamps(updates))
    is_old = F.col("exported_at").isNull()
    old_count, new_count = F.col("old"), F.col("new")
    tender_diffs = (
        latest_deliveries.unionByName(
            filter_to_delivered_tenders(curate_with_timestamps(base_rows), updates)
        )
        .groupBy(*CURATED_COLUMNS)
        .agg(F.count_if(is_old).alias("old"), F.count_if(~is_old).alias("new"))
        .groupBy("tender_id")
        .agg(
            F.sum(old_count).alias("old_rows"),
            F.sum(F.greatest(new_count - old_count, F.lit(0))).alias("rows_added"),
            F.sum(F.greatest(old_count - new_count, F.lit(0))).alias("rows_removed"),
            F.max(F.when(old_count > 0, F.col("final_price"))).alias("old_price"),
            F.max(F.when(new_count > 0, F.col("final_price"))).alias("new_price"),
        )
    )
    change_kind = (
        F.when(F.col("old_rows") == 0, "new")
        .when(F.col("rows_added") + F.col("rows_removed") == 0, "unchanged")
        .otherwise("changed")
    )
    diff_columns = ["rows_added", "rows_removed", "old_price", "new_price"]
    return cast_decimals_to_double(
        tender_diffs.select(
            "tender_id", change_kind.alias("change_kind"), *diff_columns
        )
    )


def build_version_history(base_rows: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each tender's price, award date and procedure type.

    Rows are first aggregated to one state per tender and export, which keeps the window partitions small.
    """
    deliveries = (
        filter_not_null(
            curate_with_timestamps(base_rows).unionByName(
                curate_with_timestamps(updates)
            ),
            "tender_id",
        )
        .groupBy("tender_id", *DELIVERY_TIMESTAMPS)
        .agg(F.struct(*(F.max(name).alias(name) for name in TRACKED)).alias("state"))
    )
    states = top_n_per_group(
        deliveries, ["tender_id", "exported_at"], [F.desc("landed_at")], 1
    )
    tender_window = Window.partitionBy("tender_id").orderBy(
        F.asc_nulls_first("exported_at")
    )
    versions = states.withColumn("previous", F.lag("state").over(tender_window)).filter(
        ~F.col("state").eqNullSafe(F.col("previous"))
    )
    return cast_decimals_to_double(
        versions.select(
            "tender_id",
            F.row_number().over(tender_window).alias("version_no"),
            F.col("exported_at").alias("valid_from"),
            F.lead("exported_at").over(tender_window).alias("valid_to"),
            "state.*",
        )
    )
