"""Snapshots of the yearly country totals as of each monthly export.

The full export is aggregated once. Each snapshot is then derived incrementally from the previous one by
subtracting the old contributions of that month's tenders and adding their new ones. Amounts are exact
to the cent, so the subtraction is lossless. Row counts are tracked to distinguish a group with no
remaining rows, or only null prices, from one that sums to zero.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidledger.functions.money import cast_decimals_to_double
from bidledger.operators.entities import COUNTRY_YEAR
from bidledger.operators.totals import filter_not_null
from bidledger.storage.editions import VersionStore
from bidledger.storage.workspace import intermediates, stored
from bidledger.updates.deliveries import (
    curate_with_timestamps,
    filter_to_delivered_tenders,
    delivery_order_key,
)

MEASURES = ("row_count", "priced_rows", "amount")


def restate_totals(
    base_df: DataFrame,
    updates_df: DataFrame,
    output_dir: str,
    since: date | None = None,
) -> DataFrame:
    """Write and return all country-year totals, including unchanged ones, for each export month.

    ``base_df`` is the full export and ``updates_df`` holds all later deliveries. For an incremental run,
    set ``since`` to the earliest export date among the newly landed rows. Stored deltas for earlier
    months are then reused, and only tenders exported in or after that month are reprocessed.
    """
    store = VersionStore(base_df.sparkSession, output_dir)
    latest_version = store.latest()
    with intermediates(base_df.sparkSession), store.new() as version_dir:
        if since is None or latest_version is None:
            prior_deltas, new_deltas = _aggregate_measures(
                curate_with_timestamps(base_df)
            ), compute_monthly_deltas(base_df, updates_df)
        else:
            is_recent = (F.col("export_month") >= since.replace(day=1)).eqNullSafe(True)
            recent_tenders = updates_df.select("tender_id", _export_month()).filter(
                is_recent
            )
            prior_deltas = base_df.sparkSession.read.parquet(
                f"{latest_version.folder}/changes"
            ).filter(~is_recent)
            new_deltas = compute_monthly_deltas(
                base_df, filter_to_delivered_tenders(updates_df, recent_tenders)
            ).filter(is_recent)
        deltas = stored(
            prior_deltas.unionByName(new_deltas, allowMissingColumns=True),
            f"{version_dir}/changes",
        )
        return stored(_accumulate_deltas(deltas, updates_df), f"{version_dir}/totals")


def compute_monthly_deltas(base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Compute measure deltas per ``export_month``. Only updated tenders are aggregated from ``base_df``."""
    deliveries = filter_not_null(curate_with_timestamps(updates_df), "tender_id")
    versions = filter_to_delivered_tenders(
        curate_with_timestamps(base_df), updates_df
    ).unionByName(deliveries)
    contributions = _aggregate_measures(
        versions.withColumn("delivery", delivery_order_key()), "tender_id", "delivery"
    )

    # A tender's first delivery replaces its full-export rows, which have null timestamps.
    full_export_key = F.struct(
        F.lit(None).alias("exported_at"), F.lit(None).alias("landed_at")
    )
    previous_delivery = F.lag("newest").over(
        Window.partitionBy("tender_id").orderBy("export_month")
    )
    signed_deliveries = (
        deliveries.groupBy("tender_id", _export_month())
        .agg(F.max(delivery_order_key()).alias("newest"))
        .withColumn("replaced", F.coalesce(previous_delivery, full_export_key))
        .selectExpr(
            "tender_id",
            "export_month",
            "stack(2, newest, 1, replaced, -1) AS (delivery, sign)",
        )
    )
    return (
        signed_deliveries.join(contributions, ["tender_id", "delivery"])
        .groupBy("export_month", *COUNTRY_YEAR)
        .agg(
            *(
                F.sum(F.col("sign") * F.col(measure)).alias(measure)
                for measure in MEASURES
            )
        )
    )


def _accumulate_deltas(deltas: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Compute cumulative totals for each month in ``updates_df``. Full-export deltas have a null month."""
    months = (
        filter_not_null(updates_df, "tender_id")
        .agg(F.collect_set(_export_month()))
        .scalar()
    )
    is_in_snapshot = F.coalesce(F.col("export_month") <= F.col("edition"), F.lit(True))
    totals = (
        deltas.withColumn("months", months)
        .withColumn("edition", F.explode("months"))
        .filter(is_in_snapshot)
        .groupBy("edition", *COUNTRY_YEAR)
        .agg(*(F.sum(measure).alias(measure) for measure in MEASURES))
    )
    return cast_decimals_to_double(
        totals.filter(F.col("row_count") > 0).select(
            F.col("edition").alias("export_month"),
            "tender_year",
            "tender_country",
            F.when(F.col("priced_rows") > 0, F.col("amount")).alias("amount"),
        )
    )


def _aggregate_measures(curated_df: DataFrame, *group_keys: str) -> DataFrame:
    return (
        filter_not_null(curated_df, *COUNTRY_YEAR)
        .groupBy(*group_keys, *COUNTRY_YEAR)
        .agg(
            F.count("*").alias("row_count"),
            F.count("final_price").alias("priced_rows"),
            F.sum("final_price").alias("amount"),
        )
    )


def _export_month() -> Column:
    return F.trunc("exported_at", "month").alias("export_month")
