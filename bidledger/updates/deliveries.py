"""Select and upsert the latest delivery of each tender from the incremental exports.

A *delivery* is the set of rows sharing ``tender_id``, ``exported_at`` and ``landed_at``: a full snapshot of
one tender. Deliveries are ordered by export time, with landing time as the tiebreaker, so a late-arriving
older export never supersedes a newer one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidledger.operators.curation import CURATED_SCHEMA, curate
from bidledger.operators.joins import sized_join
from bidledger.operators.totals import filter_not_null
from bidledger.schema import DELIVERY_TIMESTAMPS, TIMESTAMP

TIMESTAMPED_SCHEMA = f"{CURATED_SCHEMA}, exported_at {TIMESTAMP}, landed_at {TIMESTAMP}"
DELIVERY_KEY = ("tender_id", *DELIVERY_TIMESTAMPS)


def curate_with_timestamps(raw_df: DataFrame) -> DataFrame:
    """Return the curated columns and delivery timestamps. The timestamps are null for the initial full export."""
    missing_columns = {
        name: F.lit(None).cast(TIMESTAMP)
        for name in DELIVERY_TIMESTAMPS
        if name not in raw_df.columns
    }
    return curate(raw_df.withColumns(missing_columns), keep=DELIVERY_TIMESTAMPS)


def delivery_order_key() -> Column:
    """Return a struct of the delivery timestamps that sorts deliveries from oldest to newest."""
    return F.struct(*DELIVERY_TIMESTAMPS)


def get_latest_timestamps(
    updates: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """For each tender in ``updates``, return the latest delivery timestamps across both inputs as ``newest``."""
    keys = updates.select(*DELIVERY_KEY)
    if stored is not None:
        keys = keys.union(
            filter_to_delivered_tenders(
                filter_not_null(stored, *DELIVERY_KEY).select(*DELIVERY_KEY), updates
            )
        )
    valid_keys = filter_not_null(keys, "tender_id", "exported_at")
    return valid_keys.groupBy("tender_id").agg(
        F.max(delivery_order_key()).alias("newest")
    )


def get_latest_deliveries(
    updates: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Return the rows of each tender's latest delivery, unless ``stored`` already has a newer one."""
    latest_keys = get_latest_timestamps(updates, stored).select("tender_id", "newest.*")
    return sized_join(updates, latest_keys, DELIVERY_KEY, "left_semi")


def distinct_tender_ids(deliveries: DataFrame) -> DataFrame:
    """Return the distinct non-null tender ids in ``deliveries``."""
    return filter_not_null(deliveries, "tender_id").select("tender_id").distinct()


def filter_to_delivered_tenders(stored: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the rows of ``stored`` whose tender id appears in ``deliveries``."""
    return sized_join(
        stored, distinct_tender_ids(deliveries), ["tender_id"], "left_semi"
    )


def with_replaced_flag(stored: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add a ``replaced`` flag to ``stored`` that is true if the row's tender id appears in ``deliveries``."""
    delivered_ids = distinct_tender_ids(deliveries).withColumn("replaced", F.lit(True))
    return sized_join(stored, delivered_ids, ["tender_id"], "left").fillna(
        False, "replaced"
    )


def replace_tenders(stored: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Upsert ``deliveries`` into ``stored``, replacing entire tenders. Rows without a tender id are preserved."""
    return sized_join(
        stored, distinct_tender_ids(deliveries), ["tender_id"], "left_anti"
    ).unionByName(deliveries)
