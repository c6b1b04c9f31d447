"""Streaming aggregations published as tables.

Spark checkpoints one running total per key and partially aggregates rows before the shuffle. Every batch
overwrites the published table, so publishing is idempotent.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidledger.operators.curation import curate
from bidledger.operators.totals import filter_not_null, sum_by
from bidledger.reports.spending import PRICE, values_by_country
from bidledger.sinks.catalog import PublishedTable, ensure_namespace
from bidledger.streaming.feeds import start
from bidledger.streaming.standings import Leaderboard

LATE_AFTER_DAYS = 31


def follow_values_by_country(
    rows: DataFrame, namespace: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``values_by_country`` table from a stream of raw rows."""
    totals = values_by_country(curate(rows))
    return _publish_each_batch(
        totals, namespace, "values_by_country", checkpoint, every
    )


def follow_largest_suppliers(
    rows: DataFrame,
    namespace: str,
    checkpoint: str,
    every: str | None = None,
    n: int = 15,
    reserve: int = 200,
) -> StreamingQuery:
    """Maintain the ``largest_suppliers`` table. State covers all suppliers, but a batch emits only updated totals."""
    spark = rows.sparkSession
    ensure_namespace(spark, namespace)
    table = PublishedTable(spark, namespace, "largest_suppliers")
    leaderboard = Leaderboard(spark, f"{checkpoint}/standings", n, reserve)

    def publish_batch(updated_totals: DataFrame, batch_id: int) -> None:
        top_suppliers = leaderboard.after(updated_totals, batch_id)
        names = pa.array([name for name, _ in top_suppliers], pa.string())
        values = pa.array(
            [total if total is None else float(total) for _, total in top_suppliers],
            pa.float64(),
        )
        table.replace(
            spark.createDataFrame(pa.table({"bidder_name": names, "value": values}))
        )

    totals = sum_by(
        filter_not_null(curate(rows), "bidder_name"), ["bidder_name"], PRICE, "value"
    )
    return start(
        totals.writeStream.outputMode("update").foreachBatch(publish_batch),
        checkpoint,
        every,
    )


def follow_deliveries(
    updates: DataFrame, namespace: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``delivery_monitor`` table from a stream of update rows."""
    return _publish_each_batch(
        delivery_statistics(updates), namespace, "delivery_monitor", checkpoint, every
    )


def delivery_statistics(updates: DataFrame) -> DataFrame:
    """Compute row counts (total, over a month late, missing tender id) and max delay by landing date and country."""
    delay_days = F.datediff("landed_at", "exported_at")
    return updates.groupBy(
        F.to_date("landed_at").alias("landed_date"), "tender_country"
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(delay_days > LATE_AFTER_DAYS).alias("late_rows"),
        F.count_if(F.col("tender_id").isNull()).alias("unidentified_rows"),
        F.max(delay_days).alias("max_delay_days"),
    )


def _publish_each_batch(
    totals: DataFrame,
    namespace: str,
    table_name: str,
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Publish ``totals`` in complete output mode. Intended for low-cardinality keys, e.g. country and year or day."""
    ensure_namespace(totals.sparkSession, namespace)
    table = PublishedTable(totals.sparkSession, namespace, table_name)
    writer = totals.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: table.replace(batch_df)
    )
    return start(writer, checkpoint, every)
