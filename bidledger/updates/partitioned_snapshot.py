"""A curated snapshot partitioned by country and year. Updates rewrite only the affected partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidledger.functions.money import cast_decimals_to_double
from bidledger.operators.entities import COUNTRY_YEAR
from bidledger.storage.workspace import intermediates, materialize
from bidledger.updates.deliveries import (
    DELIVERY_KEY,
    TIMESTAMPED_SCHEMA,
    get_latest_deliveries,
    replace_tenders,
    with_replaced_flag,
)

FOLDER = ("country", "year")


def write_partitioned(rows: DataFrame, path: str) -> None:
    """Overwrite the snapshot at ``path`` with timestamped curated ``rows``, partitioned by country and year."""
    _write_folders(_with_partition_columns(rows), path, "static")


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read the snapshot. Filter on ``country`` and ``year`` for partition pruning."""
    return spark.read.schema(
        f"{TIMESTAMPED_SCHEMA}, country string, year string"
    ).parquet(path)


def refresh_changed_partitions(updates: DataFrame, path: str) -> DataFrame:
    """Upsert timestamped curated ``updates`` and return each partition's row counts before and after.

    A partition is rewritten only if it holds old or new rows of a delivered tender. Partitions are
    swapped one at a time at the end of the write, so the update is not atomic. Use ``MergedSnapshot``
    if readers must never see a partial update.
    """
    existing_df = read_partitioned(updates.sparkSession, path)
    with intermediates(updates.sparkSession) as persist_result:
        partition_stats = materialize(_summarize_partitions(existing_df, updates))
        deliveries = materialize(
            _with_partition_columns(get_latest_deliveries(updates, partition_stats))
        )
        change_summary = persist_result(
            _summarize_partition_changes(partition_stats, deliveries)
        )

        # Safe to collect: there is only one partition per country and year. Literal values enable partition pruning.
        partition_path = F.format_string("country=%s/year=%s", *FOLDER)
        new_row_counts = dict(
            change_summary.filter("rewritten")
            .select(partition_path, "rows_after")
            .collect()
        )
        affected_df = existing_df.filter(partition_path.isin(list(new_row_counts)))
        _write_folders(replace_tenders(affected_df, deliveries), path, "dynamic")
        # Dynamic partition overwrite skips partitions that receive no rows, so clear those explicitly.
        for partition in (
            partition
            for partition, row_count in new_row_counts.items()
            if not row_count
        ):
            deliveries.drop(*FOLDER).limit(0).write.mode("overwrite").parquet(
                f"{path}/{partition}"
            )
    return cast_decimals_to_double(change_summary.drop(*FOLDER))


def _summarize_partitions(existing_df: DataFrame, updates: DataFrame) -> DataFrame:
    """Aggregate ``rows`` and ``amount`` per partition, broken out by updated tender. This is the only full scan."""
    delivery_columns = (
        F.when(F.col("replaced"), F.col(name)).alias(name) for name in DELIVERY_KEY
    )
    grouped = with_replaced_flag(existing_df, updates).groupBy(
        *FOLDER, *COUNTRY_YEAR, *delivery_columns
    )
    return grouped.agg(F.count("*").alias("rows"), F.sum("final_price").alias("amount"))


def _summarize_partition_changes(
    partition_stats: DataFrame, deliveries: DataFrame
) -> DataFrame:
    is_replaced = F.col("replaced")
    is_added = F.col("added")
    existing_stats = (
        with_replaced_flag(partition_stats, deliveries)
        .drop(*DELIVERY_KEY)
        .withColumn("added", F.lit(False))
    )
    stats_columns = {
        "rows": F.lit(1),
        "amount": F.col("final_price"),
        "replaced": F.lit(False),
        "added": F.lit(True),
    }
    combined_stats = existing_stats.unionByName(
        deliveries.withColumns(stats_columns).select(existing_stats.columns)
    )
    return combined_stats.groupBy(*FOLDER, *COUNTRY_YEAR).agg(
        F.sum(F.when(is_added, 0).otherwise(F.col("rows"))).alias("rows_before"),
        F.sum(F.when(is_replaced, 0).otherwise(F.col("rows"))).alias("rows_after"),
        F.sum(F.when(~is_replaced, F.col("amount"))).alias("amount_after"),
        F.bool_or(is_replaced | is_added).alias("rewritten"),
    )


def _with_partition_columns(rows: DataFrame) -> DataFrame:
    """Add path-safe partition columns. Country values that are not short codes, including empty ones, are hashed."""
    code = F.col("tender_country")
    country = F.when(code.rlike(r"^\w{1,8}\z"), code).otherwise(
        F.concat(F.lit("other-"), F.md5(code))
    )
    partition_columns = {
        "country": country,
        "year": F.col("tender_year").cast("string"),
    }
    return rows.withColumns(
        {
            name: F.coalesce(value, F.lit("not-known"))
            for name, value in partition_columns.items()
        }
    )


def _write_folders(rows: DataFrame, path: str, overwrite_mode: str) -> None:
    """Write partitioned Parquet, rebalancing so small partitions get one file and large ones span several tasks."""
    writer = rows.hint("rebalance", *FOLDER).write.partitionBy(*FOLDER)
    writer.mode("overwrite").option("partitionOverwriteMode", overwrite_mode).parquet(
        path
    )
