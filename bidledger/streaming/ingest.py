"""Streaming ingestion into tables with exactly-once semantics."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidledger.operators.curation import curate
from bidledger.operators.joins import split_by_bloom_filter
from bidledger.schema import AMOUNT, RAW_COLUMNS, ROW_POSITION, UPDATE_SCHEMA
from bidledger.storage import folders
from bidledger.storage.workspace import intermediates, materialize
from bidledger.streaming.feeds import start
from bidledger.updates.deliveries import curate_with_timestamps
from bidledger.updates.merged_snapshot import MergedSnapshot

COMPACTION_THRESHOLD = 0.25
MAX_LAYERS = 50
_DEDUPLICATED_SCHEMA = f"{UPDATE_SCHEMA}, fingerprint binary, batch_id bigint"


def append_curated(
    records: DataFrame, table_path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Curate a stream of raw records and append them to the Parquet table at ``table_path``.

    The file sink records each committed batch in its metadata log, so readers see only committed files.
    """
    return start(
        curate(records).writeStream.format("parquet").option("path", table_path),
        checkpoint,
        every,
    )


def merge_updates(
    updates: DataFrame,
    snapshot: MergedSnapshot,
    every: str | None = None,
    compact_at: float = COMPACTION_THRESHOLD,
    most_layers: int = MAX_LAYERS,
) -> StreamingQuery:
    """Upsert a stream of update rows into ``snapshot``. An older export never overwrites a newer one.

    Full compaction runs only when the pending delta layers reach ``compact_at`` times the base size, which bounds
    write amplification. Below that threshold, the layers are combined whenever their count reaches ``most_layers``.
    The checkpoint is stored inside the snapshot because the snapshot detects replays by batch id.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot.merge_batch(batch_df, batch_id)
        if snapshot.pending_share() >= compact_at:
            snapshot.compact()
        elif snapshot.pending_batches() >= most_layers:
            snapshot.join_layers()

    writer = curate_with_timestamps(updates).writeStream.foreachBatch(merge_batch)
    return start(writer, f"{snapshot.root}/checkpoint", every)


def append_deduplicated(
    updates: DataFrame, table_path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append exported rows to ``table_path``, dropping duplicates no matter how late they arrive.

    Duplicates can arrive at any time, so a state store would grow without bound. Instead, each row is
    written with its fingerprint, and each batch is checked against the stored fingerprints of only the
    exports it references. A replayed batch overwrites its own partition.
    """
    folders.make_folder(updates.sparkSession, table_path)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = read_deduplicated(batch_df.sparkSession, table_path).filter(
            F.col("batch_id") < batch_id
        )
        with intermediates(batch_df.sparkSession):
            _deduplicate_batch(batch_df, existing_df).write.mode("overwrite").parquet(
                f"{table_path}/batch_id={batch_id}"
            )

    return start(updates.writeStream.foreachBatch(append_batch), checkpoint, every)


def read_deduplicated(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the rows written by ``append_deduplicated``, including ``fingerprint`` and ``batch_id``."""
    return spark.read.schema(_DEDUPLICATED_SCHEMA).parquet(table_path)


def _deduplicate_batch(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``batch_df`` that are not in ``existing_df``.

    Duplicates share an export timestamp and row position, so hashes of that key are counted first. Rows with a
    unique key are new and skip the shuffle. Only candidate duplicates are shuffled and compared by fingerprint.
    """
    key_hash = F.xxhash64("exported_at", *ROW_POSITION)
    # Spark does not prune columns in a micro-batch, so materialize these two once.
    batch_keys = materialize(batch_df.select("exported_at", key_hash.alias("hash")))
    existing_df = existing_df.filter(export_date_filter(batch_keys))
    hashes = batch_keys.select("hash", F.lit(True).alias("arrived")).union(
        existing_df.select(key_hash, F.lit(False))
    )
    duplicate_hashes = hashes.groupBy("hash").agg(
        (F.bool_or("arrived") & (F.count("*") > 1)).alias("contested")
    )
    duplicate_hashes = materialize(duplicate_hashes.filter("contested").select("hash"))

    candidates_df, unique_df = split_by_bloom_filter(
        batch_df, key_hash, duplicate_hashes
    )
    existing_candidates_df, _ = split_by_bloom_filter(
        existing_df, key_hash, duplicate_hashes
    )
    deduplicated_df = _deduplicate_by_fingerprint(
        candidates_df, existing_candidates_df.select("fingerprint")
    )
    return unique_df.withColumn("fingerprint", _fingerprint()).union(deduplicated_df)


def _deduplicate_by_fingerprint(
    df: DataFrame, seen_fingerprints: DataFrame
) -> DataFrame:
    """Keep the earliest-landed row per unseen fingerprint. Duplicates combine map-side before the single shuffle."""
    # Spark would push an anti join below the aggregate and compute every fingerprint twice.
    return (
        df.select(_fingerprint().alias("fingerprint"), F.struct("*").alias("row"))
        .groupBy("fingerprint")
        .agg(F.min_by("row", "row.landed_at").alias("row"))
        .join(seen_fingerprints.withColumn("seen", F.lit(True)), "fingerprint", "left")
        .filter(F.col("seen").isNull())
        .select("row.*", "fingerprint")
    )


def export_date_filter(batch_df: DataFrame) -> Column:
    """Build a predicate matching the export dates in ``batch_df``. Per-month ranges enable Parquet data skipping."""
    exported_at = F.col("exported_at")
    dates_df = batch_df.select(F.to_date(exported_at).alias("day")).distinct()
    dates_by_month = (
        dates_df.groupBy(F.trunc("day", "month"))
        .agg(F.sort_array(F.collect_list("day")))
        .collect()
    )
    predicates = (
        exported_at.between(f"{dates[0]} 00:00:00", f"{dates[-1]} 23:59:59.999999")
        & F.to_date(exported_at).isin(dates)
        for _, dates in dates_by_month
        if dates
    )
    return reduce(or_, predicates, F.lit(False))


def _fingerprint() -> Column:
    """Return the SHA-256 digest of ``exported_at`` and the raw columns. Adding zero normalizes -0.0 to 0.0."""
    column_exprs = (
        f"{c.name} + 0D" if c.type == AMOUNT else c.name for c in RAW_COLUMNS
    )
    string_casts = ", ".join(
        f"string({expr})" for expr in ("exported_at", *column_exprs)
    )
    return F.expr(f"unhex(sha2(to_json(array({string_casts})), 256))")
