"""Exact deduplication: group by a 128-bit content hash, then verify byte for byte. Uses no Python UDFs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidledger.llm.rows import or_empty, row_key, spread, replicate_documents
from bidledger.operators.joins import SizedTable, sized_join
from bidledger.storage.workspace import intermediates, materialize


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips single spaces for performance."""
    return F.regexp_replace(
        or_empty(text), r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " "
    )


def mark_exact_duplicates(
    docs_df: DataFrame, doc_id: str = "doc_id", text: str = "text", hash_bytes: int = 16
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and the row ``key`` for each input row.

    Texts are duplicates if they match after ``normalize_whitespace``. ``digest`` is the SHA-256 of the normalized
    text, and rows are grouped by its first ``hash_bytes`` bytes. Only texts in multi-row groups are re-read for
    byte comparison; groups with a hash collision are split by content.

    Null text is treated as empty, and all empty texts form one group. Exactly one row per group is ``kept``,
    even with duplicate rows or ids: one with the smallest id, nulls last. Texts are compared in full regardless
    of length. Other columns are ignored, and empty input produces empty output.
    """
    content_hash = F.substring("digest", 1, hash_bytes)
    texts_df = docs_df.select(
        row_key(doc_id, text).alias("key"), F.col(text).alias("text")
    )

    def add_content_hash(df: DataFrame) -> DataFrame:
        df = df.select(
            "key", normalize_whitespace(F.col("text")).cast("binary").alias("bytes")
        )
        return df.withColumn("digest", F.unhex(F.sha2("bytes", 256))).withColumn(
            "hash", content_hash
        )

    with intermediates(docs_df.sparkSession) as keep:
        marked_df = materialize(
            _mark_canonical_rows(
                add_content_hash(spread(texts_df)).drop("bytes"), ["hash"]
            )
        )
        candidate_keys_df = (
            marked_df.filter(F.col("group_size") > 1).select("key").distinct()
        )
        candidates_df = add_content_hash(
            sized_join(texts_df, candidate_keys_df, ["key"], "left_semi")
        )
        distinct_counts_df = (
            candidates_df.select("hash", "bytes").distinct().groupBy("hash").count()
        )
        collisions = SizedTable(
            distinct_counts_df.filter(F.col("count") > 1).select("hash")
        )
        if collisions.measured["rows"]:
            resolved_df = _mark_canonical_rows(
                collisions.join(candidates_df, ["hash"], "left_semi"), ["hash", "bytes"]
            )
            marked_df = collisions.join(marked_df, ["hash"], "left_anti").unionByName(
                resolved_df
            )
        return keep(
            marked_df.select(
                F.col("key.id").alias("doc_id"),
                "keep_id",
                "group_size",
                "kept",
                "digest",
                "key",
            )
        )


def drop_exact_duplicates(
    docs_df: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Deduplicate ``docs_df``, returning the rows that ``mark_exact_duplicates`` flags as ``kept``, unchanged."""
    marked_df = mark_exact_duplicates(docs_df, doc_id, text)
    copy_counts_df = marked_df.select(
        "key", F.lit(1).alias("rows"), F.col("kept").cast("int").alias("copies")
    )
    return replicate_documents(docs_df, row_key(doc_id, text), copy_counts_df)


def _mark_canonical_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mark one canonical row per ``keys`` group. Uses an aggregation so that it scales to large groups."""
    df = materialize(df.withColumn("row", F.monotonically_increasing_id()))
    sort_key = F.struct(
        F.col("key.id").isNull().alias("unnamed"), F.col("key.id").alias("id"), "row"
    )
    groups_df = df.groupBy(*keys).agg(
        F.min(sort_key).alias("first"), F.count("*").alias("size")
    )
    canonical = F.coalesce("first", sort_key)
    return sized_join(df, groups_df.filter(F.col("size") > 1), keys, "left").select(
        "key",
        "hash",
        "digest",
        canonical["id"].alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (canonical["row"] == F.col("row")).alias("kept"),
    )
