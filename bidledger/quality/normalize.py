"""Deduplicate the flattened export and normalize it into entity tables."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidledger.concurrency import run_concurrently
from bidledger.operators.entities import BID_KEY, LOT_KEY, TENDER_KEY, aggregate_by_key
from bidledger.operators.joins import lookup_join, split_by_bloom_filter
from bidledger.operators.totals import filter_not_null
from bidledger.schema import columns_with_prefix
from bidledger.storage.workspace import stored

# Table name -> (column prefix, primary key). Each key extends its parent's, so there are no orphan rows.
HIERARCHY = {
    "tenders": ("tender_", TENDER_KEY),
    "buyers": ("buyer_", (*TENDER_KEY, "buyer_row_nr")),
    "lots": ("lot_", LOT_KEY),
    "bids": ("bid_", BID_KEY),
    "bidders": ("bidder_", (*BID_KEY, "bidder_row_nr")),
}


def drop_repeated_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns, recording the number of occurrences in ``copies``.

    A shuffled row takes about ten times its stored size, so hashes are counted first. Rows with a unique hash
    have no duplicates and can skip the shuffle. The rest are compared on all columns, so hash collisions never
    merge distinct rows. ``df`` is read three times and must be deterministic.
    """
    row_hash = F.xxhash64(*df.columns)
    candidates, unique_rows = split_by_bloom_filter(
        df, row_hash, df.groupBy(row_hash.alias("hash")).count().filter("count > 1")
    )
    deduplicated = candidates.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    return unique_rows.select("*", F.lit(1).cast("long").alias("copies")).union(
        deduplicated
    )


def split_hierarchy(df: DataFrame, output_path: str) -> dict[str, DataFrame]:
    """Write tenders, buyers, lots, bids and bidders under ``output_path``, each unique on its key.

    Rows with a null tender id are excluded from these tables and written unchanged to ``unidentified``. The
    ``source_rows`` table holds the number of source rows per tender.
    """
    child_keys = {
        name: key for name, (_, key) in HIERARCHY.items() if key != TENDER_KEY
    }
    tables = {
        "tenders": merge_tenders(df),
        **{
            name: aggregate_by_key(df, key, *_attribute_columns(name))
            for name, key in child_keys.items()
        },
        "source_rows": filter_not_null(df, *TENDER_KEY)
        .groupBy(*TENDER_KEY)
        .agg(F.count("*").alias("source_rows")),
        "unidentified": df.filter(F.col("tender_id").isNull()),
    }
    return run_concurrently(
        df.sparkSession,
        lambda name: stored(tables[name], f"{output_path}/{name}"),
        tables,
    )


def count_hierarchy_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each stored tender's row count in every child table, along with its ``source_rows`` count."""
    tagged = (
        tables[name].select("tender_id", F.lit(1).alias(name)) for name in HIERARCHY
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        tagged,
        tables["source_rows"],
    )
    return (
        combined.groupBy("tender_id")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in (*HIERARCHY, "source_rows")
            )
        )
        .filter(F.col("tenders") > 0)
        .drop("tenders")
    )


def get_tender_variants(df: DataFrame) -> DataFrame:
    """Return each tender's distinct attribute combinations as ``variant`` structs, without sorting."""
    variant = F.struct(*_attribute_columns("tenders")).alias("variant")
    return filter_not_null(df, *TENDER_KEY).select(*TENDER_KEY, variant).distinct()


def merge_tenders(df: DataFrame) -> DataFrame:
    """Return one row per tender. ``max`` on strings needs a sort, so it is applied only to tenders with conflicts."""
    variants = get_tender_variants(df)
    with_counts = lookup_join(
        variants, variants.groupBy(*TENDER_KEY).count(), TENDER_KEY
    )
    consistent, conflicting = (
        with_counts.filter(condition).select(*TENDER_KEY, "variant.*")
        for condition in ("count = 1", "count > 1")
    )
    return consistent.union(
        aggregate_by_key(conflicting, TENDER_KEY, *_attribute_columns("tenders"))
    )


def _attribute_columns(table: str) -> list[str]:
    prefix, key = HIERARCHY[table]
    return [column for column in columns_with_prefix(prefix) if column not in key]
