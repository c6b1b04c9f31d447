"""Low-cost approximations with known error bounds: sketch-based aggregates and an audit sample."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidledger.operators.curation import curate
from bidledger.operators.entities import COUNTRY_YEAR, aggregate_by_tender
from bidledger.operators.joins import lookup_join
from bidledger.operators.totals import filter_not_null
from bidledger.storage.workspace import materialize

PARTICIPANTS = {
    "tenders": "tender_id",
    "buyers": "buyer_name",
    "bidders": "bidder_name",
}
SKETCH_MERGE_GROUPS = 64


def build_participant_sketches(df: DataFrame, precision: int = 15) -> DataFrame:
    """Build storable HyperLogLog sketches of tenders, buyers and bidders per country and year.

    At the default precision a sketch takes at most 32 KB and has a standard error of 0.6%.
    """
    # Hash the values first: sketches ignore empty strings, which count as valid names here.
    sketch_exprs = [
        F.hll_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), precision
        ).alias(name)
        for name, column in PARTICIPANTS.items()
    ]
    return (
        filter_not_null(curate(df), *COUNTRY_YEAR)
        .groupBy(*COUNTRY_YEAR)
        .agg(*sketch_exprs)
    )


def estimate_participants(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per country and year, plus a per-country rollup with a null year.

    Filter ``sketches`` first to roll up any subset of years without rescanning the source data.
    """
    estimate_exprs = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in PARTICIPANTS
    ]
    return sketches.groupingSets([COUNTRY_YEAR, ["tender_country"]], *COUNTRY_YEAR).agg(
        *estimate_exprs
    )


def estimate_price_quantiles(df: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate p50, p90 and p99 tender prices per country, within a relative rank error of ``1 / accuracy``."""
    priced_tenders = filter_not_null(
        aggregate_by_tender(curate(df), "tender_country", "final_price"), "final_price"
    )
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    price_quantiles = F.percentile_approx(
        F.col("final_price").cast("double"), list(percentiles.values()), accuracy
    )
    return priced_tenders.groupBy("tender_country").agg(
        F.count("*").alias("tenders"),
        *(price_quantiles[index].alias(name) for index, name in enumerate(percentiles)),
    )


def find_frequent_bidders(df: DataFrame, support: float = 0.002) -> DataFrame:
    """Return every bidder name with a frequency of at least ``support``, and none below ``support / 2``.

    Frequency is the fraction of rows with a non-null name. Each task builds a frequent-items sketch, and
    only sketches are shuffled and merged, in two stages. With ``16 / support`` counters the frequency error
    is under ``support / 4``, so a threshold of ``0.75 * support`` satisfies both bounds.
    """
    num_counters = int(16 / support)
    max_candidates = int(2 / support)
    merged_sketch = (
        filter_not_null(df, "bidder_name")
        .select(
            "bidder_name",
            (F.spark_partition_id() % SKETCH_MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(bidder_name, {num_counters})").alias(
                "sketch"
            ),
            F.count("*").alias("row_count"),
        )
        # Group by a constant: a global aggregate runs even on empty input, and combining zero sketches fails.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("row_count").alias("total_rows"),
        )
    )
    top_bidders = F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_candidates})"))
    return merged_sketch.select(
        top_bidders.alias("bidder_name", "estimated_rows"), "total_rows"
    ).filter(F.col("estimated_rows") >= 0.75 * support * F.col("total_rows"))


def draw_audit_sample(df: DataFrame, inverse_fraction: int = 20) -> DataFrame:
    """Draw a reproducible sample, stratified by country and year, of the tender IDs with the lowest SHA-256.

    Hashes are uniform, so their first three hex digits split a stratum of any size into 4,096 even buckets.
    Cumulative counts give each bucket's rank offset, so tenders only need ranking within their bucket.
    """
    bucket_keys = [*COUNTRY_YEAR, "digest_range"]
    tenders = materialize(
        aggregate_by_tender(curate(df), *COUNTRY_YEAR, "final_price").withColumn(
            "digest_range", F.substring(F.sha2("tender_id", 256), 1, 3)
        )
    )
    stratum_window = Window.partitionBy(*COUNTRY_YEAR)
    stratum_size = F.sum("count").over(stratum_window)
    rank_offset = F.sum("count").over(stratum_window.orderBy("digest_range")) - F.col(
        "count"
    )
    sampled_buckets = (
        tenders.groupBy(*bucket_keys)
        .count()
        .withColumns(
            {
                "size": stratum_size,
                "quota": F.ceil(stratum_size / inverse_fraction),
                "preceding": rank_offset,
            }
        )
        .filter(F.col("preceding") < F.col("quota"))
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(F.sha2("tender_id", 256))
    return (
        lookup_join(tenders, sampled_buckets, bucket_keys)
        .withColumn("place", F.col("preceding") + F.row_number().over(bucket_window))
        .filter(F.col("place") <= F.col("quota"))
        .select(
            "tender_id",
            *COUNTRY_YEAR,
            F.col("final_price").cast("double").alias("final_price"),
            (F.col("size") / F.col("quota")).alias("weight"),
        )
    )
