"""Anomaly scoring to rank tenders for audit by how much they differ from their peers.

This is a histogram-based outlier score (Goldstein and Dengel, 2012). Each feature of a tender is bucketed, and
the model is the frequency of each bucket within the tender's peer group. A feature's score is the natural log
of the most frequent bucket's count divided by its own bucket's count. A tender's score is the sum over features.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidledger.functions.fields import (
    FIRST_CALL,
    advertisement_days,
    decision_days,
    market,
)
from bidledger.functions.money import final_price, to_money, ratio
from bidledger.models.features import cross_features, log_bucket
from bidledger.operators.entities import aggregate_by_tender
from bidledger.operators.joins import sized_join
from bidledger.operators.ordering import add_global_rank
from bidledger.operators.totals import filter_not_null, descending_order
from bidledger.storage.workspace import materialize

_BUCKET_KEY = ("aspect", "peers", "band")


def score_anomalies(rows: DataFrame) -> DataFrame:
    """Return each tender's ``score``, its rank (``place``, most anomalous first) and its top contributing feature.

    Missing values do not contribute to the score, so incomplete records do not outrank real outliers.
    """
    tenders = aggregate_by_tender(
        rows,
        "tender_country",
        "tender_maincpv",
        "tender_proceduretype",
        "tender_biddeadline",
        "tender_awarddecisiondate",
        "lot_bidscount",
        FIRST_CALL,
        price=final_price(),
        estimate=to_money("tender_estimatedprice_eur"),
    )
    feature_structs = [
        F.struct(
            F.lit(name).alias("aspect"),
            peer_group.alias("peers"),
            bucket.cast("string").alias("band"),
        )
        for name, (bucket, peer_group) in _anomaly_features().items()
    ]
    tender_features = materialize(tenders).select(
        "tender_id", F.inline(F.array(*feature_structs))
    )

    max_count = F.max("count").over(Window.partitionBy("aspect", "peers"))
    bucket_counts = (
        filter_not_null(tender_features, "band").groupBy(*_BUCKET_KEY).count()
    )
    bucket_scores = bucket_counts.select(
        *_BUCKET_KEY, F.log(max_count / F.col("count")).alias("rarity")
    )

    # Sum the scores as decimals so that ranks do not depend on floating-point summation order.
    top_feature = F.max(F.when(F.col("rarity") > 0, F.struct("rarity", "aspect")))[
        "aspect"
    ]
    score = F.zeroifnull(F.sum(F.col("rarity").cast("decimal(8,6)"))).cast("double")
    scores = (
        sized_join(tender_features, bucket_scores, _BUCKET_KEY, "left")
        .groupBy("tender_id")
        .agg(
            score.alias("score"),
            top_feature.alias("main_reason"),
            F.count("rarity").alias("known_aspects"),
        )
    )
    return add_global_rank(scores, descending_order("score", ["tender_id"]))


def _anomaly_features() -> dict[str, tuple[Column, Column]]:
    """Map each feature name to its bucket and peer group expressions."""
    price = F.col("price")
    procedure = F.col("tender_proceduretype")
    return {
        "price": (_bucketize(price, 4.0), cross_features(market())),
        "price_against_estimate": (
            _bucketize(ratio(price, F.col("estimate")), 1.5),
            cross_features(market()),
        ),
        "advertisement_period": (
            _bucketize(advertisement_days(), 2.0),
            cross_features(procedure),
        ),
        "decision_period": (
            _bucketize(decision_days(), 2.0),
            cross_features(procedure),
        ),
        "bids": (_bucketize(F.col("lot_bidscount"), 2.0), cross_features(procedure)),
        "procedure": (procedure, cross_features(F.col("tender_country"))),
    }


def _bucketize(value: Column, base: float) -> Column:
    """Assign a logarithmic bucket, with separate buckets for zero and for negative values."""
    magnitude = log_bucket(value, base).cast("string")
    return F.when(value < 0, "negative").when(value == 0, "zero").otherwise(magnitude)
