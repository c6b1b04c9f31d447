"""Buyer segmentation based on the distribution of purchases across markets."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidledger.functions.fields import market
from bidledger.operators.totals import filter_not_null, most_frequent
from bidledger.storage.workspace import materialize_measuring

NUM_MARKETS = 100


def build_buyer_profiles(rows: DataFrame) -> DataFrame:
    """Return each buyer's ``purchases``, ``main_market`` and a ``features`` vector of purchase shares by market."""
    purchases = rows.select("buyer_id", "tender_id", market().alias("market"))
    # Market codes have two digits, so at most 100 counts are collected per buyer.
    counts = F.map_from_entries(
        F.collect_list(F.struct(F.col("market").cast("int"), "count"))
    )
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(NUM_MARKETS - 1)),
        lambda code: F.zeroifnull(F.try_element_at("counts", code))
        / F.col("purchases"),
    )
    return (
        filter_not_null(purchases, *purchases.columns)
        .distinct()
        .groupBy("buyer_id", "market")
        .count()
        .groupBy("buyer_id")
        .agg(
            F.sum("count").alias("purchases"),
            most_frequent("market"),
            counts.alias("counts"),
        )
        .select(
            "buyer_id", "purchases", "market", array_to_vector(shares).alias("features")
        )
        .withColumnRenamed("market", "main_market")
    )


def segment_buyers(
    rows: DataFrame, num_segments: int = 8, num_runs: int = 3
) -> DataFrame:
    """Assign each buyer a ``segment`` by k-means on its profile, using the best of ``num_runs`` seeded runs."""
    profiles, metrics = materialize_measuring(
        build_buyer_profiles(rows), buyers=F.count("*")
    )
    if not metrics["buyers"]:
        return profiles.drop("features").withColumn("segment", F.lit(0))

    # Only the row solver handles having fewer distinct profiles than segments.
    kmeans = KMeans(
        k=num_segments, predictionCol="segment", maxIter=100, tol=0.005, solver="row"
    )
    models = [kmeans.setSeed(seed).fit(profiles) for seed in range(num_runs)]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(profiles)
        .drop("features")
    )
