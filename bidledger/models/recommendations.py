"""Recommendations of suppliers that a buyer has not used yet but could invite.

Past awards are grouped into *fields*: one per country and market, plus a country-wide fallback for buyers in
sparse markets. Two shares are computed per field: the field's share of each buyer's awards, and each supplier's
share of the field's awards. Their product is the probability that the buyer's next award goes to that supplier
in that field. A supplier's score is the maximum over its fields, and that field explains the recommendation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidledger.functions.fields import market
from bidledger.operators.entities import filter_winning_bids
from bidledger.operators.joins import TILE_ROWS, repartition_for_fanout, lookup_join
from bidledger.operators.ordering import add_global_rank
from bidledger.operators.totals import descending_order, top_n_per_group
from bidledger.storage.workspace import materialize

FIELD = ("tender_country", "market")
ANY_MARKET = "any"


def recommend_suppliers(rows: DataFrame, n: int = 10) -> DataFrame:
    """Return each buyer's top ``n`` new suppliers, with their rank (``place``), ``score`` and best-scoring field.

    Avoids a cross join of buyers and suppliers. All buyers share the same supplier ranking within a field, so
    a buyer that already uses ``k`` of the field's suppliers has its top ``n`` new ones in the first ``n + k``
    ranks. Looking up only those ranks gives the same result as scoring every pair.
    """
    key = ("buyer_id", "bidder_id", "tender_id")
    exploded_markets = F.explode(F.array_compact(F.array("market", F.lit(ANY_MARKET))))
    wins = materialize(
        filter_winning_bids(rows, *key)
        .select(*key, "tender_country", market().alias("market"))
        .distinct()
        .withColumn("market", exploded_markets)
        .groupBy("buyer_id", "bidder_id", *FIELD)
        .agg(F.count("*").alias("wins"))
    )
    existing_pairs = wins.select("buyer_id", "bidder_id").distinct()

    suppliers = wins.groupBy(*FIELD, "bidder_id").agg(
        F.sum("wins").alias("supplier_wins")
    )
    suppliers = add_global_rank(
        suppliers, [*FIELD, *descending_order("supplier_wins", ["bidder_id"])]
    )
    suppliers = materialize(suppliers.withColumnRenamed("place", "slot"))
    candidates = lookup_join(
        compute_candidate_ranks(wins, suppliers, n), suppliers.drop(*FIELD), ["slot"]
    )

    score = F.col("affinity") * F.col("supplier_wins") / F.col("field_wins")
    best_scores = (
        candidates.join(existing_pairs, ["buyer_id", "bidder_id"], "left_anti")
        .groupBy("buyer_id", "bidder_id")
        .agg(F.max(F.struct(score.alias("score"), *FIELD)).alias("best"))
        .select("buyer_id", "bidder_id", "best.*")
    )
    top_suppliers = top_n_per_group(
        best_scores, ["buyer_id"], descending_order("score", ["bidder_id"]), n
    )
    return top_suppliers.select("buyer_id", "place", "bidder_id", "score", *FIELD)


def compute_candidate_ranks(wins: DataFrame, suppliers: DataFrame, n: int) -> DataFrame:
    """Return one row per buyer, field and candidate supplier rank (``slot``), with the buyer's field ``affinity``."""
    field_stats = suppliers.groupBy(*FIELD).agg(
        F.min("slot").alias("first_slot"),
        F.count("*").alias("field_suppliers"),
        F.sum("supplier_wins").alias("field_wins"),
    )
    buyer_totals = wins.groupBy("buyer_id").agg(F.sum("wins").alias("buyer_wins"))
    buyer_fields = wins.groupBy("buyer_id", *FIELD).agg(F.sum("wins").alias("wins"))
    buyer_fields = lookup_join(
        buyer_fields, _count_existing_suppliers(wins, suppliers), ["buyer_id", *FIELD]
    )
    num_candidates = F.least(F.col("used_suppliers") + n, F.col("field_suppliers"))
    rank_ranges = lookup_join(
        lookup_join(buyer_fields, buyer_totals, ["buyer_id"]), field_stats, FIELD
    ).select(
        "buyer_id",
        *FIELD,
        "field_wins",
        (F.col("wins") / F.col("buyer_wins")).alias("affinity"),
        (F.col("first_slot") + num_candidates - 1).alias("last"),
        "first_slot",
    )
    # A buyer with many suppliers has a large rank range, so tile it to spread the explode across tasks.
    tiles = rank_ranges.withColumn(
        "first_slot", F.explode(F.sequence("first_slot", "last", F.lit(TILE_ROWS)))
    )
    ranks = F.sequence(
        "first_slot", F.least("last", F.col("first_slot") + TILE_ROWS - 1)
    )
    return (
        repartition_for_fanout(tiles, "buyer_id", "first_slot")
        .withColumn("slot", F.explode(ranks))
        .drop("first_slot", "last")
    )


def _count_existing_suppliers(wins: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Count each buyer's existing suppliers ranked in each field of the countries where it buys."""
    countries = wins.groupBy("buyer_id").agg(
        F.collect_set(F.struct("tender_country")).alias("countries")
    )
    markets = suppliers.groupBy("bidder_id", "tender_country").agg(
        F.collect_list("market").alias("markets")
    )
    pairs = lookup_join(
        wins.select("buyer_id", "bidder_id").distinct(), countries, ["buyer_id"]
    )
    pairs = pairs.select("buyer_id", "bidder_id", F.inline("countries"))
    pair_fields = lookup_join(
        pairs, markets, ["bidder_id", "tender_country"]
    ).withColumn("market", F.explode("markets"))
    return pair_fields.groupBy("buyer_id", *FIELD).agg(
        F.count("*").alias("used_suppliers")
    )
