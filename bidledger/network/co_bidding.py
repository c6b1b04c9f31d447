"""Co-bidding analysis of firms that bid on the same lots, as competitors or in a consortium."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidledger.functions.fields import is_winning
from bidledger.operators.communities import find_communities
from bidledger.operators.entities import LOT_KEY, aggregate_by_key
from bidledger.operators.graph import degrees, k_core
from bidledger.operators.joins import (
    TILE_ROWS,
    explode_salt_buckets,
    lookup_join,
    num_salt_buckets,
    tiled_join,
)
from bidledger.operators.ordering import add_global_rank
from bidledger.operators.totals import filter_not_null
from bidledger.storage.workspace import (
    intermediates,
    materialize,
    materialize_measuring,
)

LARGE_LOT_THRESHOLD = 64
SKEWED_LOT_ROWS = 100_000
_PAIR_KEY = ("bidder_a", "bidder_b")
_COUNT_COLUMNS = ("shared_tenders", "shared_lots", "a_wins", "b_wins")


def build_lot_entries(
    rows: DataFrame, skew_threshold: int = SKEWED_LOT_ROWS
) -> DataFrame:
    """Return one row per bidder on each multi-bidder lot, with ``won``, ``lot_size`` and a surrogate ``lot`` id.

    The ids are nondeterministic, so materialize the result. Each lot is counted and assigned its id by one task,
    in a single shuffle. Skewed lots with over ``skew_threshold`` rows stay distributed and get negative ids.
    """
    key = [*LOT_KEY, "bidder_id"]
    lot_window = Window.partitionBy(*LOT_KEY)
    bids = filter_not_null(rows, *key).select(*key, is_winning().alias("won"))
    skewed_lots = bids.groupBy(*LOT_KEY).count().filter(F.col("count") > skew_threshold)
    skewed_lots = materialize(
        skewed_lots.select(
            *LOT_KEY, (-1 - F.monotonically_increasing_id()).alias("lot")
        )
    )
    skewed_entries = _with_lot_size(
        aggregate_by_key(bids.join(skewed_lots, list(LOT_KEY)), [*key, "lot"], "won")
    )
    regular_entries = (
        aggregate_by_key(
            bids.join(skewed_lots, list(LOT_KEY), "left_anti").repartition(*LOT_KEY),
            key,
            "won",
        )
        .withColumn("lot", F.monotonically_increasing_id())
        .withColumns(
            {
                "lot": F.min("lot").over(lot_window),
                "lot_size": F.count("*").over(lot_window),
            }
        )
    )
    return regular_entries.filter(F.col("lot_size") > 1).unionByName(skewed_entries)


def _with_lot_size(entries: DataFrame) -> DataFrame:
    # Counting a column keeps both sides of the join on the same columns, so they share one scan and shuffle.
    lot_sizes = entries.groupBy(*LOT_KEY).agg(F.count("won").alias("lot_size"))
    return lookup_join(entries, lot_sizes.filter(F.col("lot_size") > 1), LOT_KEY)


def co_bidding_pairs(
    rows: DataFrame, large_lot_threshold: int = LARGE_LOT_THRESHOLD
) -> DataFrame:
    """Return every pair of bidders that shares lots in two or more tenders, with each one's wins on those lots.

    Self-joining a large lot takes quadratic work for pairs that mostly never co-occur again. To avoid this,
    tenders with a lot of over ``large_lot_threshold`` bidders are ordered by size, and each bidder's last such
    tender is skipped in the self-join. Of the tenders that two bidders share, only the last can be skipped for
    either. Every pair that co-occurs twice is therefore still a candidate, and the skipped co-bids are then
    looked up for the candidate pairs only. The result is exact for lots of any size.
    """
    return _find_bidder_pairs(rows, large_lot_threshold, counted=True)


def _find_bidder_pairs(
    rows: DataFrame, large_lot_threshold: int, counted: bool
) -> DataFrame:
    """Find repeat co-bidding pairs. If ``counted`` is false, only count enough to confirm two shared tenders."""
    output_cols = (
        [*_PAIR_KEY, *_COUNT_COLUMNS] if counted else [*_PAIR_KEY, "shared_tenders"]
    )
    is_repeat = F.col("shared_tenders") > 1
    entries, metrics = materialize_measuring(
        _get_repeat_bidder_entries(rows), largest=F.max("lot_size")
    )
    if (metrics["largest"] or 0) <= large_lot_threshold:
        return (
            _count_co_bids(_generate_co_bids(entries))
            .filter(is_repeat)
            .select(output_cols)
        )

    skipped_tenders = materialize(_get_last_large_tenders(entries, large_lot_threshold))
    skipped_ids = skipped_tenders.select(
        "bidder_id", F.col("last.tender_id").alias("skipped")
    )
    pruned_df = lookup_join(entries, skipped_ids, ["bidder_id"], "left").filter(
        "skipped IS DISTINCT FROM tender_id"
    )
    pruned_df = pruned_df.withColumn("sat_out", F.col("skipped").isNotNull()).drop(
        "skipped", "lot_size"
    )
    # A co-bid can be missing only if both bidders have a skipped tender.
    needs_lookup = (
        F.col("a_sat_out") & F.col("b_sat_out") & (F.lit(counted) | ~is_repeat)
    )
    pairs = _count_co_bids(
        _generate_co_bids(_with_lot_size(pruned_df)), "a_sat_out", "b_sat_out"
    )
    pairs = materialize(
        pairs.filter(is_repeat | needs_lookup).select(
            *output_cols, needs_lookup.alias("unsure")
        )
    )
    recovered_counts = _count_co_bids(
        _recover_skipped_co_bids(pairs.filter("unsure"), skipped_tenders, entries)
    )
    counts_by_pair = (
        pairs.select(output_cols)
        .union(recovered_counts.select(output_cols))
        .groupBy(*_PAIR_KEY)
    )
    return counts_by_pair.agg(
        *(F.sum(name).alias(name) for name in output_cols[2:])
    ).filter(is_repeat)


def _get_repeat_bidder_entries(rows: DataFrame) -> DataFrame:
    """Return lot entries, excluding bidders that appear in only one tender and so cannot be in a repeat pair."""
    entries = materialize(
        aggregate_by_key(rows, [*LOT_KEY, "bidder_id"], won=is_winning())
    )
    tender_counts = (
        entries.select("bidder_id", "tender_id").distinct().groupBy("bidder_id").count()
    )
    return _with_lot_size(
        lookup_join(
            entries, tender_counts.filter("count > 1").drop("count"), ["bidder_id"]
        )
    )


def _generate_co_bids(entries: DataFrame) -> DataFrame:
    """Self-join the entries to produce one row per lot and bidder pair."""
    left, right = (
        entries.withColumnsRenamed(
            {
                "bidder_id": f"bidder_{side}",
                "won": f"{side}_won",
                "sat_out": f"{side}_sat_out",
            }
        )
        for side in ("a", "b")
    )
    return tiled_join(left, right, LOT_KEY, "lot_size").filter("bidder_a < bidder_b")


def _count_co_bids(co_bids: DataFrame, *extra_keys: str) -> DataFrame:
    counts = (
        F.count_distinct("tender_id"),
        F.count("*"),
        F.count_if("a_won"),
        F.count_if("b_won"),
    )
    return co_bids.groupBy(*_PAIR_KEY, *extra_keys).agg(
        *(count.alias(name) for name, count in zip(_COUNT_COLUMNS, counts))
    )


def _get_last_large_tenders(entries: DataFrame, large_lot_threshold: int) -> DataFrame:
    """Return each bidder's ``last`` large tender in size order, if any, with its size and the bidder's lot count."""
    large_lots = entries.filter(F.col("lot_size") > large_lot_threshold)
    large_tenders = large_lots.groupBy("tender_id").agg(F.max("lot_size").alias("size"))
    return (
        lookup_join(entries, large_tenders, ["tender_id"])
        .groupBy("bidder_id", "tender_id", "size")
        .agg(F.count("*").alias("lots"))
        .groupBy("bidder_id")
        .agg(F.max(F.struct("size", "tender_id", "lots", "bidder_id")).alias("last"))
    )


def _recover_skipped_co_bids(
    pairs: DataFrame, skipped_tenders: DataFrame, entries: DataFrame
) -> DataFrame:
    """Recover the co-bids of ``pairs`` that were missed because the tender was skipped for either bidder.

    Of a pair's two skipped tenders, only the one that sorts first can be shared. Its bidder's lots in that tender
    are looked up and checked for the other bidder. If both skipped the same tender, the bidder with fewer lots is
    used. A bidder's partners are salted and its lots are tiled, so that no task gets their full cross product.
    """
    pairs = pairs.select("bidder_a", "bidder_b")
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs,
            skipped_tenders.toDF(f"bidder_{side}", f"last_{side}"),
            [f"bidder_{side}"],
        )
    first_skipped = F.least("last_a", "last_b")
    probes = pairs.select(
        *_PAIR_KEY,
        *(
            first_skipped[name].alias(name)
            for name in ("tender_id", "bidder_id", "lots")
        ),
    )
    is_side_a = F.col("bidder_id") == F.col("bidder_a")
    probes = materialize(
        probes.withColumn(
            "other", F.when(is_side_a, F.col("bidder_b")).otherwise(F.col("bidder_a"))
        )
    )

    partner_lots = join_partner_lots(probes, entries.drop("lot_size"))
    other_entries = entries.selectExpr(
        *LOT_KEY, "bidder_id AS other", "won AS other_won"
    )
    outcomes = {
        "a_won": F.when(is_side_a, F.col("won")).otherwise(F.col("other_won")),
        "b_won": F.when(is_side_a, F.col("other_won")).otherwise(F.col("won")),
    }
    return lookup_join(partner_lots, other_entries, [*LOT_KEY, "other"]).withColumns(
        outcomes
    )


def join_partner_lots(probes: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each partner (``other``) of a bidder in a tender to each of that bidder's lots in the tender."""
    key = ["tender_id", "bidder_id"]
    salt_counts = probes.groupBy(*key, "lots").agg(
        num_salt_buckets(F.count("*"), TILE_ROWS).alias("bands")
    )
    partners = lookup_join(probes.drop("lots"), salt_counts, key).withColumn(
        "band", F.pmod(F.hash("other"), "bands")
    )
    lots = (
        lookup_join(entries, salt_counts, key)
        .withColumn("band", explode_salt_buckets(F.col("bands")))
        .drop("bands")
    )
    return tiled_join(partners, lots, [*key, "band"], "lots").drop(
        "band", "bands", "lots"
    )


def find_co_bidding_core(
    rows: DataFrame, k: int = 3, large_lot_threshold: int = LARGE_LOT_THRESHOLD
) -> DataFrame:
    """Return the bidders in the ``k``-core of the repeat co-bidding graph, with total and core partner counts."""
    with intermediates(rows.sparkSession) as persist_result:
        edges = persist_result(
            _find_bidder_pairs(rows, large_lot_threshold, counted=False).selectExpr(
                "bidder_a AS a", "bidder_b AS b"
            )
        )
    core = k_core(edges, k).toDF("bidder_id", "core_partners")
    return degrees(edges).toDF("bidder_id", "partners").join(core, "bidder_id")


def detect_bidding_communities(rows: DataFrame) -> DataFrame:
    """Group bidders with at least one co-bid into communities that mostly bid against each other.

    A community is identified by its lowest ``bidder_id``. ``encounters`` counts the other bidders on a bidder's
    lots, and ``inside_share`` is the fraction of them from its own community. Large communities are markets; a
    small one whose ``community_inside_share`` is near 1 over many encounters is a candidate bidding ring.
    """
    with intermediates(rows.sparkSession) as persist_result:
        bidders = persist_result(_assign_bidder_communities(rows))
    communities = bidders.groupBy("community").agg(
        F.min("bidder_id").alias("community_id"),
        F.count("*").alias("community_size"),
        (F.sum("inside") / F.sum("encounters")).alias("community_inside_share"),
    )
    return lookup_join(bidders, communities, ["community"]).select(
        "bidder_id",
        "community_id",
        "community_size",
        "encounters",
        (F.col("inside") / F.col("encounters")).alias("inside_share"),
        "community_inside_share",
    )


def _assign_bidder_communities(rows: DataFrame) -> DataFrame:
    """Return each bidder's ``community``, total co-bids (``encounters``) and intra-community co-bids (``inside``)."""
    entries = materialize(
        build_lot_entries(rows).selectExpr("lot AS group", "bidder_id", "lot_size")
    )
    # Community detection shuffles sequential ids, which compress better than bidder ids or hashes. It also uses
    # them to break ties, so assign them in hash order to avoid favouring any country's ids.
    indexed_bidders = add_global_rank(
        entries.select("bidder_id").distinct(), [F.xxhash64("bidder_id"), "bidder_id"]
    )
    members = materialize(indexed_bidders.withColumnRenamed("place", "member"))
    entries = materialize(
        lookup_join(entries, members, ["bidder_id"]).drop("bidder_id")
    )

    labelled_entries = materialize(
        lookup_join(entries, find_communities(entries.drop("lot_size")), ["member"])
    )
    lot_community_key = ["group", "community"]
    bidders = (
        lookup_join(
            labelled_entries,
            labelled_entries.groupBy(*lot_community_key).count(),
            lot_community_key,
        )
        .groupBy("member", "community")
        .agg(
            F.sum(F.col("lot_size") - 1).alias("encounters"),
            F.sum(F.col("count") - 1).alias("inside"),
        )
    )
    return bidders.join(members, "member").drop("member")
