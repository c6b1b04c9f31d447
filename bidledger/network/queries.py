"""Network analysis queries over the ``tender_rows`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from bidledger.network import centrality, co_bidding, identity
from bidledger.sources.tables import tender_rows


def similar_supplier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of bidder names that differ only in case, punctuation or one character."""
    return identity.find_similar_names(tender_rows(spark, data_dir))


def supplier_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each bidder name to a supplier cluster based on shared bidder ids."""
    return identity.build_identity_clusters(tender_rows(spark, data_dir))


def award_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of every buyer and winning bidder."""
    return centrality.award_network_rank(tender_rows(spark, data_dir))


def co_bidding_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of firms that bid on the same lots in several tenders."""
    return co_bidding.co_bidding_pairs(tender_rows(spark, data_dir))


def co_bidding_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-bidding 3-core: firms that repeatedly co-bid with at least three other firms in the core."""
    return co_bidding.find_co_bidding_core(tender_rows(spark, data_dir))


def bidding_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each firm to a community of frequent co-bidders."""
    return co_bidding.detect_bidding_communities(tender_rows(spark, data_dir))
