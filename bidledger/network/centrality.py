"""Centrality of buyers and suppliers in the award network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidledger.operators.entities import get_awards
from bidledger.operators.graph import pagerank


def award_network_rank(rows: DataFrame, iterations: int = 20) -> DataFrame:
    """Run PageRank on the graph of buyers and winning bidders, weighting edges by the number of shared tenders."""
    award_counts = get_awards(rows).groupBy("buyer_id", "bidder_id").count()
    edges = award_counts.selectExpr(
        "'buyer:' || buyer_id AS a", "'bidder:' || bidder_id AS b", "count AS weight"
    )
    kind_and_id = F.split("node", ":", 2)
    return pagerank(edges, iterations).select(
        kind_and_id[0].alias("node_kind"),
        kind_and_id[1].alias("node_id"),
        F.col("degree").alias("partners"),
        "score",
    )
