"""Entry points that train and apply the models on the ``tender_rows`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from bidledger.models import (
    anomalies,
    markets,
    prices,
    recommendations,
    segments,
    single_bid,
)
from bidledger.sources.tables import tender_rows


def predict_single_bid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a single bid for each lot after 2018."""
    return single_bid.predict_single_bid(tender_rows(spark, data_dir))


def estimate_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a price for each tender that has no price, no date or a date after 2018."""
    return prices.estimate_missing_prices(tender_rows(spark, data_dir))


def classify_market_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a market for each titled tender that has no CPV code, no date or a date after 2018."""
    return markets.classify_market_from_title(tender_rows(spark, data_dir))


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer to one of eight peer segments."""
    return segments.segment_buyers(tender_rows(spark, data_dir))


def recommend_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new suppliers for each buyer to invite."""
    return recommendations.recommend_suppliers(tender_rows(spark, data_dir))


def tender_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tenders by descending anomaly score."""
    return anomalies.score_anomalies(tender_rows(spark, data_dir))
