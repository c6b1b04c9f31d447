"""Entry points that run each analysis on the ``tender_rows`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from bidledger.analytics import competition, conduct, estimates, spend, suppliers
from bidledger.sinks.catalog import (
    create_unique_namespace,
    publish_table,
    read_published,
)
from bidledger.sources.tables import tender_rows
from bidledger.storage.workspace import unique_folder_path, stored


def spend_counted_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend per country and year, deduplicated by tender."""
    return spend.spend_counted_once(tender_rows(spark, data_dir))


def sector_spend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend per individual sector and year."""
    return spend.sector_spend_by_year(tender_rows(spark, data_dir))


def procedure_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the breakdown of procedure types per country and year."""
    return spend.procedure_mix(tender_rows(spark, data_dir))


def country_spend_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's annual spend, year-over-year growth and share of the annual total."""
    return spend.country_spend_growth(tender_rows(spark, data_dir))


def dashboard_spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the spend cube covering every combination of dashboard filters."""
    return _read_published(spend.spend_cube(tender_rows(spark, data_dir)), "spend_cube")


def active_contracts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active contract counts and committed spend per country and month."""
    return spend.active_contracts_by_month(tender_rows(spark, data_dir))


def supplier_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the supplier table, with one record per supplier ID."""
    return _read_published(
        suppliers.supplier_directory(tender_rows(spark, data_dir)), "suppliers"
    )


def winning_supplier_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue from winning bids per supplier and year."""
    return suppliers.winning_supplier_revenue(tender_rows(spark, data_dir))


def top_suppliers_per_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 suppliers by spend per country and year."""
    return suppliers.top_suppliers_per_country_year(tender_rows(spark, data_dir))


def supplier_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's rank and the cumulative share of spend."""
    return suppliers.supplier_spend_ranking(tender_rows(spark, data_dir))


def supplier_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each award with its winner's point-in-time history, to distinguish new entrants from incumbents."""
    return suppliers.supplier_track_record(tender_rows(spark, data_dir))


def supplier_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual supplier retention for cohorts defined by year of first win."""
    return suppliers.supplier_retention_cohorts(tender_rows(spark, data_dir))


def cross_border_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return awarded tender counts per buyer country and supplier country."""
    return suppliers.cross_border_awards(tender_rows(spark, data_dir))


def single_bid_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of single-bid lots per country and year."""
    return competition.single_bid_rate(tender_rows(spark, data_dir))


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return supplier concentration metrics per country and product market."""
    return competition.market_concentration(tender_rows(spark, data_dir))


def buyer_supplier_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's most frequent supplier and the pair's share of each party's awarded tenders."""
    return competition.buyer_supplier_dependence(tender_rows(spark, data_dir))


def bid_spread_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bid price dispersion for each lot with at least three priced bids."""
    return competition.bid_spread_screen(tender_rows(spark, data_dir))


def lowest_bid_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``LOWEST_PRICE`` lots that were not awarded to the lowest bid, with the extra cost."""
    return competition.lowest_bid_lost(tender_rows(spark, data_dir))


def repeat_purchase_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of tenders per buyer and market with gaps of at most 30 days."""
    return competition.repeat_purchase_runs(tender_rows(spark, data_dir))


def indicator_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean integrity, administrative and transparency scores per country."""
    return conduct.indicator_scores(tender_rows(spark, data_dir))


def price_against_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare final prices with estimates per country and purchase type."""
    return conduct.price_against_estimate(tender_rows(spark, data_dir))


def procedure_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and p90 advertisement and decision durations per procedure type."""
    return conduct.procedure_durations(tender_rows(spark, data_dir))


def approx_distinct_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches per country and year, and estimate distinct tenders, buyers and bidders from them."""
    sketches = estimates.build_participant_sketches(tender_rows(spark, data_dir))
    return estimates.estimate_participants(
        stored(sketches, unique_folder_path(spark, "sketches"))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 tender prices per country."""
    return estimates.estimate_price_quantiles(tender_rows(spark, data_dir))


def approx_frequent_bidders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent bidder names at approximately 0.2% minimum support, with estimated row counts."""
    return estimates.find_frequent_bidders(tender_rows(spark, data_dir))


def tender_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted 5% sample of tenders, stratified by country and year."""
    return estimates.draw_audit_sample(tender_rows(spark, data_dir))


def _read_published(df: DataFrame, table_name: str) -> DataFrame:
    namespace = create_unique_namespace(df.sparkSession)
    publish_table(df, namespace, table_name)
    return read_published(df.sparkSession, namespace, table_name)
