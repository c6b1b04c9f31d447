"""Spending reports computed directly from the ``tender_rows`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from bidledger.operators.curation import curate
from bidledger.reports import spending
from bidledger.sources.tables import tender_rows


def largest_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 bidders by total tender value."""
    return spending.largest_suppliers(curate(tender_rows(spark, data_dir)))


def largest_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 buyer activity lists by spending."""
    return spending.largest_sectors(curate(tender_rows(spark, data_dir)))


def procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 procedure types by spending."""
    return spending.procedures(curate(tender_rows(spark, data_dir)))


def values_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spending by year and country."""
    return spending.values_by_country(curate(tender_rows(spark, data_dir)))


def largest_tender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tender with the highest final price."""
    return spending.largest_tender(curate(tender_rows(spark, data_dir)))


def largest_bidders_revenues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly revenue for the top 15 bidders by all-time revenue."""
    return spending.largest_bidders_revenues(curate(tender_rows(spark, data_dir)))


def country_year_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending totals by country and year in descending order."""
    return spending.country_year_ranking(curate(tender_rows(spark, data_dir)))


def top_bidder_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 bidder-year pairs by revenue, including null bidders and years."""
    return spending.top_bidder_years(curate(tender_rows(spark, data_dir)))


def top_named_bidder_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 bidder-year pairs by revenue, excluding null bidders and years."""
    return spending.top_named_bidder_years(curate(tender_rows(spark, data_dir)))
