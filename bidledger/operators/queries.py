"""Standalone queries that run each report operator over the ``tender_rows`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from bidledger.functions.money import cast_decimals_to_double
from bidledger.operators import curation, totals
from bidledger.sources.tables import tender_rows

PRICE = "final_price"
OUTPUT_COLUMNS = ["tender_id", "tender_country", "tender_year", "bidder_name", PRICE]


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``tender_id`` and the six columns renamed to business names, with values unchanged."""
    renamed_df = curation.rename_columns(tender_rows(spark, data_dir))
    return renamed_df.select("tender_id", *curation.COLUMN_RENAMES.values())


def curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 13 curated columns for every row."""
    return cast_decimals_to_double(_load_curated(spark, data_dir))


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows where both year and price are non-null."""
    return _select_output_columns(
        totals.filter_not_null(_load_curated(spark, data_dir), "tender_year", PRICE)
    )


def join_group_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that match a per-country total, i.e. those with a non-null country."""
    curated_df = _load_curated(spark, data_dir)
    country_totals = totals.sum_by(curated_df, ["tender_country"], PRICE)
    return _select_output_columns(
        totals.join_group_keys(curated_df, country_totals, "tender_country")
    )


def join_top_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the top 15 bidders by total price."""
    return _select_output_columns(
        totals.join_top_keys(_load_curated(spark, data_dir), "bidder_name", PRICE, 15)
    )


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum prices by bidder name."""
    return cast_decimals_to_double(
        totals.sum_by(_load_curated(spark, data_dir), ["bidder_name"], PRICE)
    )


def sum_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum prices by year and bidder name."""
    return cast_decimals_to_double(
        totals.sum_by(
            _load_curated(spark, data_dir), ["tender_year", "bidder_name"], PRICE
        )
    )


def top_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 buyers by total price."""
    return cast_decimals_to_double(
        totals.top_n_groups(_load_curated(spark, data_dir), ["buyer_name"], PRICE, 25)
    )


def top_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 rows by price."""
    return _select_output_columns(
        totals.top_n_rows(
            _load_curated(spark, data_dir), PRICE, 25, ties=OUTPUT_COLUMNS[:-1]
        )
    )


def sort_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total price per buyer, in descending order."""
    buyer_totals = totals.sum_by(_load_curated(spark, data_dir), ["buyer_name"], PRICE)
    return cast_decimals_to_double(
        totals.sort_totals(buyer_totals, "total", ["buyer_name"])
    )


def _load_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.curate(tender_rows(spark, data_dir))


def _select_output_columns(curated_df: DataFrame) -> DataFrame:
    return cast_decimals_to_double(curated_df.select(*OUTPUT_COLUMNS))
