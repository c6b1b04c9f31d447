"""Spending reports built from the curated table.

Totals are row-weighted: a tender's final price is counted once per export row, including losing bids
and duplicates. See ``bidledger.analytics.spend`` for totals that count each tender once.
Names are compared without normalization, and null key handling varies by report.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidledger.functions.money import cast_decimals_to_double
from bidledger.operators.totals import (
    filter_not_null,
    join_top_keys,
    sort_totals,
    sum_by,
    top_n_groups,
    top_n_rows,
)

PRICE = "final_price"


def largest_suppliers(curated: DataFrame, n: int = 15) -> DataFrame:
    """Return the top ``n`` bidders by total tender value, excluding null names."""
    with_bidder = filter_not_null(curated, "bidder_name")
    return cast_decimals_to_double(
        top_n_groups(with_bidder, ["bidder_name"], PRICE, n, "value")
    )


def largest_sectors(curated: DataFrame, n: int = 25) -> DataFrame:
    """Return the top ``n`` buyer activity lists by spending. Each list is treated as a single string."""
    with_activities = filter_not_null(curated, "buyers_activities")
    return cast_decimals_to_double(
        top_n_groups(with_activities, ["buyers_activities"], PRICE, n, "value")
    )


def procedures(curated: DataFrame, n: int = 12) -> DataFrame:
    """Return the top ``n`` procedure types by spending, treating null as its own group."""
    return cast_decimals_to_double(
        top_n_groups(curated, ["procedure_type"], PRICE, n, "amount")
    )


def values_by_country(curated: DataFrame) -> DataFrame:
    """Return total spending by year and country, excluding null keys."""
    keys = ["tender_year", "tender_country"]
    return cast_decimals_to_double(
        sum_by(filter_not_null(curated, *keys), keys, PRICE, "amount")
    )


def largest_tender(curated: DataFrame, n: int = 1) -> DataFrame:
    """Return the top ``n`` rows by final price, with their buyer and bidder."""
    tiebreakers = [
        "tender_id",
        "bidder_name",
        "tender_date",
        "tender_year",
        "buyer_name",
        "buyers_activities",
    ]
    output_columns = [
        "tender_date",
        "tender_year",
        "buyer_name",
        "buyers_activities",
        "bidder_name",
        PRICE,
    ]
    return cast_decimals_to_double(
        top_n_rows(curated, PRICE, n, tiebreakers).select(*output_columns)
    )


def largest_bidders_revenues(curated: DataFrame, n: int = 15) -> DataFrame:
    """Return yearly revenue for the top ``n`` bidders by all-time revenue, omitting years with no price.

    The ranking includes rows with a null year. A null bidder can occupy a rank but is omitted from the output.
    """
    top_bidder_rows = filter_not_null(
        join_top_keys(curated, "bidder_name", PRICE, n), "tender_year"
    )
    revenues = sum_by(top_bidder_rows, ["tender_year", "bidder_name"], PRICE, "amount")
    return cast_decimals_to_double(filter_not_null(revenues, "amount"))


def country_year_ranking(curated: DataFrame) -> DataFrame:
    """Return spending totals by country and year in descending order, including null keys."""
    keys = ["tender_country", "tender_year"]
    return cast_decimals_to_double(
        sort_totals(sum_by(curated, keys, PRICE, "value"), "value", keys)
    )


def top_bidder_years(curated: DataFrame, n: int = 15) -> DataFrame:
    """Return the top ``n`` bidder-year pairs by revenue, including null bidders and years."""
    return cast_decimals_to_double(
        top_n_groups(curated, ["bidder_name", "tender_year"], PRICE, n, "revenue")
    )


def top_named_bidder_years(curated: DataFrame, n: int = 50) -> DataFrame:
    """Return the top ``n`` bidder-year pairs by revenue, excluding null bidders and years."""
    with_bidder_and_year = filter_not_null(curated, "bidder_name", "tender_year")
    return top_bidder_years(with_bidder_and_year, n).select(
        "revenue", "bidder_name", "tender_year"
    )


class Report(NamedTuple):
    """A report's build function and the names of its label and amount columns."""

    build: Callable[[DataFrame], DataFrame]
    label: str
    amount: str


# Reports published on every refresh, keyed by table name and listed in publishing order.
PUBLISHED_REPORTS = {
    "largest_suppliers": Report(largest_suppliers, "bidder_name", "value"),
    "largest_sectors": Report(largest_sectors, "buyers_activities", "value"),
    "procedures": Report(procedures, "procedure_type", "amount"),
    "values_by_country": Report(values_by_country, "tender_country", "amount"),
    "largest_tender": Report(largest_tender, "bidder_name", PRICE),
    "largest_bidders_revenues": Report(
        largest_bidders_revenues, "bidder_name", "amount"
    ),
}

REPORTS = {
    **PUBLISHED_REPORTS,
    "country_year_ranking": Report(country_year_ranking, "tender_country", "value"),
    "top_bidder_years": Report(top_bidder_years, "bidder_name", "revenue"),
    "top_named_bidder_years": Report(top_named_bidder_years, "bidder_name", "revenue"),
}


def build_overview(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union report results into one DataFrame with columns report, tender_year, label and amount."""

    def select_overview_columns(name: str, df: DataFrame) -> DataFrame:
        year = (
            F.col("tender_year")
            if "tender_year" in df.columns
            else F.lit(None).cast("int")
        )
        return df.select(
            F.lit(name).alias("report"),
            year.alias("tender_year"),
            F.col(REPORTS[name].label).alias("label"),
            F.col(REPORTS[name].amount).alias("amount"),
        )

    return reduce(
        DataFrame.unionByName,
        (select_overview_columns(name, df) for name, df in results.items()),
    )
