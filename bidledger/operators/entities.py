"""Extract deduplicated tenders, lots and bids from the denormalized export."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidledger.functions.fields import is_winning
from bidledger.operators.totals import filter_not_null

TENDER_KEY = ("tender_id",)
LOT_KEY = (*TENDER_KEY, "lot_row_nr")
BID_KEY = (*LOT_KEY, "bid_row_nr")
COUNTRY_YEAR = ("tender_country", "tender_year")


def aggregate_by_key(
    rows: DataFrame, key: Sequence[str], *columns: str, **derived: Column
) -> DataFrame:
    """Return one row per ``key`` with the given and derived columns, dropping rows with any null key column.

    Rows with the same key can conflict, so each field takes its maximum non-null value. The maximum is
    independent of row order and duplicates, and allows partial aggregation before the shuffle.
    """
    fields = {**{name: F.col(name) for name in columns}, **derived}
    max_exprs = [F.max(expr).alias(name) for name, expr in fields.items()]
    return filter_not_null(rows, *key).groupBy(*key).agg(*max_exprs)


def aggregate_by_tender(rows: DataFrame, *columns: str, **derived: Column) -> DataFrame:
    """Return one row per tender; see ``aggregate_by_key``."""
    return aggregate_by_key(rows, TENDER_KEY, *columns, **derived)


def filter_winning_bids(rows: DataFrame, *required_columns: str) -> DataFrame:
    """Return the winning bid rows that have no nulls in ``required_columns``."""
    return filter_not_null(rows.filter(is_winning()), *required_columns)


def get_awards(rows: DataFrame) -> DataFrame:
    """Return the distinct (buyer_id, bidder_id, tender_id) combinations of winning bids."""
    key = ("buyer_id", "bidder_id", "tender_id")
    return filter_winning_bids(rows, *key).select(*key).distinct()
