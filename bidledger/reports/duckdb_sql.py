"""DuckDB reference queries over ``tender_rows``, used to independently validate the Spark reports."""

from collections.abc import Iterable

from bidledger.operators.duckdb_sql import CURATED_CTE
from bidledger.reports import statements

LARGEST_SUPPLIERS = f"WITH {CURATED_CTE} {statements.LARGEST_SUPPLIERS}"
LARGEST_SECTORS = f"WITH {CURATED_CTE} {statements.LARGEST_SECTORS}"
PROCEDURES = f"WITH {CURATED_CTE} {statements.PROCEDURES}"
VALUES_BY_COUNTRY = f"WITH {CURATED_CTE} {statements.VALUES_BY_COUNTRY}"
LARGEST_TENDER = f"WITH {CURATED_CTE} {statements.LARGEST_TENDER}"
LARGEST_BIDDERS_REVENUES = f"WITH {CURATED_CTE} {statements.LARGEST_BIDDERS_REVENUES}"
COUNTRY_YEAR_RANKING = f"WITH {CURATED_CTE} {statements.COUNTRY_YEAR_RANKING}"
TOP_BIDDER_YEARS = f"WITH {CURATED_CTE} {statements.TOP_BIDDER_YEARS}"
TOP_NAMED_BIDDER_YEARS = f"WITH {CURATED_CTE} {statements.TOP_NAMED_BIDDER_YEARS}"

# The year, label and amount expressions selected from each report for the overview.
_OVERVIEW_COLUMNS = {
    "largest_suppliers": "NULL, bidder_name, value",
    "largest_sectors": "NULL, buyers_activities, value",
    "procedures": "NULL, procedure_type, amount",
    "values_by_country": "tender_year, tender_country, amount",
    "largest_tender": "tender_year, bidder_name, final_price",
    "largest_bidders_revenues": "tender_year, bidder_name, amount",
    "country_year_ranking": "tender_year, tender_country, value",
    "top_bidder_years": "tender_year, bidder_name, revenue",
    "top_named_bidder_years": "tender_year, bidder_name, revenue",
}


def build_overview_sql(report_names: Iterable[str]) -> str:
    """Build a SQL query over ``data`` that unions the given reports."""
    union_sql = " UNION ALL ".join(
        f"SELECT '{name}', {_OVERVIEW_COLUMNS[name]} FROM ({statements.STATEMENTS[name]})"
        for name in report_names
    )
    return (
        f"SELECT * FROM ({union_sql}) AS overview(report, tender_year, label, amount)"
    )
