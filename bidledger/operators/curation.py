"""Transform the raw 138-column export into the 13 curated columns that the reports use."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from bidledger.functions.fields import award_date, tender_year, parse_yes_no
from bidledger.functions.money import MONEY, to_money

# Maps raw export column names to their names in the curated table.
COLUMN_RENAMES = {
    "tender_supplytype": "purchase_type",
    "tender_proceduretype": "procedure_type",
    "tender_finalprice_eur": "final_price",
    "tender_awardcriteria_count": "award_criteria_count",
    "buyer_buyertype": "buyer_type",
    "buyer_mainactivities": "buyers_activities",
}

# The curated table's columns and their types, in order.
CURATED_COLUMNS = {
    "tender_id": "string",
    "eu_funded": "boolean",
    "tender_year": "int",
    "tender_date": "date",
    "tender_country": "string",
    "buyer_name": "string",
    "buyer_type": "string",
    "buyers_activities": "string",
    "purchase_type": "string",
    "procedure_type": "string",
    "award_criteria_count": "int",
    "bidder_name": "string",
    "final_price": MONEY,
}
CURATED_SCHEMA = ", ".join(
    f"{name} {column_type}" for name, column_type in CURATED_COLUMNS.items()
)


def rename_columns(
    raw_df: DataFrame, renames: Mapping[str, str] = COLUMN_RENAMES
) -> DataFrame:
    """Rename columns to their business names. Raise ``ValueError`` for missing columns, which Spark would ignore."""
    missing = sorted(set(renames) - set(raw_df.columns))
    if missing:
        raise ValueError(f"Columns to rename are missing: {', '.join(missing)}")
    return raw_df.withColumnsRenamed(dict(renames))


def curate(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the curated columns, followed by the passthrough columns in ``keep``. No rows are dropped."""
    derived = {
        "eu_funded": parse_yes_no("tender_iseufunded"),
        "tender_year": tender_year(),
        "tender_date": award_date(),
        "final_price": to_money("final_price"),
    }
    columns = [
        derived[name].alias(name) if name in derived else name
        for name in CURATED_COLUMNS
    ]
    return rename_columns(raw_df).select(*columns, *keep)
