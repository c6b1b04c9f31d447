"""The fixed schema shared by all country exports.

An export has one row per tender, buyer, lot, bid and bidder, so ``tender_id`` is not a unique key and
tender-level values repeat. All columns are nullable.
"""

from typing import NamedTuple

TEXT = "string"
INT = "int"
AMOUNT = "double"
TIMESTAMP = "timestamp_ntz"

# The export's 138 header names and their types, in file order and spelled as in the source.
_EXPORT_LAYOUT = {
    "tender_row_nr": INT,
    "tender_id": TEXT,
    "tender_country": TEXT,
    "tender_title": TEXT,
    "tender_size": TEXT,
    "tender_supplyType": TEXT,
    "tender_procedureType": TEXT,
    "tender_nationalProcedureType": TEXT,
    "tender_mainCpv": TEXT,
    "tender_cpvs": TEXT,
    "tender_addressOfImplementation_nuts": TEXT,
    "tender_year": TIMESTAMP,
    "tender_eligibleBidLanguages": TEXT,
    "tender_npwp_reasons": TEXT,
    "tender_awardDeadline": TIMESTAMP,
    "tender_contractSignatureDate": TIMESTAMP,
    "tender_awardDecisionDate": TIMESTAMP,
    "tender_bidDeadline": TIMESTAMP,
    "tender_cancellationDate": TIMESTAMP,
    "tender_estimatedStartDate": TIMESTAMP,
    "tender_estimatedCompletionDate": TIMESTAMP,
    "tender_estimatedDurationInYears": INT,
    "tender_estimatedDurationInMonths": INT,
    "tender_estimatedDurationInDays": INT,
    "tender_isEUFunded": TEXT,
    "tender_isDps": TEXT,
    "tender_isElectronicAuction": TEXT,
    "tender_isAwarded": TEXT,
    "tender_isCentralProcurement": TEXT,
    "tender_isJointProcurement": TEXT,
    "tender_isOnBehalfOf": TEXT,
    "tender_isFrameworkAgreement": TEXT,
    "tender_isCoveredByGpa": TEXT,
    "tender_hasLots": TEXT,
    "tender_estimatedPrice": AMOUNT,
    "tender_estimatedPrice_currency": TEXT,
    "tender_estimatedPrice_minNetAmount": AMOUNT,
    "tender_estimatedPrice_maxNetAmount": AMOUNT,
    "tender_estimatedPrice_EUR": AMOUNT,
    "tender_finalPrice": AMOUNT,
    "tender_finalPrice_currency": TEXT,
    "tender_finalPrice_minNetAmount": AMOUNT,
    "tender_finalPrice_maxNetAmount": AMOUNT,
    "tender_finalPrice_EUR": AMOUNT,
    "tender_description_length": TEXT,
    "tender_personalRequirements_length": TEXT,
    "tender_economicRequirements_length": TEXT,
    "tender_technicalRequirements_length": TEXT,
    "tender_documents_count": INT,
    "tender_awardCriteria_count": INT,
    "tender_corrections_count": INT,
    "tender_onBehalfOf_count": INT,
    "tender_lots_count": INT,
    "tender_publications_count": INT,
    "tender_publications_firstCallForTenderDate": TIMESTAMP,
    "tender_publications_lastCallForTenderDate": TIMESTAMP,
    "tender_publications_firstdContractAwardDate": TIMESTAMP,
    "tender_publications_lastContractAwardDate": TIMESTAMP,
    "tender_publications_lastContractAwardUrl": TEXT,
    "tender_indicator_INTEGRITY_SINGLE_BID": TEXT,
    "tender_indicator_INTEGRITY_CALL_FOR_TENDER_PUBLICATION": TEXT,
    "tender_indicator_INTEGRITY_ADVERTISEMENT_PERIOD": TEXT,
    "tender_indicator_INTEGRITY_PROCEDURE_TYPE": TEXT,
    "tender_indicator_INTEGRITY_DECISION_PERIOD": TEXT,
    "tender_indicator_INTEGRITY_TAX_HAVEN": TEXT,
    "tender_indicator_INTEGRITY_NEW_COMPANY": TEXT,
    "tender_indicator_ADMINISTRATIVE_CENTRALIZED_PROCUREMENT": TEXT,
    "tender_indicator_ADMINISTRATIVE_ELECTRONIC_AUCTION": TEXT,
    "tender_indicator_ADMINISTRATIVE_COVERED_BY_GPA": TEXT,
    "tender_indicator_ADMINISTRATIVE_FRAMEWORK_AGREEMENT": TEXT,
    "tender_indicator_ADMINISTRATIVE_ENGLISH_AS_FOREIGN_LANGUAGE": TEXT,
    "tender_indicator_ADMINISTRATIVE_NOTICE_AND_AWARD_DISCREPANCIES": TEXT,
    "tender_indicator_TRANSPARENCY_NUMBER_OF_KEY_MISSING_FIELDS": TEXT,
    "tender_indicator_TRANSPARENCY_AWARD_DATE_MISSING": TEXT,
    "tender_indicator_TRANSPARENCY_BUYER_NAME_MISSING": TEXT,
    "tender_indicator_TRANSPARENCY_PROC_METHOD_MISSING": TEXT,
    "tender_indicator_TRANSPARENCY_BUYER_LOC_MISSING": TEXT,
    "tender_indicator_TRANSPARENCY_BIDDER_ID_MISSING": TEXT,
    "tender_indicator_TRANSPARENCY_BIDDER_NAME_MISSING": TEXT,
    "tender_indicator_TRANSPARENCY_MARKET_MISSING": TEXT,
    "tender_indicator_TRANSPARENCY_TITLE_MISSING": TEXT,
    "tender_indicator_TRANSPARENCY_VALUE_MISSING": TEXT,
    "tender_indicator_TRANSPARENCY_YEAR_MISSING": TEXT,
    "tender_indicator_INTEGRITY_WINNER_CA_SHARE": TEXT,
    "tender_indicator_TRANSPARENCY_MISSING_ADDRESS_OF_IMPLEMENTATION_NUTS": TEXT,
    "tender_indicator_TRANSPARENCY_MISSING_ELIGIBLE_BID_LANGUAGES": TEXT,
    "tender_indicator_TRANSPARENCY_MISSING_OR_INCOMPLETE_AWARD_CRITERIA": TEXT,
    "tender_indicator_TRANSPARENCY_MISSING_OR_INCOMPLETE_CPVS": TEXT,
    "tender_indicator_TRANSPARENCY_MISSING_OR_INCOMPLETE_DURATION_INFO": TEXT,
    "tender_indicator_TRANSPARENCY_MISSING_OR_INCOMPLETE_FUNDINGS_INFO": TEXT,
    "tender_indicator_TRANSPARENCY_MISSING_SELECTION_METHOD": TEXT,
    "tender_indicator_TRANSPARENCY_MISSING_SUBCONTRACTED_INFO": TEXT,
    "buyer_row_nr": TEXT,
    "buyer_buyerType": TEXT,
    "buyer_mainActivities": TEXT,
    "buyer_id": TEXT,
    "buyer_name": TEXT,
    "buyer_nuts": TEXT,
    "buyer_city": TEXT,
    "buyer_country": TEXT,
    "buyer_postcode": TEXT,
    "lot_row_nr": TEXT,
    "lot_title": TEXT,
    "lot_selectionMethod": TEXT,
    "lot_status": TEXT,
    "lot_contractSignatureDate": TEXT,
    "lot_cancellationDate": TEXT,
    "lot_isAwarded": TEXT,
    "lot_estimatedPrice": AMOUNT,
    "lot_estimatedPrice_currency": TEXT,
    "lot_estimatedPrice_minNetAmount": AMOUNT,
    "lot_estimatedPrice_maxNetAmount": AMOUNT,
    "lot_estimatedPrice_EUR": AMOUNT,
    "lot_lotNumber": TEXT,
    "lot_bidsCount": INT,
    "lot_validBidsCount": INT,
    "lot_smeBidsCount": INT,
    "lot_electronicBidsCount": INT,
    "lot_nonEuMemberStatesCompaniesBidsCount": INT,
    "lot_otherEuMemberStatesCompaniesBidsCount": INT,
    "lot_foreignCompaniesBidsCount": INT,
    "lot_description_length": TEXT,
    "bid_row_nr": TEXT,
    "bid_isWinning": TEXT,
    "bid_isSubcontracted": TEXT,
    "bid_isConsortium": TEXT,
    "bid_price": AMOUNT,
    "bid_price_currency": TEXT,
    "bid_price_minNetAmount": AMOUNT,
    "bid_price_maxNetAmount": AMOUNT,
    "bid_price_EUR": AMOUNT,
    "bidder_row_nr": TEXT,
    "bidder_id": TEXT,
    "bidder_name": TEXT,
    "bidder_nuts": TEXT,
    "bidder_city": TEXT,
    "bidder_country": TEXT,
    "bidder_postcode": TEXT,
}

# Column names are the lowercased headers, with these five long suffixes abbreviated.
_SUFFIX_ABBREVIATIONS = {
    "notice_and_award_discrepancies": "notice_award_discrepancies",
    "missing_address_of_implementation_nuts": "missing_implementation_nuts",
    "incomplete_award_criteria": "incomplete_criteria",
    "incomplete_duration_info": "incomplete_duration",
    "incomplete_fundings_info": "incomplete_fundings",
}


class RawColumn(NamedTuple):
    """An export column's normalized name, CSV header name and Spark data type."""

    name: str
    header: str
    type: str


def _normalize_column_name(header: str) -> str:
    name = header.lower()
    for suffix, abbreviation in _SUFFIX_ABBREVIATIONS.items():
        name = name.replace(suffix, abbreviation)
    return name


RAW_COLUMNS = tuple(
    RawColumn(_normalize_column_name(header), header, dtype)
    for header, dtype in _EXPORT_LAYOUT.items()
)
RAW_NAMES = tuple(column.name for column in RAW_COLUMNS)
RAW_SCHEMA = ", ".join(f"{column.name} {column.type}" for column in RAW_COLUMNS)
HEADER_LINE = ";".join(column.header for column in RAW_COLUMNS)

# Columns that identify a row's position in the flattened tender hierarchy.
ROW_POSITION = (
    "tender_id",
    "buyer_row_nr",
    "lot_row_nr",
    "bid_row_nr",
    "bidder_row_nr",
)

# Rows from subsequent exports also carry export and arrival timestamps.
DELIVERY_TIMESTAMPS = ("exported_at", "landed_at")
UPDATE_SCHEMA = f"exported_at {TIMESTAMP}, landed_at {TIMESTAMP}, {RAW_SCHEMA}"

# A line table stores text files as one row per physical line, numbered from 1.
LINE_SCHEMA = "file_path string, line_no bigint, line_text string"

# Raw zone directory that contains one subdirectory per country.
COUNTRY_DATA = "country_data"


def columns_with_prefix(prefix: str) -> list[str]:
    """Return the export column names that start with ``prefix``, in file order."""
    return [name for name in RAW_NAMES if name.startswith(prefix)]
