"""DuckDB SQL reference implementations of the operators, used to independently validate the Spark code."""

from bidledger.functions.duckdb_sql import EU_FUNDED, PRICE

CURATED_COLUMNS = f"""
    tender_id, {EU_FUNDED} AS eu_funded, year(tender_year)::INT AS tender_year,
    tender_awarddecisiondate::DATE AS tender_date, tender_country, buyer_name,
    buyer_buyertype AS buyer_type, buyer_mainactivities AS buyers_activities,
    tender_supplytype AS purchase_type, tender_proceduretype AS procedure_type,
    tender_awardcriteria_count AS award_criteria_count, bidder_name, {PRICE} AS final_price
"""
CURATED_CTE = f"data AS (SELECT {CURATED_COLUMNS} FROM tender_rows)"
_OUTPUT_COLUMNS = "tender_id, tender_country, tender_year, bidder_name, final_price::DOUBLE AS final_price"

RENAME_COLUMNS = """
SELECT tender_id, tender_supplytype AS purchase_type, tender_proceduretype AS procedure_type,
       tender_finalprice_eur AS final_price, tender_awardcriteria_count AS award_criteria_count,
       buyer_buyertype AS buyer_type, buyer_mainactivities AS buyers_activities
FROM tender_rows
"""

CURATE = f"WITH {CURATED_CTE} SELECT * REPLACE (final_price::DOUBLE AS final_price) FROM data"

FILTER_NOT_NULL = f"""
WITH {CURATED_CTE} SELECT {_OUTPUT_COLUMNS} FROM data WHERE tender_year IS NOT NULL AND final_price IS NOT NULL
"""

JOIN_GROUP_KEYS = f"""
WITH {CURATED_CTE} SELECT {_OUTPUT_COLUMNS} FROM data WHERE tender_country IN (SELECT tender_country FROM data)
"""

JOIN_TOP_KEYS = f"""
WITH {CURATED_CTE}
SELECT {_OUTPUT_COLUMNS} FROM data
WHERE bidder_name IN (
    SELECT bidder_name FROM data GROUP BY bidder_name
    ORDER BY sum(final_price) DESC NULLS LAST, bidder_name NULLS LAST LIMIT 15
)
"""

SUM_BY_KEY = f"WITH {CURATED_CTE} SELECT bidder_name, sum(final_price)::DOUBLE AS total FROM data GROUP BY ALL"

SUM_BY_YEAR = f"""
WITH {CURATED_CTE} SELECT tender_year, bidder_name, sum(final_price)::DOUBLE AS total FROM data GROUP BY ALL
"""

SORT_TOTALS = f"""
WITH {CURATED_CTE}
SELECT buyer_name, sum(final_price)::DOUBLE AS total FROM data GROUP BY ALL
ORDER BY sum(final_price) DESC NULLS LAST, buyer_name NULLS LAST
"""

TOP_GROUPS = f"{SORT_TOTALS} LIMIT 25"

TOP_ROWS = f"""
WITH {CURATED_CTE}
SELECT {_OUTPUT_COLUMNS} FROM data
ORDER BY data.final_price DESC NULLS LAST, tender_id NULLS LAST, tender_country NULLS LAST,
         tender_year NULLS LAST, bidder_name NULLS LAST
LIMIT 25
"""
