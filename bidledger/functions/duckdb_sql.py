"""DuckDB reference SQL for the field conversions, used to validate the Spark code independently."""


def to_money(column: str) -> str:
    """Build SQL that rounds to cents, casting via text to use the shortest decimal form, not the binary value."""
    return f"TRY_CAST(CAST({column} AS VARCHAR) AS DECIMAL(18, 2))"


PRICE = to_money("tender_finalprice_eur")
EU_FUNDED = "CASE tender_iseufunded WHEN 'yes' THEN true WHEN 'no' THEN false END"
MARKET = "nullif(regexp_extract(tender_maincpv, '^[0-9]{2}'), '')"

AWARD_DATE = """
SELECT tender_awarddecisiondate, tender_awarddecisiondate::DATE AS tender_date, count(*) AS row_count
FROM tender_rows GROUP BY ALL
"""

TENDER_YEAR = """
SELECT tender_year, year(tender_year)::INT AS calendar_year, count(*) AS row_count
FROM tender_rows GROUP BY ALL
"""

YES_NO_FLAG = f"""
SELECT tender_iseufunded, {EU_FUNDED} AS eu_funded, count(*) AS row_count
FROM tender_rows GROUP BY ALL
"""
