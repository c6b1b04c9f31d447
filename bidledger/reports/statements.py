"""The spending reports as plain SQL over the view ``data``, for analysts to run and adapt."""

LARGEST_SUPPLIERS = """
SELECT bidder_name, CAST(sum(final_price) AS DOUBLE) AS value
FROM data
WHERE bidder_name IS NOT NULL
GROUP BY ALL
ORDER BY sum(final_price) DESC NULLS LAST, bidder_name
LIMIT 15
"""

LARGEST_SECTORS = """
SELECT buyers_activities, CAST(sum(final_price) AS DOUBLE) AS value
FROM data
WHERE buyers_activities IS NOT NULL
GROUP BY ALL
ORDER BY sum(final_price) DESC NULLS LAST, buyers_activities
LIMIT 25
"""

PROCEDURES = """
SELECT procedure_type, CAST(sum(final_price) AS DOUBLE) AS amount
FROM data
GROUP BY ALL
ORDER BY sum(final_price) DESC NULLS LAST, procedure_type NULLS LAST
LIMIT 12
"""

VALUES_BY_COUNTRY = """
SELECT tender_year, tender_country, CAST(sum(final_price) AS DOUBLE) AS amount
FROM data
WHERE tender_year IS NOT NULL AND tender_country IS NOT NULL
GROUP BY ALL
"""

LARGEST_TENDER = """
SELECT tender_date, tender_year, buyer_name, buyers_activities, bidder_name,
       CAST(final_price AS DOUBLE) AS final_price
FROM (
    SELECT * FROM data
    ORDER BY final_price DESC NULLS LAST, tender_id NULLS LAST, bidder_name NULLS LAST,
             tender_date NULLS LAST, tender_year NULLS LAST, buyer_name NULLS LAST,
             buyers_activities NULLS LAST
    LIMIT 1
)
"""

LARGEST_BIDDERS_REVENUES = """
SELECT tender_year, bidder_name, CAST(sum(final_price) AS DOUBLE) AS amount
FROM data
WHERE tender_year IS NOT NULL
  AND bidder_name IN (
      SELECT bidder_name FROM data
      GROUP BY bidder_name
      ORDER BY sum(final_price) DESC NULLS LAST, bidder_name NULLS LAST
      LIMIT 15
  )
GROUP BY tender_year, bidder_name
HAVING count(final_price) > 0
"""

COUNTRY_YEAR_RANKING = """
SELECT tender_country, tender_year, CAST(sum(final_price) AS DOUBLE) AS value
FROM data
GROUP BY ALL
ORDER BY sum(final_price) DESC NULLS LAST, tender_country NULLS LAST, tender_year NULLS LAST
"""

TOP_BIDDER_YEARS = """
SELECT bidder_name, tender_year, CAST(sum(final_price) AS DOUBLE) AS revenue
FROM data
GROUP BY ALL
ORDER BY sum(final_price) DESC NULLS LAST, bidder_name NULLS LAST, tender_year NULLS LAST
LIMIT 15
"""

TOP_NAMED_BIDDER_YEARS = """
SELECT CAST(sum(final_price) AS DOUBLE) AS revenue, bidder_name, tender_year
FROM data
WHERE bidder_name IS NOT NULL AND tender_year IS NOT NULL
GROUP BY ALL
ORDER BY sum(final_price) DESC NULLS LAST, bidder_name, tender_year
LIMIT 50
"""

STATEMENTS = {
    "largest_suppliers": LARGEST_SUPPLIERS,
    "largest_sectors": LARGEST_SECTORS,
    "procedures": PROCEDURES,
    "values_by_country": VALUES_BY_COUNTRY,
    "largest_tender": LARGEST_TENDER,
    "largest_bidders_revenues": LARGEST_BIDDERS_REVENUES,
    "country_year_ranking": COUNTRY_YEAR_RANKING,
    "top_bidder_years": TOP_BIDDER_YEARS,
    "top_named_bidder_years": TOP_NAMED_BIDDER_YEARS,
}
