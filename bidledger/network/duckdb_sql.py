"""Brute-force DuckDB SQL versions of the network analyses, used as an independent check on small datasets."""

from bidledger.functions.duckdb_sql import PRICE

CO_BIDDING_PAIRS = """
WITH entries AS (
    SELECT tender_id, lot_row_nr, bidder_id, bool_or(bid_iswinning = 'yes') AS won
    FROM tender_rows GROUP BY ALL
)
SELECT a.bidder_id AS bidder_a, b.bidder_id AS bidder_b, count(DISTINCT tender_id) AS shared_tenders,
       count(*) AS shared_lots, count(*) FILTER (a.won) AS a_wins, count(*) FILTER (b.won) AS b_wins
FROM entries AS a JOIN entries AS b USING (tender_id, lot_row_nr)
WHERE a.bidder_id < b.bidder_id
GROUP BY ALL HAVING shared_tenders > 1
"""

SIMILAR_SUPPLIER_NAMES = r"""
WITH names AS (
    SELECT DISTINCT bidder_country, bidder_name,
           lower(regexp_replace(bidder_name, '[^\p{L}\p{Nd}]', '', 'g')) AS form
    FROM tender_rows WHERE length(form) >= 8
)
SELECT bidder_country, a.bidder_name AS name_a, b.bidder_name AS name_b, (a.form <> b.form)::INT AS distance
FROM names AS a JOIN names AS b USING (bidder_country)
WHERE a.bidder_name < b.bidder_name AND abs(length(a.form) - length(b.form)) <= 1
  AND list_bool_or([
      left(a.form, i) = left(b.form, i)
      AND right(a.form, greatest(length(a.form), length(b.form)) - i - 1)
        = right(b.form, greatest(length(a.form), length(b.form)) - i - 1)
      FOR i IN range(greatest(length(a.form), length(b.form)))
  ])
"""

SUPPLIER_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE links AS (
    SELECT bidder_name, bidder_id, sum({PRICE}) AS total FROM tender_rows
    WHERE bidder_name IS NOT NULL GROUP BY ALL
), reached(start_name, bidder_name) AS (
    SELECT bidder_name, bidder_name FROM links
    UNION
    SELECT start_name, other.bidder_name
    FROM reached JOIN links USING (bidder_name) JOIN links AS other USING (bidder_id)
)
SELECT start_name AS bidder_name, min(links.bidder_name) AS cluster_name,
       count(DISTINCT links.bidder_name) AS cluster_names, count(DISTINCT bidder_id) AS cluster_ids,
       sum(total)::DOUBLE AS cluster_value
FROM reached JOIN links USING (bidder_name) GROUP BY start_name
"""
