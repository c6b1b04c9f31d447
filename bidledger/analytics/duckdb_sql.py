"""DuckDB SQL reference implementations of the analyses, used to independently verify the Spark code."""

from bidledger.functions.duckdb_sql import MARKET, PRICE, to_money
from bidledger.operators.duckdb_sql import CURATED_CTE

_BID_PRICE = to_money("bid_price_eur")

TENDERS = f"""
tenders AS (
    SELECT tender_id, max(tender_country) AS tender_country, year(max(tender_year))::INT AS tender_year,
           max(tender_proceduretype) AS procedure_type, max(tender_supplytype) AS purchase_type,
           max(tender_maincpv) AS tender_maincpv, max({PRICE}) AS price, sum({PRICE}) AS price_by_rows,
           max({to_money("tender_estimatedprice_eur")}) AS estimate,
           max(tender_publications_firstcallfortenderdate)::DATE AS call_date,
           max(tender_biddeadline)::DATE AS deadline, max(tender_awarddecisiondate)::DATE AS award_date,
           max(tender_estimatedstartdate) AS start_date, max(tender_estimatedcompletiondate) AS end_date
    FROM tender_rows WHERE tender_id IS NOT NULL GROUP BY tender_id
)"""

DEDUPLICATED_SPEND = f"""
WITH {TENDERS}
SELECT tender_country, tender_year, count(*) AS tenders, count(price) AS priced_tenders,
       sum(price)::DOUBLE AS amount_once, sum(price_by_rows)::DOUBLE AS amount_by_rows,
       if(amount_once > 0, amount_by_rows / amount_once, NULL) AS overcount
FROM tenders GROUP BY tender_country, tender_year
"""

SECTOR_SPEND_BY_YEAR = f"""
WITH {TENDERS}, sectors AS (
    SELECT DISTINCT tender_id, trim(unnest(string_split(buyer_mainactivities, ',')), ' ') AS sector
    FROM tender_rows
), shares AS (
    SELECT tender_year, sector, price / count(*) OVER (PARTITION BY tender_id) AS share
    FROM tenders LEFT JOIN (FROM sectors WHERE sector <> '') USING (tender_id)
)
SELECT tender_year, sector, count(*) AS tenders, sum(share) AS amount FROM shares GROUP BY ALL
"""

PROCEDURE_MIX = f"""
WITH {TENDERS}
SELECT tender_country, tender_year, procedure_type, count(*) AS tenders, sum(price)::DOUBLE AS amount,
       count(*) / sum(count(*)) OVER w AS tender_share,
       if(sum(sum(price)) OVER w > 0, sum(price) / sum(sum(price)) OVER w, NULL) AS amount_share
FROM tenders GROUP BY tender_country, tender_year, procedure_type
WINDOW w AS (PARTITION BY tender_country, tender_year)
"""

COUNTRY_SPEND_GROWTH = f"""
WITH {CURATED_CTE}, totals AS (
    SELECT tender_country, tender_year, sum(final_price) AS total FROM data
    WHERE tender_country IS NOT NULL AND tender_year IS NOT NULL GROUP BY ALL
), earlier AS (
    SELECT tender_country, tender_year + 1 AS tender_year, total AS previous FROM totals
)
SELECT tender_country, tender_year, total::DOUBLE AS amount, previous::DOUBLE AS previous_amount,
       if(previous > 0, total / previous, NULL) AS growth_factor,
       (sum(total) OVER (PARTITION BY tender_country ORDER BY tender_year))::DOUBLE AS running_amount,
       if(sum(total) OVER same_year > 0, total / sum(total) OVER same_year, NULL) AS year_share
FROM totals LEFT JOIN earlier USING (tender_country, tender_year)
WINDOW same_year AS (PARTITION BY tender_year)
"""

DASHBOARD_SPEND_CUBE = f"""
WITH {CURATED_CTE}
SELECT grouping(tender_country, tender_year, purchase_type, eu_funded)::INT AS rolled_up,
       tender_country, tender_year, purchase_type, eu_funded, count(*) AS row_count,
       count(DISTINCT tender_id) AS tenders, sum(final_price)::DOUBLE AS amount
FROM data GROUP BY CUBE (tender_country, tender_year, purchase_type, eu_funded) HAVING count(*) > 0
"""

ACTIVE_CONTRACTS_BY_MONTH = f"""
WITH {TENDERS}, terms AS (
    SELECT *, date_diff('month', start_date, end_date) + 1 AS term FROM tenders
), shares AS (
    SELECT tender_country, price / term AS share,
           date_trunc('month', start_date) + to_months(unnest(range(term))::INT) AS month_start
    FROM terms WHERE term BETWEEN 1 AND 120
)
SELECT tender_country, month_start::DATE AS month_start, count(*) AS contracts, sum(share) AS amount
FROM shares GROUP BY ALL
"""

SUPPLIER_DIRECTORY = """
WITH counted AS (
    SELECT *, count(bidder_name) OVER (PARTITION BY bidder_id, bidder_name) AS name_rows,
           count(bidder_country) OVER (PARTITION BY bidder_id, bidder_country) AS country_rows
    FROM tender_rows WHERE bidder_id IS NOT NULL
)
SELECT bidder_id, first(bidder_name ORDER BY name_rows DESC, bidder_name) AS bidder_name,
       first(bidder_country ORDER BY country_rows DESC, bidder_country) AS bidder_country,
       count(DISTINCT bidder_name) AS spellings, year(min(tender_year))::INT AS first_year,
       year(max(tender_year))::INT AS last_year, count(DISTINCT tender_id) AS tenders,
       count(DISTINCT tender_id) FILTER (bid_iswinning = 'yes') AS tenders_won
FROM counted GROUP BY bidder_id
"""

WINNING_SUPPLIER_REVENUE = f"""
WITH bids AS (
    SELECT max({_BID_PRICE}) AS amount, year(max(tender_year))::INT AS tender_year,
           list(DISTINCT bidder_name) FILTER (bidder_name IS NOT NULL) AS members
    FROM tender_rows WHERE bid_iswinning = 'yes' AND (tender_id || lot_row_nr || bid_row_nr) IS NOT NULL
    GROUP BY tender_id, lot_row_nr, bid_row_nr
)
SELECT bidder_name, tender_year, count(*) AS bids_won, sum(share) AS revenue
FROM (SELECT unnest(members) AS bidder_name, tender_year, amount / len(members) AS share FROM bids)
GROUP BY ALL
"""

TOP_SUPPLIERS_PER_COUNTRY_YEAR = f"""
WITH {CURATED_CTE}
SELECT tender_country, tender_year, (row_number() OVER w)::INT AS place, bidder_name,
       sum(final_price)::DOUBLE AS value
FROM data WHERE tender_country IS NOT NULL AND tender_year IS NOT NULL AND bidder_name IS NOT NULL
GROUP BY tender_country, tender_year, bidder_name
WINDOW w AS (PARTITION BY tender_country, tender_year ORDER BY sum(final_price) DESC NULLS LAST, bidder_name)
QUALIFY place <= 15
"""

SUPPLIER_SPEND_RANKING = f"""
WITH {CURATED_CTE}, totals AS (
    SELECT bidder_name, sum(final_price) AS total FROM data WHERE bidder_name IS NOT NULL GROUP BY ALL
)
SELECT bidder_name, total::DOUBLE AS value, row_number() OVER w AS place,
       (sum(total) OVER w)::DOUBLE AS running_value,
       if(sum(total) OVER () > 0, sum(total) OVER w / sum(total) OVER (), NULL) AS running_share
FROM totals WINDOW w AS (ORDER BY total DESC NULLS LAST, bidder_name)
"""

SUPPLIER_RETENTION_COHORTS = """
WITH wins AS (
    SELECT tender_country, bidder_id, year(tender_year)::INT AS won_in,
           year(min(tender_year) OVER (PARTITION BY tender_country, bidder_id))::INT AS first_year
    FROM tender_rows WHERE bid_iswinning = 'yes' AND tender_year IS NOT NULL AND bidder_id IS NOT NULL
), cohorts AS (
    SELECT tender_country, first_year, count(DISTINCT bidder_id) AS cohort_size FROM wins GROUP BY ALL
)
SELECT tender_country, first_year, won_in AS tender_year, count(DISTINCT bidder_id) AS suppliers, cohort_size,
       suppliers / cohort_size AS retained_share
FROM wins JOIN cohorts USING (tender_country, first_year)
GROUP BY tender_country, first_year, won_in, cohort_size
"""

SUPPLIER_TRACK_RECORD = """
WITH awards AS (
    SELECT tender_id, bidder_id, max(tender_awarddecisiondate)::DATE AS award_date, list(buyer_id) AS buyers
    FROM tender_rows WHERE bid_iswinning = 'yes' AND (tender_id || bidder_id) IS NOT NULL
    GROUP BY tender_id, bidder_id HAVING award_date IS NOT NULL
)
SELECT a.tender_id, a.bidder_id, a.award_date, count(h.tender_id) AS earlier_awards,
       count(*) FILTER (a.award_date - h.award_date <= 365) AS recent_awards,
       min(a.award_date - h.award_date)::INT AS days_since_last,
       count(*) FILTER (list_has_any(a.buyers, h.buyers)) > 0 AS is_incumbent
FROM awards a LEFT JOIN awards h ON h.bidder_id = a.bidder_id AND h.award_date < a.award_date
GROUP BY a.tender_id, a.bidder_id, a.award_date
"""

CROSS_BORDER_AWARDS = """
WITH wins AS (
    SELECT *, count(DISTINCT tender_id) OVER (PARTITION BY buyer_country) AS all_tenders
    FROM tender_rows
    WHERE bid_iswinning = 'yes' AND (tender_id || buyer_country || bidder_country) IS NOT NULL
)
SELECT buyer_country, bidder_country, buyer_country = bidder_country AS is_domestic,
       count(DISTINCT tender_id) AS tenders, count(DISTINCT bidder_id) AS suppliers,
       tenders / max(all_tenders) AS tender_share
FROM wins GROUP BY buyer_country, bidder_country
"""

SINGLE_BID_RATE = """
WITH lots AS (
    SELECT max(tender_country) AS tender_country, year(max(tender_year))::INT AS tender_year,
           max(lot_bidscount) AS bids
    FROM tender_rows WHERE (tender_id || lot_row_nr) IS NOT NULL GROUP BY tender_id, lot_row_nr
)
SELECT tender_country, tender_year, count(*) AS lots, count(*) FILTER (bids = 1) AS single_bid_lots,
       avg((bids = 1)::INT) AS single_bid_share, median(bids::DOUBLE) AS median_bids
FROM lots WHERE bids >= 1 GROUP BY ALL
"""

MARKET_CONCENTRATION = f"""
WITH won AS (
    SELECT tender_country, {MARKET} AS market, bidder_id, max({_BID_PRICE}) AS worth
    FROM tender_rows
    WHERE bid_iswinning = 'yes' AND {_BID_PRICE} > 0
      AND (tender_country || market || tender_id || lot_row_nr || bidder_id) IS NOT NULL
    GROUP BY tender_country, market, tender_id, lot_row_nr, bidder_id
), shares AS (
    SELECT tender_country, market, sum(worth) AS total,
           sum(worth) / sum(sum(worth)) OVER (PARTITION BY tender_country, market) AS share
    FROM won GROUP BY tender_country, market, bidder_id
)
SELECT tender_country, market, count(*) AS suppliers, sum(total)::DOUBLE AS amount, sum(share * share) AS hhi,
       list_sum(max(share, 4)) AS top4_share
FROM shares GROUP BY ALL
"""

BUYER_SUPPLIER_DEPENDENCE = """
WITH triples AS (
    SELECT DISTINCT buyer_id, bidder_id, tender_id FROM tender_rows
    WHERE bid_iswinning = 'yes' AND (buyer_id || bidder_id || tender_id) IS NOT NULL
), counted AS (
    SELECT *, count(DISTINCT tender_id) OVER (PARTITION BY buyer_id) AS tenders,
           count(DISTINCT bidder_id) OVER (PARTITION BY buyer_id) AS suppliers,
           count(DISTINCT tender_id) OVER (PARTITION BY bidder_id) AS bidder_tenders,
           count(*) OVER (PARTITION BY buyer_id, bidder_id) AS top_tenders
    FROM triples
)
SELECT buyer_id, tenders, suppliers, bidder_id AS top_bidder_id, top_tenders,
       top_tenders / tenders AS buyer_share, top_tenders / bidder_tenders AS supplier_share
FROM counted QUALIFY row_number() OVER (PARTITION BY buyer_id ORDER BY top_tenders DESC, bidder_id) = 1
"""

BID_SPREAD_SCREEN = f"""
WITH bids AS (
    SELECT tender_id, lot_row_nr, max({_BID_PRICE})::DOUBLE AS price
    FROM tender_rows WHERE (tender_id || lot_row_nr || bid_row_nr) IS NOT NULL AND {_BID_PRICE} > 0
    GROUP BY tender_id, lot_row_nr, bid_row_nr
)
SELECT tender_id, lot_row_nr, count(*) AS bids, min(price) AS lowest_price,
       min(price, 2)[2] / min(price) AS second_ratio, stddev_samp(price) / avg(price) AS variation
FROM bids GROUP BY ALL HAVING count(*) >= 3
"""

LOWEST_BID_LOST = f"""
WITH bids AS (
    SELECT tender_id, lot_row_nr, max({_BID_PRICE}) AS price, bool_or(bid_iswinning = 'yes') AS won
    FROM tender_rows
    WHERE (tender_id || lot_row_nr || bid_row_nr) IS NOT NULL AND lot_selectionmethod = 'LOWEST_PRICE'
    GROUP BY tender_id, lot_row_nr, bid_row_nr
)
SELECT tender_id, lot_row_nr, count(*) AS bids, min(price)::DOUBLE AS lowest_price,
       (min(price) FILTER (won))::DOUBLE AS winning_price,
       (min(price) FILTER (won) - min(price))::DOUBLE AS extra_cost
FROM bids WHERE price > 0 GROUP BY ALL HAVING extra_cost > 0
"""

REPEAT_PURCHASE_RUNS = f"""
WITH {TENDERS}, purchases AS (
    SELECT buyer_id, {MARKET} AS market, call_date, price,
           call_date - lag(call_date) OVER (PARTITION BY buyer_id, market ORDER BY call_date) AS gap
    FROM tenders JOIN (SELECT DISTINCT tender_id, buyer_id FROM tender_rows) USING (tender_id)
    WHERE buyer_id IS NOT NULL AND market IS NOT NULL AND call_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY buyer_id, market ORDER BY call_date) AS run
    FROM purchases
)
SELECT buyer_id, market, min(call_date) AS first_date, max(call_date) AS last_date, count(*) AS tenders,
       sum(price)::DOUBLE AS amount
FROM numbered GROUP BY buyer_id, market, run HAVING count(*) > 1
"""

INDICATOR_SCORES = rf"""
WITH {TENDERS}, texts AS (
    FROM (SELECT tender_id, COLUMNS('^tender_indicator_') FROM tender_rows)
    UNPIVOT INCLUDE NULLS (score_text FOR indicator IN (COLUMNS('^tender_indicator_')))
), scores AS (
    SELECT tender_id, indicator,
           max(number) FILTER (score_text SIMILAR TO '[0-9]+(\.[0-9]+)?' AND number <= 100) AS score
    FROM (SELECT *, TRY_CAST(score_text AS DOUBLE) AS number FROM texts) GROUP BY ALL
)
SELECT tender_country, replace(indicator, 'tender_indicator_', '') AS indicator_name, count(*) AS tenders,
       count(score) AS scored_tenders, avg(score) AS mean_score
FROM tenders JOIN scores USING (tender_id) GROUP BY ALL
"""

PRICE_VS_ESTIMATE = f"""
WITH {TENDERS}
SELECT tender_country, purchase_type, count(*) AS tenders, count(*) FILTER (price > estimate) AS overruns,
       sum(estimate)::DOUBLE AS estimated_amount, sum(price)::DOUBLE AS final_amount,
       median(price::DOUBLE / estimate::DOUBLE) AS median_ratio
FROM tenders WHERE price > 0 AND estimate > 0 GROUP BY ALL
"""

PROCEDURE_DURATIONS = f"""
WITH {TENDERS}, stages AS (
    SELECT procedure_type, 'advertisement' AS stage, deadline - call_date AS length FROM tenders
    UNION ALL SELECT procedure_type, 'decision', award_date - deadline FROM tenders
)
SELECT procedure_type, stage, count(*) AS tenders,
       list_sort(list(length))[(count(*) + 1) // 2]::INT AS median_days,
       list_sort(list(length))[(9 * count(*) + 9) // 10]::INT AS p90_days
FROM stages WHERE length >= 0 GROUP BY procedure_type, stage
"""

TENDER_AUDIT_SAMPLE = f"""
WITH {TENDERS}
SELECT tender_id, tender_country, tender_year, price::DOUBLE AS final_price,
       count(*) OVER stratum / ((count(*) OVER stratum + 19) // 20) AS weight
FROM tenders
WINDOW stratum AS (PARTITION BY tender_country, tender_year)
QUALIFY row_number() OVER (stratum ORDER BY sha256(tender_id)) <= (count(*) OVER stratum + 19) // 20
"""
