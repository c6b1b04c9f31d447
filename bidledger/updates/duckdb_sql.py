"""DuckDB SQL equivalents of the update jobs, used to independently verify the Spark code."""

from bidledger.operators.duckdb_sql import CURATED_COLUMNS, CURATED_CTE

_MERGE = f"""{CURATED_CTE},
updates AS (
    SELECT {CURATED_COLUMNS}, exported_at, landed_at FROM tender_updates WHERE tender_id IS NOT NULL
), delivered AS (
    SELECT * EXCLUDE landed_at FROM updates
    QUALIFY rank() OVER (PARTITION BY tender_id ORDER BY exported_at DESC, landed_at DESC) = 1
), replaced AS (
    SELECT * FROM data SEMI JOIN updates USING (tender_id)
), merged AS (
    SELECT * FROM delivered UNION ALL SELECT *, NULL FROM data ANTI JOIN updates USING (tender_id)
)"""

MERGE_MONTHLY_UPDATES = (
    f"WITH {_MERGE} SELECT * REPLACE (final_price::DOUBLE AS final_price) FROM merged"
)

REFRESH_CHANGED_YEARS = f"""
WITH {_MERGE}
SELECT tender_country, tender_year, count(*) FILTER (side = 'before') AS rows_before,
       count(*) FILTER (side = 'after') AS rows_after,
       (sum(final_price) FILTER (side = 'after'))::DOUBLE AS amount_after,
       bool_or(side = 'changed') AS rewritten
FROM (
    SELECT 'before' AS side, * FROM data
    UNION ALL BY NAME SELECT 'after' AS side, * FROM merged
    UNION ALL BY NAME SELECT 'changed' AS side, * FROM replaced
    UNION ALL BY NAME SELECT 'changed' AS side, * FROM delivered
)
GROUP BY ALL
"""

TENDER_CHANGE_LOG = f"""
WITH {_MERGE}, fresh AS (
    SELECT * EXCLUDE exported_at FROM delivered
), sides AS (
    SELECT 'old' AS side, * FROM replaced
    UNION ALL SELECT 'new', * FROM fresh
    UNION ALL SELECT 'added', * FROM (FROM fresh EXCEPT ALL FROM replaced)
    UNION ALL SELECT 'removed', * FROM (FROM replaced EXCEPT ALL FROM fresh)
)
SELECT tender_id,
       CASE WHEN NOT bool_or(side = 'old') THEN 'new'
            WHEN bool_or(side IN ('added', 'removed')) THEN 'changed' ELSE 'unchanged' END AS change_kind,
       count(*) FILTER (side = 'added') AS rows_added, count(*) FILTER (side = 'removed') AS rows_removed,
       (max(final_price) FILTER (side = 'old'))::DOUBLE AS old_price,
       (max(final_price) FILTER (side = 'new'))::DOUBLE AS new_price
FROM sides GROUP BY tender_id
"""

TENDER_VERSION_HISTORY = f"""
WITH {_MERGE}, last_landed AS (
    FROM updates QUALIFY landed_at = max(landed_at) OVER (PARTITION BY tender_id, exported_at)
), states AS (
    SELECT tender_id, exported_at AS valid_from, max(final_price) AS final_price,
           max(tender_date) AS tender_date, max(procedure_type) AS procedure_type
    FROM (FROM last_landed UNION ALL BY NAME FROM data)
    WHERE tender_id IS NOT NULL GROUP BY ALL
), versions AS (
    FROM states
    WINDOW w AS (PARTITION BY tender_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER w = 1
         OR final_price IS DISTINCT FROM lag(final_price) OVER w
         OR tender_date IS DISTINCT FROM lag(tender_date) OVER w
         OR procedure_type IS DISTINCT FROM lag(procedure_type) OVER w
)
SELECT tender_id, (row_number() OVER w)::INT AS version_no, valid_from, lead(valid_from) OVER w AS valid_to,
       final_price::DOUBLE AS final_price, tender_date, procedure_type
FROM versions
WINDOW w AS (PARTITION BY tender_id ORDER BY valid_from NULLS FIRST)
"""

INCREMENTAL_VALUES_BY_COUNTRY = f"""
WITH {_MERGE}, months AS (
    SELECT DISTINCT date_trunc('month', exported_at)::DATE AS export_month FROM updates
), current AS (
    FROM months JOIN updates ON date_trunc('month', exported_at) <= export_month
    QUALIFY rank() OVER (PARTITION BY export_month, tender_id ORDER BY exported_at DESC, landed_at DESC) = 1
), untouched AS (
    FROM (SELECT *, unnest((SELECT list(export_month) FROM months)) AS export_month FROM data)
    ANTI JOIN current USING (export_month, tender_id)
)
SELECT export_month, tender_year, tender_country, sum(final_price)::DOUBLE AS amount
FROM (FROM current UNION ALL BY NAME FROM untouched)
WHERE tender_year IS NOT NULL AND tender_country IS NOT NULL GROUP BY ALL
"""
