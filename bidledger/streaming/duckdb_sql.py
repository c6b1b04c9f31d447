"""DuckDB SQL for each stream's expected final result, equivalent to a batch job over the full input."""

from bidledger.plans.duckdb_sql import CSV_TO_SNAPSHOT
from bidledger.reports.duckdb_sql import LARGEST_SUPPLIERS, VALUES_BY_COUNTRY
from bidledger.updates.duckdb_sql import MERGE_MONTHLY_UPDATES

STREAM_CSV_INGEST = CSV_TO_SNAPSHOT
STREAM_VALUES_BY_COUNTRY = VALUES_BY_COUNTRY
STREAM_LARGEST_SUPPLIERS = LARGEST_SUPPLIERS
STREAM_MERGE_UPDATES = MERGE_MONTHLY_UPDATES

STREAM_DELIVERY_MONITOR = """
SELECT landed_at::DATE AS landed_date, tender_country, count(*) AS row_count,
       count(*) FILTER (landed_at::DATE - exported_at::DATE > 31) AS late_rows,
       count(*) FILTER (tender_id IS NULL) AS unidentified_rows,
       max(landed_at::DATE - exported_at::DATE)::INT AS max_delay_days
FROM tender_updates GROUP BY ALL
"""

STREAM_DROP_REDELIVERED_ROWS = """
SELECT exported_at, tender_id, buyer_row_nr, lot_row_nr, bid_row_nr, bidder_row_nr, bidder_name
FROM (SELECT DISTINCT * EXCLUDE landed_at FROM tender_updates)
"""
