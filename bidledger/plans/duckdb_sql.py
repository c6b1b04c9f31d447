"""DuckDB SQL for the expected output of the end-to-end jobs, as an independent check of the Spark code."""

from bidledger.operators.duckdb_sql import CURATE, CURATED_COLUMNS, CURATED_CTE
from bidledger.reports.duckdb_sql import build_overview_sql
from bidledger.reports.spending import PUBLISHED_REPORTS, REPORTS
from bidledger.sources.duckdb_sql import RECORDS

_DATA_FROM_CSV = (
    f"{RECORDS}, data AS MATERIALIZED (SELECT {CURATED_COLUMNS} FROM records)"
)

CURATE_SNAPSHOT = CURATE
CSV_TO_SNAPSHOT = f"WITH {_DATA_FROM_CSV} SELECT * REPLACE (final_price::DOUBLE AS final_price) FROM data"
PUBLISH_FROM_SNAPSHOT = f"WITH {CURATED_CTE} {build_overview_sql(PUBLISHED_REPORTS)}"
REFRESH_REPORTS_FROM_CSV = (
    f"WITH {_DATA_FROM_CSV} {build_overview_sql(PUBLISHED_REPORTS)}"
)
EXPLORE_SNAPSHOT_REPORTS = f"WITH {_DATA_FROM_CSV} {build_overview_sql(REPORTS)}"

RESUME_FAILED_PUBLISH = f"""
SELECT *, if(report IN ('largest_suppliers', 'largest_sectors', 'procedures'), 1, 2) AS attempt
FROM ({REFRESH_REPORTS_FROM_CSV})
"""
