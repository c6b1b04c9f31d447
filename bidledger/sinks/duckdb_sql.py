"""DuckDB reference queries for the sinks. The rows read back must exactly match the input rows."""

from bidledger.operators.duckdb_sql import CURATE
from bidledger.reports.duckdb_sql import VALUES_BY_COUNTRY

PARQUET_SNAPSHOT = CURATE
PUBLISH_TABLE = VALUES_BY_COUNTRY
