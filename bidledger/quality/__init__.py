"""Data quality checks and cleanup for files, records and tenders, to run before relying on aggregates."""
