"""Apply incremental monthly exports to stored data and track the resulting changes."""
