"""The nine standard spending reports built from the curated table."""
