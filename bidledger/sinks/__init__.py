"""Writers for the raw zone, the curated snapshot and published tables."""
