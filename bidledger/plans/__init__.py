"""End-to-end jobs, from the downloads or the raw zone to the snapshot and the published tables."""
