"""Shared storage utilities for intermediate tables, commit markers and executor-side file I/O."""
