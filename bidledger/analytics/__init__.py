"""Analyses beyond the standard reports. Each takes the typed 138-column export as input."""
