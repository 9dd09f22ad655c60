"""Scans of the landed feed, the curated table store, CSV export and SQL over stored tables."""
