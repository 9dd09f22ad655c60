"""Curated star schema, reports, race views and loads built from the operators."""
